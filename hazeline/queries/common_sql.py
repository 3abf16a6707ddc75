"""DuckDB SQL fragments shared by the reference queries, mostly common table expressions (CTEs)."""

from collections.abc import Iterable

from hazeline.schema import POLLUTANT_COLUMNS, NUMERIC_COLUMNS

NAN_AS_NULL = "if(isnan(@), null, @) as @"


def render_per_column(
    template: str, columns: Iterable[str] = NUMERIC_COLUMNS, separator: str = ", "
) -> str:
    """Render ``template`` once per column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def unpivot_sql(table: str, columns: Iterable[str] = NUMERIC_COLUMNS) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and value ``v``, keeping the original columns."""
    return (
        "("
        + render_per_column(
            f"select *, '@' as column_name, @ as v from {table}", columns, " union all "
        )
        + ")"
    )


def category(value: str) -> str:
    return f"""case when isnan({value}) then null when {value} <= 50 then 'Good' when {value} <= 100 then 'Satisfactory'
        when {value} <= 200 then 'Moderate' when {value} <= 300 then 'Poor' when {value} <= 400 then 'Very Poor'
        when {value} > 400 then 'Severe' end"""


def color_sql(value: str) -> str:
    return f"""case {category(value)} when 'Good' then 'green' when 'Satisfactory' then 'yellowgreen'
        when 'Moderate' then 'orange' when 'Poor' then 'red' when 'Very Poor' then 'purple'
        when 'Severe' then 'maroon' end"""


def format_value_sql(value: str) -> str:
    return f"case when not isnan({value}) then regexp_replace(printf('%.2f', {value}), '0$', '') end"


def message_sql(value: str) -> str:
    return f"'Predicted AQI: ' || {format_value_sql(value)} || ' (' || {category(value)} || ')'"


def r2(actual: str, predicted: str) -> str:
    """Build an R-squared aggregate expression over the rows where both values are non-null."""
    label = f"if({predicted} is null, null, {actual})"
    sse = f"sum(({actual} - {predicted}) ** 2)"
    return f"""case when count({label}) < 2 then null when min({label}) = max({label}) then ({sse} = 0)::double
        else 1 - {sse} / (count({label}) * var_pop({label})) end"""


def interpolated(table: str, order_by: str = "observed_at, reading_id") -> str:
    """Build a query that linearly interpolates the numeric columns of ``table`` per city."""
    epoch_seconds = "if(@ is null, null, epoch(observed_at))"
    v0 = "last_value(@ ignore nulls) over earlier"
    v1 = "first_value(@ ignore nulls) over later"
    t0 = f"last_value({epoch_seconds} ignore nulls) over earlier"
    t1 = f"first_value({epoch_seconds} ignore nulls) over later"
    linear_expr = (
        f"{v0} + ({v1} - {v0}) * (epoch(observed_at) - {t0}) / nullif({t1} - {t0}, 0)"
    )
    fill_template = f"coalesce(@, if(city is null or observed_at is null, null, coalesce({linear_expr}, {v0}, {v1}))) as @"
    window_spec = f"partition by city, observed_at is null order by {order_by}"
    return f"""select * replace ({render_per_column(fill_template)}) from {table}
        window earlier as ({window_spec} rows between unbounded preceding and current row),
               later as ({window_spec} rows between current row and unbounded following)"""


def median_fill_sql(table: str, *group_keys: str) -> str:
    """Build a query that imputes nulls in ``table`` with group medians, or global medians if no keys are given."""
    keys_not_null = render_per_column("@ is not null", group_keys, " and ") or "true"
    window_spec = f"partition by {', '.join(group_keys)}" if group_keys else ""
    fill_exprs = render_per_column(
        f"coalesce(@, if({keys_not_null}, median(@) over ({window_spec}), null)) as @"
    )
    return f"select * replace ({fill_exprs}) from {table}"


def tree_leaves_sql(table: str, id_column: str) -> str:
    """Build a query returning the ``leaf`` index and its ``output`` for each row of ``table`` and each deployed tree."""
    feature_positions = f"list_transform(features, lambda name: list_position({list(POLLUTANT_COLUMNS)}, name))"
    leaf_index = " + ".join(
        f"(inputs[positions[{bit + 1}]] > borders[{bit + 1}])::int * {2**bit}"
        for bit in range(8)
    )
    return f"""select {id_column}, tree_id, {leaf_index} as leaf, leaves[leaf + 1] as output
        from (select {id_column}, [{render_per_column('@', POLLUTANT_COLUMNS)}] as inputs from {table}),
             (select *, {feature_positions} as positions from deployed_trees)"""


def predict_sql(table: str, id_column: str) -> str:
    """Build a query that adds the deployed model's ``prediction`` to each row of ``table``."""
    return f"""select * from {table} join (
        select {id_column}, sum(output) as prediction from ({tree_leaves_sql(table, id_column)}) group by all) using ({id_column})"""


def training_median_fill_sql(table: str) -> str:
    """Build a query that imputes missing pollutant values in ``table`` with the training medians."""
    return f"select * replace ({render_per_column('coalesce(@, (select median(@) from train_split)) as @', POLLUTANT_COLUMNS)}) from {table}"


def _parse_readings_sql(table: str) -> str:
    return rf"""select * replace ({render_per_column(NAN_AS_NULL)}),
        if(regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?') and date_text not like '0000%',
           try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), null) as observed_at
        from {table}"""


NUMERIC_COLUMNS_SQL = render_per_column("@")
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_READINGS_CTE = f"timed as ({_parse_readings_sql('readings')})"
LATE_READINGS_CTE = (
    f"late as (select distinct * from ({_parse_readings_sql('late_readings')}))"
)
VALID_READINGS_CTE = f"{PARSED_READINGS_CTE}, placed as (select * from timed where city is not null and observed_at is not null)"
CITY_FILLED_CTE = f"{PARSED_READINGS_CTE}, named as (select * replace (coalesce(city, max(city) over ()) as city) from timed)"
CLEANED_READINGS_CTE = f"{CITY_FILLED_CTE}, interpolated as ({interpolated('named')}), cleaned as ({median_fill_sql('interpolated')})"

PREDICTION_LOG_CTE = f"""entries as (
    select * replace ({render_per_column(NAN_AS_NULL, ["actual", "predicted"])}) from prediction_log)"""

_WHITESPACE_PATTERN = "[[:space:]]*"
_IS_BLANK_TEMPLATE = f"(coalesce(@, '') = '' or regexp_full_match(@, '{_WHITESPACE_PATTERN}[+-]?[nN][aA][nN]{_WHITESPACE_PATTERN}')) as @_blank"
_PARSE_NUMBER_TEMPLATE = f"try_cast(regexp_extract(@, '^{_WHITESPACE_PATTERN}({DECIMAL_PATTERN}){_WHITESPACE_PATTERN}$', 1) as double)"

PARSED_FORMS_CTE = f"""typed as (
    select distinct request_id, received_at, {render_per_column(_IS_BLANK_TEMPLATE, POLLUTANT_COLUMNS)},
        {render_per_column(f"if(isfinite({_PARSE_NUMBER_TEMPLATE}), {_PARSE_NUMBER_TEMPLATE}, null) as @", POLLUTANT_COLUMNS)}
    from form_requests
), forms as (
    select *, {render_per_column("@_blank::int", POLLUTANT_COLUMNS, " + ")} as blank_count,
        concat_ws(',', {render_per_column("if(@ is null and not @_blank, '@', null)", POLLUTANT_COLUMNS)}) as invalid_fields
    from typed)"""
