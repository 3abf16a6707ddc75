"""Missing-data diagnostics for panels: gap detection, imputation provenance and imputation backtesting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, inline, lit, struct

from hazeline.functions.sql_text import quote_identifier, quote_identifiers
from hazeline.functions.times import month_start
from hazeline.operators.columns import aggregate, unpivot_summaries, with_expressions
from hazeline.operators.interpolation import with_anchors
from hazeline.operators.joins import join_lookup
from hazeline.operators.medians import middle_values
from hazeline.operators.ordered import with_neighbours
from hazeline.operators.panel import PanelSpec
from hazeline.session import create_small_dataframe

_FILL_RULES = ("observed", "interpolated", "edge_copied", "left_to_median")


def find_gap_runs(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Return one row per run of consecutive missing values in each series and column.

    ``kind`` is ``inner``, ``leading``, ``trailing`` or ``whole``, depending on which sides of the run have
    observations. All rows in a run share the same preceding observation, so grouping by its ID finds runs of any
    length.
    """
    if panel.row_id is None:
        raise ValueError("gap runs are identified by row ids, which this panel lacks")
    aliases = panel.aliases
    observed_ids = {
        aliases[
            name
        ]: f"if({quote_identifier(name)} is null, null, {quote_identifier(panel.row_id)})"
        for name in panel.values
    }
    neighbours_df = with_neighbours(
        panel.select(df).filter(panel.placed), [panel.entity], panel.order, observed_ids
    )
    gap_exprs = {
        name: f"struct({quote_identifier(name)} is null as _gap, {alias}_before as _follows, {alias}_after is not null as _ends)"
        for name, alias in aliases.items()
    }
    unpivoted_df = unpivot_summaries(
        with_expressions(neighbours_df, gap_exprs),
        [panel.entity, *panel.order],
        panel.values,
    )
    runs_df = (
        unpivoted_df.filter("_gap")
        .groupBy(panel.entity, "column_name", "_follows", "_ends")
        .agg(
            F.min(struct(*panel.order)).alias("_first"),
            F.max(panel.time).alias("last_at"),
            count("*").alias("row_count"),
        )
    )
    kind_expr = "if(_follows is null, if(_ends, 'leading', 'whole'), if(_ends, 'inner', 'trailing'))"
    return runs_df.select(
        "column_name",
        col("_first")[panel.row_id].alias(f"first_{panel.row_id}"),
        panel.entity,
        col("_first")[panel.time].alias("first_at"),
        "last_at",
        "row_count",
        expr(kind_expr).alias("kind"),
    )


def fill_provenance(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Count the observed values and the values each imputation rule would fill, per entity and column."""
    aliases = panel.aliases
    observed_flags = {
        aliases[
            name
        ]: f"if({quote_identifier(name)} is not null and {panel.placed}, true, null)"
        for name in panel.values
    }
    neighbours_df = with_neighbours(
        panel.select(df), [panel.entity], panel.order, observed_flags
    )
    rule_exprs = {name: f"""struct(case
            when {quote_identifier(name)} is not null then 'observed'
            when {alias}_before and {alias}_after then 'interpolated'
            when ({alias}_before or {alias}_after) and {panel.placed} then 'edge_copied'
            else 'left_to_median'
        end as rule)""" for name, alias in aliases.items()}
    unpivoted_df = unpivot_summaries(
        with_expressions(neighbours_df, rule_exprs), [panel.entity], panel.values
    )
    count_exprs = {rule: f"count_if(rule = '{rule}')" for rule in _FILL_RULES}
    return aggregate(unpivoted_df, [panel.entity, "column_name"], count_exprs)


def backtest_fills(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Compute the leave-one-out RMSE of interpolation and monthly median imputation for each column.

    A value is evaluated only if it has observations on both sides and another in the same month. Medians are not
    recomputed: removing one value shifts the median by at most one rank, so each month's three middle values suffice.
    """
    valid_df = (
        panel.select(df)
        .filter(panel.placed)
        .withColumn("_month", month_start(col(panel.time)))
    )
    month_keys = [panel.entity, "_month"]
    values_expr = f"array({quote_identifiers(panel.values)})"
    anchored_df, anchors_by_col = with_anchors(valid_df, panel)
    estimates_sql = ", ".join(
        f"if({quote_identifier(name)} + {anchors.v0} + {anchors.v1} is null, null, {anchors.estimate()})"
        for name, anchors in anchors_by_col.items()
    )
    estimates_df = anchored_df.selectExpr(
        *map(quote_identifier, month_keys),
        f"{values_expr} as value",
        f"array({estimates_sql}) as on_line",
    )
    monthly_stats_df = middle_values(valid_df, month_keys, panel.values).selectExpr(
        *map(quote_identifier, month_keys), f"{values_expr} as month"
    )
    column_names = lit(list(panel.values)).alias("column_name")
    arrays_df = join_lookup(estimates_df, monthly_stats_df, month_keys).select(
        column_names, "value", "on_line", "month"
    )
    cases_df = arrays_df.select(inline(arrays_zip(*arrays_df.columns)))

    lower_median = "if(value > month.below, month.below, month.middle)"
    upper_median = "if(value > month.middle, month.middle, month.above)"
    errors_df = cases_df.filter("on_line is not null and month.count > 1").selectExpr(
        "column_name",
        "on_line - value as by_line",
        f"if(month.count % 2 = 0, {lower_median}, ({lower_median} + {upper_median}) / 2) - value as by_median",
    )
    metric_exprs = {
        "case_count": "count(*)",
        "interpolation_rmse": "sqrt(avg(by_line * by_line))",
        "month_median_rmse": "sqrt(avg(by_median * by_median))",
    }
    all_columns_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in panel.values], "column_name string"
    )
    return all_columns_df.join(
        aggregate(errors_df, ["column_name"], metric_exprs), "column_name", "left"
    ).fillna(0, "case_count")
