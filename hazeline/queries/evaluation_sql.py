"""DuckDB SQL equivalents of the evaluation queries."""

from hazeline.queries.common_sql import (
    CLEANED_READINGS_CTE,
    PREDICTION_LOG_CTE,
    PARSED_READINGS_CTE,
    category,
    render_per_column,
    predict_sql,
    r2,
    tree_leaves_sql,
    training_median_fill_sql,
)
from hazeline.schema import POLLUTANT_COLUMNS, NUMERIC_COLUMNS, OPTIONAL_POLLUTANTS

_RESIDUALS_CTE = f"{PREDICTION_LOG_CTE}, pairs as (select *, actual - predicted as r from entries where r is not null)"
_ERROR_METRICS_SQL = "count(*) as row_count, avg(aqi - prediction) as mean_residual, sqrt(avg((aqi - prediction) ** 2)) as rmse"

RESIDUALS = f"with {PREDICTION_LOG_CTE} select entry_id, run_id, split_name, actual - predicted as residual from entries"

R2_SCORE = f"""
with {PREDICTION_LOG_CTE}
select run_id, split_name, count(actual - predicted) as pair_count, {r2("actual", "predicted")} as r2
from entries group by run_id, split_name"""

RMSE = f"""
with {_RESIDUALS_CTE}
select run_id, split_name, category, count(*) as pair_count, avg(r) as mean_residual, sqrt(avg(r * r)) as rmse
from (select *, unnest([{category("actual")}, 'All']) as category from pairs) group by all"""

RESIDUAL_HISTOGRAM = f"""
with {_RESIDUALS_CTE}, tested as (select * from pairs where split_name = 'test'), bins as (
    select *, unnest(range(30))::int as bin_no from (
        select run_id, min(r) - if(min(r) = max(r), 0.5, 0) as lo, max(r) + if(min(r) = max(r), 0.5, 0) as hi
        from tested group by run_id))
select run_id, bin_no, lo + (hi - lo) * bin_no / 30 as lower_edge, lo + (hi - lo) * (bin_no + 1) / 30 as upper_edge,
    count(*) filter (least(floor(30 * (r - lo) / (hi - lo)), 29) = bin_no) as row_count
from bins join tested using (run_id) group by run_id, bin_no, lo, hi"""

BAND_CONFUSION = f"""
with {_RESIDUALS_CTE}, counts as (
    select run_id, {category("actual")} as actual_band, {category("predicted")} as predicted_band, count(*) as row_count
    from pairs where split_name = 'test' group by all)
select *, row_count / sum(row_count) over (partition by run_id, actual_band) as share_of_actual from counts"""

CITY_MODEL_ERRORS = f"""
with {PARSED_READINGS_CTE}, labelled as ({training_median_fill_sql("timed")} where city is not null and aqi is not null)
select city, {_ERROR_METRICS_SQL}, {r2("aqi", "prediction")} as r2 from ({predict_sql("labelled", "reading_id")}) group by city"""

FILLED_LABEL_EFFECT = f"""
with {CLEANED_READINGS_CTE}, complete as (select * from cleaned where {render_per_column("@ is not null", NUMERIC_COLUMNS, " and ")}), origins as (
    select reading_id, case when timed.aqi is not null then 'observed' when interpolated.aqi is null then 'median'
        else 'interpolated' end as label_origin
    from timed join interpolated using (reading_id))
select label_origin, {_ERROR_METRICS_SQL}
from ({predict_sql("complete", "reading_id")}) join origins using (reading_id) group by all"""

DEPLOYED_ERROR_CURVE = f"""
with staged as (
    select sample_id, tree_id, sum(output) over (partition by sample_id order by tree_id) as prediction
    from ({tree_leaves_sql("test_split", "sample_id")}))
select tree_id, (row_number() over (order by tree_id))::int as tree_count,
    sqrt(avg((aqi - prediction) ** 2)) as rmse, {r2("aqi", "prediction")} as r2
from staged join test_split using (sample_id) group by tree_id"""

DEPLOYED_FEATURE_IMPORTANCE = f"""
with counts as (
    select tree_id, leaf, output, count(*)::double as n from ({tree_leaves_sql("train_split", "sample_id")}) group by all
), levels as (
    select tree_id, unnest(features) as feature_name, 1 << unnest(range(8)) as flag from deployed_trees
), changes as (
    select feature_name, sum(a.n * b.n * (a.output - b.output) ** 2 / (a.n + b.n)) as change
    from levels join counts a using (tree_id) join counts b on b.tree_id = a.tree_id and b.leaf = a.leaf + flag
    where a.leaf & flag = 0 group by all
), shares as (
    select feature_name, coalesce(100 * change / nullif(sum(change) over (), 0), 0) as importance
    from (select unnest({list(POLLUTANT_COLUMNS)}) as feature_name) left join changes using (feature_name))
select *, (row_number() over (order by importance desc, feature_name))::int as place from shares"""

_IS_MASKED_TEMPLATE = (
    f"blanked = '@' or blanked = 'optional' and '@' in {OPTIONAL_POLLUTANTS}"
)
_BAND_INDEX_TEMPLATE = (
    "len(list_filter([50, 100, 200, 300, 400], lambda bound: @ > bound))"
)

BLANK_FIELD_EFFECT = f"""
with cases as (
    select * replace ({render_per_column(f"if({_IS_MASKED_TEMPLATE}, null, @) as @", POLLUTANT_COLUMNS)}), sample_id || blanked as case_id
    from test_split, (select unnest({["none", *POLLUTANT_COLUMNS, "optional"]}) as blanked)
), filled as ({training_median_fill_sql("cases")}), compared as (
    select *, max(prediction) filter (blanked = 'none') over (partition by sample_id) as complete
    from ({predict_sql("filled", "case_id")}))
select blanked, count(*) as row_count, sqrt(avg((aqi - prediction) ** 2)) as rmse,
    avg(abs(prediction - complete)) as mean_abs_shift,
    count(*) filter ({render_per_column(_BAND_INDEX_TEMPLATE, ["prediction", "complete"], " < ")}) as milder_rows,
    count(*) filter ({render_per_column(_BAND_INDEX_TEMPLATE, ["prediction", "complete"], " > ")}) as harsher_rows
from compared group by blanked"""
