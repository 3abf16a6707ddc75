"""DuckDB SQL for the final results of the streaming jobs. Four jobs reuse the equivalent batch query."""

from hazeline.queries import cleaning_sql, scoring_sql, storage_sql
from hazeline.queries.common_sql import (
    PREDICTION_LOG_CTE,
    VALID_READINGS_CTE,
    PARSED_READINGS_CTE,
    category,
    color_sql,
    render_per_column,
    r2,
)

INGEST_STREAM = storage_sql.INGEST_JOB
SCORE_STREAM = scoring_sql.SCORE_REQUESTS
STREAM_UPSERT_READINGS = storage_sql.UPSERT_READINGS
STREAM_INTERPOLATE = cleaning_sql.INTERPOLATE_TIME

STREAM_CITY_STATUS = f"""
with {VALID_READINGS_CTE}
select city, count(*) over (partition by city) as row_count, reading_id, observed_at, aqi,
    {category("aqi")} as category, {color_sql("aqi")} as color
from placed where aqi is not null
qualify row_number() over (partition by city order by observed_at desc, reading_id desc) = 1"""

STREAM_NULL_COUNTS = f"""
with {PARSED_READINGS_CTE}
select city, date_trunc('month', observed_at)::date as month_start, count(*) as row_count,
    {render_per_column("count(*) - count(@) as missing_@")}
from timed group by all"""

STREAM_BAND_COUNTS = f"""
with {scoring_sql.SCORED_FORMS_CTE}
select date_trunc('hour', received_at) as hour_start, coalesce({category("prediction")}, 'Error') as category,
    count(*) as request_count
from scored group by all"""

STREAM_MODEL_ERRORS = f"""
with {PREDICTION_LOG_CTE}
select run_id, logged_at::date as log_day, count(*) as row_count, count(actual - predicted) as pair_count,
    sqrt(avg((actual - predicted) ** 2)) as rmse, {r2("actual", "predicted")} as r2
from entries group by run_id, log_day"""
