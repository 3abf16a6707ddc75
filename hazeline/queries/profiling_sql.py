"""DuckDB SQL equivalents of the profiling queries."""

from hazeline.queries.common_sql import (
    NUMERIC_COLUMNS_SQL,
    VALID_READINGS_CTE,
    PARSED_READINGS_CTE,
    category,
    render_per_column,
    unpivot_sql,
)
from hazeline.schema import POLLUTANT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS

_PEARSON_SQL = """count(x + y) as pair_count,
    if(count(distinct x + 0 * y) > 1 and count(distinct y + 0 * x) > 1, corr(x, y), null) as correlation"""

TABLE_SHAPE = f"""
select count(*) as row_count, count(*) = 0 as is_empty, {len(RECORD_COLUMNS) + 1} as column_count,
    'reading_id,{",".join(RECORD_COLUMNS)}' as column_names
from readings"""

PREVIEW_HEAD = f"""
with {PARSED_READINGS_CTE}
select reading_id, (row_number() over (order by reading_id))::int as row_no, {render_per_column("@", RECORD_COLUMNS)}
from timed order by reading_id limit 20"""

_NULL_COUNT_TEMPLATE = "select '@' as column_name, count(*) as row_count, count(*) - count(@) as missing_count from timed"

NULL_COUNTS = f"""
with {PARSED_READINGS_CTE}
select *, missing_count / nullif(row_count, 0) as missing_share from ({render_per_column(_NULL_COUNT_TEMPLATE, RECORD_COLUMNS, " union all ")})"""

VALUE_COUNTS = """
select city, count(*) as row_count, row_number() over (order by count(*) desc, city) as place
from readings where city is not null group by city"""

_MEDIAN_TEMPLATE = "select '@' as column_name, count(@) as value_count, median(@) as median_value from timed"

COLUMN_MEDIANS = f"with {PARSED_READINGS_CTE} {render_per_column(_MEDIAN_TEMPLATE, NUMERIC_COLUMNS, ' union all ')}"

CORRELATION_MATRIX = f"""
with {PARSED_READINGS_CTE}, pairs as (
    select column_name as column_a, v as x, unnest({list(NUMERIC_COLUMNS)}) as column_b, unnest([{NUMERIC_COLUMNS_SQL}]) as y
    from {unpivot_sql("timed")})
select column_a, column_b, {_PEARSON_SQL} from pairs group by all"""

CITY_CORRELATIONS = f"""
with {PARSED_READINGS_CTE}, pairs as (select city, column_name, v as x, aqi as y from {unpivot_sql("timed", POLLUTANT_COLUMNS)})
select city, column_name, {_PEARSON_SQL} from pairs where city is not null group by all"""

CITY_COVERAGE = f"""
with {PARSED_READINGS_CTE}, marked as (
    select *, count(distinct [{NUMERIC_COLUMNS_SQL}]) over (partition by city, observed_at) > 1 as conflicting from timed)
select city, count(*) as row_count, count(*) - count(observed_at) as bad_date_rows,
    count(observed_at) - count(distinct observed_at) as repeated_rows,
    count(distinct observed_at) filter (conflicting) as conflicting_times,
    min(observed_at) as first_at, max(observed_at) as last_at, count(distinct observed_at::date) as days_reported,
    coalesce(last_at::date - first_at::date + 1 - days_reported, 0) as days_absent
from marked group by city"""

MONTHLY_CITY_SUMMARY = f"""
with {VALID_READINGS_CTE}
select city, year(observed_at)::int as year_no, month(observed_at)::int as month_no, column_name,
    count(v) as value_count, count(*) - count(v) as missing_count,
    min(v) as min_value, median(v) as median_value, avg(v) as mean_value, max(v) as max_value
from {unpivot_sql("placed")} group by all"""

PUBLISHED_BAND_AUDIT = f"""
select aqi_bucket, category, count(*) as row_count, aqi_bucket = category as agrees
from (select aqi_bucket, {category("aqi")} as category from readings) group by all"""
