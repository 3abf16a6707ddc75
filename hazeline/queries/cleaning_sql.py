"""DuckDB SQL equivalents of the cleaning queries."""

from hazeline.queries.common_sql import (
    NUMERIC_COLUMNS_SQL,
    CLEANED_READINGS_CTE,
    CITY_FILLED_CTE,
    VALID_READINGS_CTE,
    PARSED_READINGS_CTE,
    category,
    interpolated,
    median_fill_sql,
    unpivot_sql,
)

_DATE_PARTS_CTE = f"""{PARSED_READINGS_CTE}, dated as (
    select *, year(observed_at)::int as year_no, month(observed_at)::int as month_no from timed)"""


def _median_fill_query(*group_keys: str) -> str:
    columns = ", ".join(["reading_id", *group_keys, NUMERIC_COLUMNS_SQL])
    return f"with {_DATE_PARTS_CTE} select {columns} from ({median_fill_sql('dated', *group_keys)})"


PARSE_DATE_LENIENT = (
    f"with {PARSED_READINGS_CTE} select reading_id, date_text, observed_at from timed"
)

CALENDAR_PARTS = f"with {_DATE_PARTS_CTE} select reading_id, observed_at, year_no, month_no from dated"

FILL_ENTITY_KEY = """
select reading_id, coalesce(readings.city, max(readings.city) over ()) as city, readings.city is null as city_filled
from readings"""

INTERPOLATE_TIME = f"with {PARSED_READINGS_CTE} select reading_id, city, observed_at, {NUMERIC_COLUMNS_SQL} from ({interpolated('timed')})"

FILL_FORWARD_BACKWARD = f"""
with {VALID_READINGS_CTE}, donors as (
    select reading_id, lag(aqi_bucket ignore nulls) over series as earlier,
        lead(aqi_bucket ignore nulls) over series as later
    from placed window series as (partition by city order by observed_at, reading_id))
select reading_id, city, observed_at, coalesce(timed.aqi_bucket, earlier, later) as aqi_bucket,
    case when timed.aqi_bucket is not null then null when earlier is not null then 'earlier'
         when later is not null then 'later' end as filled_from
from timed left join donors using (reading_id)"""

MEDIAN_FILL_MONTH = _median_fill_query("city", "year_no", "month_no")
MEDIAN_FILL_YEAR = _median_fill_query("city", "year_no")
MEDIAN_FILL_ENTITY = _median_fill_query("city")
MEDIAN_FILL_GLOBAL = _median_fill_query()

MEDIAN_FILL_CASCADE = f"""
with {_DATE_PARTS_CTE},
    by_month as ({median_fill_sql("dated", "city", "year_no", "month_no")}),
    by_year as ({median_fill_sql("by_month", "city", "year_no")}),
    by_city as ({median_fill_sql("by_year", "city")})
select reading_id, city, observed_at, {NUMERIC_COLUMNS_SQL} from ({median_fill_sql("by_city")})"""

CLEAN_PANEL = f"with {CLEANED_READINGS_CTE} select reading_id, city, observed_at, {NUMERIC_COLUMNS_SQL} from cleaned"

BAND_DAYS_BY_CITY = f"""
with {CLEANED_READINGS_CTE}, daily as (
    select city, observed_at::date, round(avg(aqi), 6) as mean_aqi
    from cleaned where observed_at is not null and aqi is not null group by all)
select city, {category("mean_aqi")} as category, count(*) as day_count from daily group by all"""

FILL_PROVENANCE = f"""
with {CITY_FILLED_CTE}, cells as (
    select city, column_name, v,
        if(observed_at is null, 0, (lag(v ignore nulls) over series is not null)::int
            + (lead(v ignore nulls) over series is not null)::int) as sides
    from {unpivot_sql("named")}
    window series as (partition by city, column_name, observed_at is null order by observed_at, reading_id))
select city, column_name, count(v) as observed,
    count(*) filter (v is null and sides = 2) as interpolated,
    count(*) filter (v is null and sides = 1) as edge_copied,
    count(*) filter (v is null and sides = 0) as left_to_median
from cells group by all"""

GAP_RUNS = f"""
with {VALID_READINGS_CTE}, cells as (
    select city, column_name, reading_id, observed_at, v,
        count(v) over (partition by city, column_name order by observed_at, reading_id) as seen,
        count(v) over (partition by city, column_name) as total
    from {unpivot_sql("placed")})
select column_name, first(reading_id order by observed_at, reading_id) as first_reading_id, city,
    min(observed_at) as first_at, max(observed_at) as last_at, count(*) as row_count,
    case when total = 0 then 'whole' when seen = 0 then 'leading' when seen = total then 'trailing'
         else 'inner' end as kind
from cells where v is null group by city, column_name, seen, total"""

IMPUTATION_BACKTEST = f"""
with {VALID_READINGS_CTE}, observations as (
    select column_name, v, epoch(observed_at) as t,
        lag(v) over series as v0, epoch(lag(observed_at) over series) as t0,
        lead(v) over series as v1, epoch(lead(observed_at) over series) as t1,
        median(v) over (partition by city, column_name, date_trunc('month', observed_at) order by reading_id
            rows between unbounded preceding and unbounded following exclude current row) as month_median
    from {unpivot_sql("placed")} where v is not null
    window series as (partition by city, column_name order by observed_at, reading_id)
), cases as (
    select *, coalesce(v0 + (v1 - v0) * (t - t0) / nullif(t1 - t0, 0), v0) as on_line
    from observations where v0 is not null and v1 is not null and month_median is not null)
select column_name, count(v) as case_count, sqrt(avg((on_line - v) ** 2)) as interpolation_rmse,
    sqrt(avg((month_median - v) ** 2)) as month_median_rmse
from (select unnest(string_split('{NUMERIC_COLUMNS_SQL}', ', ')) as column_name) left join cases using (column_name)
group by all"""
