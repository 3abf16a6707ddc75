"""DuckDB SQL equivalents of the feature queries."""

from hazeline.queries.common_sql import (
    NUMERIC_COLUMNS_SQL,
    LATE_READINGS_CTE,
    PARSED_READINGS_CTE,
    render_per_column,
    median_fill_sql,
    unpivot_sql,
)
from hazeline.schema import POLLUTANT_COLUMNS

NAN_TO_NULL = f"with {PARSED_READINGS_CTE} select * exclude (observed_at) from timed"

DROP_COLUMNS = (
    f"with {PARSED_READINGS_CTE} select * exclude (observed_at, aqi_bucket) from timed"
)

SELECT_BY_TYPE = (
    f"with {PARSED_READINGS_CTE} select reading_id, {NUMERIC_COLUMNS_SQL} from timed"
)

FEATURE_LABEL_SPLIT = f"""
select sample_id, aqi as label, {", ".join(f"{name} as feature_{index}" for index, name in enumerate(POLLUTANT_COLUMNS))}
from train_split"""

_SCALE_TEMPLATE = """(@ - (select avg(@) from train_split))
    / (select if(min(@) = max(@), 1, stddev_pop(@)) from train_split) as @"""

STANDARD_SCALE = f"""
select split_name, sample_id, {render_per_column(_SCALE_TEMPLATE, POLLUTANT_COLUMNS)}, aqi
from (select 'train' as split_name, * from train_split union all select 'test', * from test_split)"""

ONE_HOT_ENCODE = f"""
with {LATE_READINGS_CTE}, cities as (
    select city, row_number() over (order by city) - 1 as slot from readings where city is not null group by city
), buckets as (
    select aqi_bucket, row_number() over (order by aqi_bucket) - 1 + (select count(*) from cities) as slot
    from readings where aqi_bucket is not null group by aqi_bucket)
select update_id, (select count(distinct city) + count(distinct aqi_bucket) from readings)::int as slot_count,
    cities.slot::int as city_slot, buckets.slot::int as bucket_slot
from late left join cities using (city) left join buckets using (aqi_bucket)"""

PREPROCESS_FEATURES = f"""
with {PARSED_READINGS_CTE}, {LATE_READINGS_CTE}, filled as ({median_fill_sql("timed")}), medians as (
    select column_name, median(v) as middle from {unpivot_sql("timed", POLLUTANT_COLUMNS)} group by all
), scales as (
    select column_name, avg(v) as centre, if(min(v) = max(v), 1, stddev_pop(v)) as deviation
    from {unpivot_sql("filled", POLLUTANT_COLUMNS)} group by all
), cities as (
    select city, row_number() over (order by city) + {len(POLLUTANT_COLUMNS) - 1} as slot
    from readings where city is not null group by city)
select update_id, (list_position({list(POLLUTANT_COLUMNS)}, column_name) - 1)::int as slot, column_name as feature_name,
    coalesce((coalesce(v, middle) - centre) / deviation, 0) as feature_value
from {unpivot_sql("late", POLLUTANT_COLUMNS)} join medians using (column_name) join scales using (column_name)
union all
select update_id, slot::int, 'city=' || city, 1 from late join cities using (city)"""

ENCODE_CATEGORICALS = f"""
with {PARSED_READINGS_CTE}, {LATE_READINGS_CTE}, fitted as (select city, count(aqi) as labelled, avg(aqi) as mean_aqi from timed group by city)
select update_id, city, coalesce(labelled, 0) as fit_rows, coalesce(mean_aqi, (select avg(aqi) from timed)) as city_code
from late left join fitted using (city)"""

ORDERED_TARGET_STATISTICS = f"""
with {PARSED_READINGS_CTE}
select reading_id, city, count(aqi) over earlier as earlier_rows,
    (coalesce(sum(aqi) over earlier, 0) + avg(aqi) over ()) / (count(aqi) over earlier + 1) as city_code
from timed window earlier as (partition by city order by reading_id rows between unbounded preceding and 1 preceding)"""
