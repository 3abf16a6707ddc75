"""DuckDB SQL equivalents of the jobs that produce exact results."""

from hazeline.queries.common_sql import (
    PARSED_READINGS_CTE,
    interpolated,
    median_fill_sql,
    unpivot_sql,
)

EXPLORATION_JOB = f"""
with {PARSED_READINGS_CTE}, kept as (select * from timed where city is not null),
    interpolated as ({interpolated("kept")}), cleaned as ({median_fill_sql("interpolated")})
select * from (
    select column_name, count(*) as rows_before, count(*) - count(v) as missing_before, avg(v) as mean_before
    from {unpivot_sql("timed")} group by all
) join (
    select column_name, count(*) - count(v) as missing_interpolated from {unpivot_sql("interpolated")} group by all
) using (column_name) join (
    select column_name, count(*) as rows_after, count(*) - count(v) as missing_after, avg(v) as mean_after
    from {unpivot_sql("cleaned")} group by all
) using (column_name)"""
