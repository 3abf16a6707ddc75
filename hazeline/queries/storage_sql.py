"""The storage queries in DuckDB SQL."""

from hazeline.functions.csv_fields import MISSING_TOKENS
from hazeline.queries.common_sql import (
    NUMERIC_COLUMNS_SQL,
    DECIMAL_PATTERN,
    LATE_READINGS_CTE,
    NAN_AS_NULL,
    VALID_READINGS_CTE,
    PARSED_READINGS_CTE,
    render_per_column,
    interpolated,
)
from hazeline.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, SOURCE_NAMES

# Latin-1 byte values map directly to Unicode code points.
_DECODE_LATIN_1_SQL = """coalesce(array_to_string(
    list_transform(regexp_extract_all(hex(file_bytes), '..'), lambda pair: chr(('0x' || pair)::int)), ''), '')"""

_UPLOADS_CTE = rf"""texts as (
    select file_id, string_split({_DECODE_LATIN_1_SQL}, chr(10)) as parts from csv_files
), raw_lines as (
    select file_id, generate_subscripts(parts, 1) as line_no, regexp_replace(unnest(parts), '\r$', '') as line
    from texts
), lines as (
    select file_id, line_no, line_no = min(line_no) over (partition by file_id) as is_header,
        list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field like '"%', replace(field[2:-2], '""', '"'), field)) as fields
    from raw_lines where line != ''
), headers as (
    select file_id, fields as raw_names, list_transform(fields, lambda name: replace(name, '.', '_')) as safe_names,
        len(fields) as width, list_unique(safe_names) < width as name_clash
    from lines where is_header
), data_lines as (
    select *, list_transform(fields, lambda field: if(field in {MISSING_TOKENS}, null, field)) as cells
    from lines join headers using (file_id) where not is_header)"""

CSV_FILE_AUDIT = f"""
with {_UPLOADS_CTE}, counts as (
    select file_id, count(*) as n, count(*) filter (len(fields) < width) as short,
        count(*) filter (len(fields) > width) as long
    from data_lines group by file_id)
select file_id, octet_length(file_bytes) as size_bytes, try(decode(file_bytes)) is not null as valid_utf8,
    coalesce(width, 0)::int as header_fields, coalesce(n, 0) as data_lines, coalesce(short, 0) as short_lines,
    coalesce(long, 0) as long_lines, coalesce(name_clash, false) as name_clash,
    nullif(min(file_id) over (partition by file_bytes), file_id) as copy_of
from csv_files left join headers using (file_id) left join counts using (file_id)"""

CSV_COLUMN_TYPES = f"""
with {_UPLOADS_CTE}, numbered as (
    select *, generate_subscripts(raw_names, 1)::int as column_no from data_lines
    where file_id not in (select file_id from data_lines where len(fields) > width))
select file_id, column_no, raw_names[column_no] as raw_name, safe_names[column_no] as column_name,
    count(*) - count(cells[column_no]) as missing_count,
    case when bool_and(regexp_full_match(coalesce(cells[column_no], ''), '[+-]?[0-9]{{1,18}}')) then 'bigint'
         when bool_and(regexp_full_match(coalesce(cells[column_no], '0'), '{DECIMAL_PATTERN}')) then 'double'
         else 'string' end as inferred_type
from numbered group by all"""

_NUMERIC_CHECKS_SQL = ", ".join(
    f"if(bool_or(not regexp_full_match({name}, '{DECIMAL_PATTERN}')), 'not a number in {SOURCE_NAMES[name]}', null)"
    for name in sorted(NUMERIC_COLUMNS, key=SOURCE_NAMES.get)
)

_RECORDS_CTE = f"""{_UPLOADS_CTE}, records as (
    select file_id, name_clash, len(fields) > width as too_long,
        {", ".join(f"cells[list_position(safe_names, '{SOURCE_NAMES[name]}')] as {name}" for name in RECORD_COLUMNS)}
    from data_lines
), rejected as (
    select file_id, concat_ws('; ', if(bool_or(too_long), 'a line has more fields than the header', null),
        {_NUMERIC_CHECKS_SQL}, if(bool_or(name_clash), 'two column names clash', null)) as reason
    from records group by file_id having reason != '')"""

CSV_SCAN_LATIN1 = INGEST_JOB = f"""
with {_RECORDS_CTE}
select file_id, city, date_text, {render_per_column("try_cast(@ as double) as @")}, aqi_bucket
from records anti join rejected using (file_id)"""

REJECTED_UPLOADS = f"with {_RECORDS_CTE} select * from rejected"

SANITIZE_COLUMN_NAMES = f"""
with {_UPLOADS_CTE}
select raw_name, replace(raw_name, '.', '_') as column_name, count(distinct file_id) as file_count
from (select file_id, unnest(raw_names) as raw_name from headers) group by all"""

_DOCUMENTS_CTE = """documents as materialized (
    select line_id, json_text::json as document from collection_dump
    where if(json_valid(json_text), json_type(json_text) = 'OBJECT', false))"""

_JSON_NUMERIC_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _document_value_sql(key: str, column_name: str) -> str:
    if column_name in NUMERIC_COLUMNS:
        number_sql = f"nullif(try_cast(document ->> '{key}' as double), 'nan'::double)"
        return f"if(json_type(document, '{key}') in {_JSON_NUMERIC_TYPES}, {number_sql}, null) as {column_name}"
    return f"if(json_type(document, '{key}') = 'VARCHAR', document ->> '{key}', null) as {column_name}"


DOCUMENT_SCAN = f"""
with {_DOCUMENTS_CTE}
select line_id, {_document_value_sql("_id", "doc_id")},
    {", ".join(_document_value_sql(SOURCE_NAMES[name], name) for name in RECORD_COLUMNS)},
    coalesce(array_to_string(list_sort(list_filter(
        json_keys(document), lambda name: name not in {("_id", *SOURCE_NAMES.values())})), ','), '') as other_keys
from documents"""

DOCUMENT_KEY_PROFILE = f"""
with {_DOCUMENTS_CTE}, entries as (
    select entry.key as key_name, if(entry.value::varchar = 'NaN', 'NULL', entry.type) as value_type
    from documents, json_each(document) as entry)
select key_name, (select count(*) from documents) as document_count,
    (select count(*) from documents) - count(*) as absent_count,
    count(*) filter (value_type = 'NULL') as null_count,
    count(*) filter (value_type in {_JSON_NUMERIC_TYPES}) as number_count,
    count(*) - null_count - number_count as other_count,
    case when other_count > 0 then 'other' when number_count > 0 then 'numeric' else 'empty' end as kind
from entries group by key_name"""

DOCUMENT_APPEND = f"""
select * replace ({render_per_column(NAN_AS_NULL)}) from (
    select 0 as load_no, reading_id as source_id, {render_per_column("@", RECORD_COLUMNS)} from readings
    union all
    select unnest([1, 2]), update_id, {render_per_column("@", RECORD_COLUMNS)} from late_readings)"""

SPLIT_CSV_SCAN = "select 'train' as split_name, * from train_split union all select 'test', * from test_split"

_LATEST_READINGS_CTE = f"""{VALID_READINGS_CTE}, {LATE_READINGS_CTE}, winners as (
    select city, observed_at, origin, source_id, {NUMERIC_COLUMNS_SQL}, aqi_bucket from (
        select *, 'stored' as origin, reading_id as source_id from placed
        union all by name
        select *, 'late' as origin, update_id as source_id from late where city is not null and observed_at is not null)
    qualify row_number() over (
        partition by city, observed_at order by delivered_at desc nulls last, source_id desc) = 1)"""

UPSERT_READINGS = f"with {_LATEST_READINGS_CTE} select * from winners"

REFRESH_AFTER_LATE_ROWS = f"""
with {_LATEST_READINGS_CTE}
select city, observed_at, bool_or(origin = 'late') over (partition by city) as refreshed, {NUMERIC_COLUMNS_SQL}
from ({interpolated("winners", "observed_at")})"""

SORT_ENTITY_TIME = f"""
with {PARSED_READINGS_CTE}
select reading_id, city, observed_at,
    row_number() over (order by city nulls last, observed_at nulls last, reading_id) as row_no
from timed"""
