"""Column expressions for timezone-naive timestamps, all independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    from_csv,
    hour,
    make_dt_interval,
    month,
    trunc,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DataType, TimestampType

ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

_NUMERIC_FORMAT_PATTERN = re.compile(r"(?:yyyy|MM(?!M)|dd|HH|mm|ss|[-/.:, ])+")


def parse_time(col_name: str, *formats: str) -> Column:
    """Parse a string column as a timestamp, returning null unless it is valid and exactly matches one of ``formats``.

    Formats are Spark datetime patterns, such as ``dd/MM/yyyy``, and the first match is used. Defaults to
    ``ISO_FORMATS``.
    """
    return coalesce(
        *[_parse_with_format(col(col_name), fmt) for fmt in formats or ISO_FORMATS]
    )


def _parse_with_format(text: Column, fmt: str) -> Column:
    if fmt in ISO_FORMATS:
        timestamp = text.try_cast("timestamp_ntz")
    else:
        timestamp = from_csv(
            text, "time timestamp_ntz", {"timestampNTZFormat": fmt, "sep": "\x1f"}
        )["time"]
    if not _NUMERIC_FORMAT_PATTERN.fullmatch(fmt):
        return timestamp
    # Without this check, the parsers would also accept "2020-03", quoted dates, trailing text, and the year 0.
    pattern = re.sub(
        "[yMdHms]", "[0-9]", re.escape(fmt).replace("yyyy", "(?!0000)yyyy")
    )
    return when(text.rlike(rf"\A{pattern}\z"), timestamp)


def epoch_seconds(time_col: str, data_type: DataType) -> Column:
    """Convert a date or timestamp column to fractional seconds since the Unix epoch."""
    if isinstance(data_type, TimestampType):
        return unix_micros(time_col) / 1e6
    elapsed = col(time_col).cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND")) / 1e6


def calendar_parts(time_col: str) -> dict[str, Column]:
    """Return the ``year_no`` and ``month_no`` expressions for a timestamp column."""
    return {"year_no": year(time_col), "month_no": month(time_col)}


def hour_start(time_col: str) -> Column:
    """Truncate a timezone-naive timestamp to the hour. ``date_trunc`` would convert it via the session time zone."""
    return col(time_col).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")
