"""Data profiling: table shape, missing values, value frequencies and time series coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, try_divide

from hazeline.functions.sql_text import quote_identifier, quote_identifiers
from hazeline.functions.times import calendar_parts
from hazeline.operators.columns import (
    aggregate,
    nan_to_null,
    unpivot_summaries,
    with_expressions,
)
from hazeline.operators.medians import middle_values
from hazeline.operators.ordered import with_row_numbers
from hazeline.operators.panel import PanelSpec
from hazeline.workspace import materialize


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, an ``is_empty`` flag, the column count and the column names."""
    return df.agg(count("*").alias("row_count")).select(
        "row_count",
        (col("row_count") == 0).alias("is_empty"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute the count and fraction of null or NaN values per column in a single pass."""
    count_aggs = {
        name: f"struct(count(*) as row_count, count(*) - count({quote_identifier(name)}) as missing_count)"
        for name in df.columns
    }
    per_column = unpivot_summaries(
        aggregate(nan_to_null(df), [], count_aggs), [], df.columns
    )
    return per_column.withColumn(
        "missing_share", try_divide("missing_count", "row_count")
    )


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and the ``mean`` of non-missing values per column in a single pass."""
    summary_template = "struct(count(*) as row_count, count(*) - count({0}) as missing_count, avg({0}) as mean)"
    summaries = aggregate(
        nan_to_null(df),
        [],
        {name: summary_template.format(quote_identifier(name)) for name in columns},
    )
    return unpivot_summaries(summaries, [], columns)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value, with ``place`` 1 for the most frequent. Ties rank the smaller value first."""
    counts = materialize(
        aggregate(df.dropna(subset=[column]), [column], {"row_count": "count(*)"})
    )
    ranked = with_row_numbers(
        counts.withColumn("_rarity", -col("row_count")),
        ["_rarity", column],
        "place",
        first=1,
    )
    return ranked.drop("_rarity")


def get_first_rows(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows in ``order``, numbered by ``row_no``. Each task emits at most that many."""
    first_rows = df.orderBy(*order).limit(num_rows)
    return nan_to_null(first_rows).withColumn(
        "row_no", row_number().over(Window.orderBy(*order))
    )


def profile_time_coverage(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Report each entity's null, duplicate and conflicting timestamps, time range, and days with and without data.

    Rows are aggregated in stages (by timestamp, day, then entity), so no single task processes all rows of a hot key.
    """
    time_col = quote_identifier(panel.time)
    values_struct = f"struct({quote_identifiers(panel.values)})"
    per_timestamp = aggregate(
        panel.select(df),
        [panel.entity, panel.time],
        {
            "_rows": "count(*)",
            "_conflicting": f"min({values_struct}) != max({values_struct})",
        },
    )
    per_day = aggregate(
        per_timestamp.withColumn("_day", col(panel.time).cast("date")),
        [panel.entity, "_day"],
        {
            "_rows": "sum(_rows)",
            "_times": "count(*)",
            "_conflicts": "count_if(_conflicting)",
            "_first": f"min({time_col})",
            "_last": f"max({time_col})",
        },
    )
    return aggregate(
        per_day,
        [panel.entity],
        {
            "row_count": "sum(_rows)",
            "bad_date_rows": "sum(if(_day is null, _rows, 0))",
            "repeated_rows": "sum(if(_day is null, 0, _rows - _times))",
            "conflicting_times": "sum(if(_day is null, 0, _conflicts))",
            "first_at": "min(_first)",
            "last_at": "max(_last)",
            "days_reported": "count(_day)",
            "days_absent": "coalesce(datediff(max(_day), min(_day)) + 1 - count(_day), 0)",
        },
    )


def summarize_by_month(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Compute non-missing and missing counts, min, median, mean and max per entity, calendar month and column."""
    date_parts = calendar_parts(panel.time)
    keys = [panel.entity, *date_parts]
    extra_aggs = {"_rows": "count(*)"}
    summary_exprs = {}
    for name, alias in panel.aliases.items():
        value_col = quote_identifier(name)
        extra_aggs |= {
            f"{alias}_{agg_func}": f"{agg_func}(double({value_col}))"
            for agg_func in ("min", "avg", "max")
        }
        summary_exprs[
            name
        ] = f"""struct(
            {value_col}.count as value_count, _rows - {value_col}.count as missing_count, {alias}_min as min_value,
            {value_col}.median as median_value, {alias}_avg as mean_value, {alias}_max as max_value)"""
    monthly_stats = middle_values(
        panel.select(df).filter(panel.placed).withColumns(date_parts),
        keys,
        panel.values,
        extra_aggs,
    )
    return unpivot_summaries(
        with_expressions(monthly_stats, summary_exprs), keys, panel.values
    )
