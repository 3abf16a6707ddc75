"""Median computation for groups of any size.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory, so this module only sorts
groups known to be small. Large groups use iterative histogram refinement: each task builds a partial histogram, the
merged counts identify the buckets containing the middle ranks, and the next pass subdivides only those. A bucket is
resolved once it holds a single distinct value. This takes two passes for typical data and at most four.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hazeline import settings
from hazeline.functions.arrays import group_by_min_rows
from hazeline.functions.sql_text import quote_identifier, quote_identifiers
from hazeline.operators.columns import (
    aggregate,
    as_doubles,
    nan_to_null,
    with_expressions,
)
from hazeline.operators.joins import null_safe_join, semi_join, with_join_hint
from hazeline.workspace import materialize

# The relative rank error of an approximate median is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000

# The initial histogram is log-scaled (1,024 buckets per power of two), so it needs no range and is robust to outliers.
_FIRST_BUCKET = "floor(signum(_value) * 1024 * (log2(abs(_value)) + 1100))"

# Dropping this many low bits of a double gives buckets of similar width. Tasks sort one buffer of values at a time.
_BITS_WITHIN_BUCKET = 42
_MAX_BUFFERED_VALUES = 3_000_000

# An initial bucket holds fewer than 2^44 distinct doubles, so three refinement passes with this fan-out resolve it.
_DIVISIONS = 2**16


class GroupsBySize(NamedTuple):
    """Rows split by whether their group is small enough to sort in one task. A field with no groups is None."""

    small: DataFrame | None
    large: DataFrame | None


def split_by_group_size(df: DataFrame, keys: Sequence[str]) -> GroupsBySize:
    """Split the rows into small and large groups based on each group's row count."""
    threshold = settings.MEDIAN_ROWS.of(df.sparkSession)
    sizes_df = aggregate(df, keys, {"_size": "count(*)"})
    min_size, max_size = sizes_df.selectExpr(
        "coalesce(min(_size), 0)", "coalesce(max(_size), 0)"
    ).first()
    if max_size <= threshold:
        return GroupsBySize(df, None)
    if min_size > threshold:
        return GroupsBySize(None, df)
    large_keys_df = materialize(sizes_df.filter(col("_size") > threshold).select(*keys))
    hinted_keys_df = with_join_hint(large_keys_df)
    candidates_df = semi_join(df, large_keys_df, keys[0])
    return GroupsBySize(
        null_safe_join(df, hinted_keys_df, keys, "anti"),
        null_safe_join(candidates_df, hinted_keys_df, keys, "semi"),
    )


def middle_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group, with a struct of exact median statistics for each column.

    ``count`` is the number of non-missing values, n, and ``median`` is their median. ``below``, ``middle`` and
    ``above`` are the values at 1-based rank n div 2 and the next two ranks, or null if the rank is out of range.
    ``extra_aggs`` maps output names to additional SQL aggregates.
    """
    small_groups_df, large_groups_df = split_by_group_size(nan_to_null(df), keys)
    if large_groups_df is None:
        return _middle_values_by_sort(small_groups_df, keys, columns, extra_aggs or {})
    stats_df = middle_values_by_histogram(large_groups_df, keys, columns)
    if extra_aggs:
        stats_df = null_safe_join(
            aggregate(large_groups_df, keys, extra_aggs), stats_df, keys
        )
    return (
        stats_df
        if small_groups_df is None
        else stats_df.unionByName(
            _middle_values_by_sort(small_groups_df, keys, columns, extra_aggs or {})
        )
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> dict[str, float | None]:
    """Return each column's global median, or None if it has no values. Passing a known ``row_count`` saves a scan."""
    if not columns:
        return {}
    is_small = (
        df.count() if row_count is None else row_count
    ) <= settings.MEDIAN_ROWS.of(df.sparkSession)
    cleaned_df = nan_to_null(df)
    stats_df = (
        _middle_values_by_sort(cleaned_df, [], columns, {})
        if is_small
        else middle_values_by_histogram(cleaned_df, [], columns)
    )
    return dict(
        zip(
            columns,
            stats_df.selectExpr(
                *[f"{quote_identifier(name)}.median" for name in columns]
            ).first(),
        )
    )


def estimate_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's ``count`` and approximate ``median`` per group, in one pass with bounded memory."""
    agg_template = f"struct(count({{0}}) as count, percentile_approx({{0}}, 0.5, {_SKETCH_ACCURACY}) as median)"
    return aggregate(
        nan_to_null(df),
        keys,
        {name: agg_template.format(quote_identifier(name)) for name in columns},
    )


def middle_values_by_histogram(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``middle_values`` for NaN-free input using histograms. Memory use is independent of group size."""
    series_keys = [*keys, "_column"]
    explode_expr = f"posexplode(cast(array({quote_identifiers(columns)}) as array<double>)) as (_column, _value)"
    cells = df.selectExpr(*map(quote_identifier, keys), explode_expr)

    histogram_df = (
        _histogram(cells, series_keys, _FIRST_BUCKET)
        if keys
        else _build_initial_histogram(as_doubles(df, columns))
    )
    counts_df = histogram_df.withColumns(
        {
            "_count": F.sum("_size").over(Window.partitionBy(*series_keys)),
            "_before": lit(0),
        }
    )
    buckets_df = materialize(_filter_median_buckets(counts_df, series_keys))

    is_unresolved = "_low < _high"
    sub_bucket_expr = f"if(_size <= {_DIVISIONS}, _value, rint((_value - _low) / (_high - _low) * {_DIVISIONS}))"
    while not buckets_df.filter(is_unresolved).isEmpty():
        candidates_df = null_safe_join(
            cells,
            with_join_hint(buckets_df.filter(is_unresolved)),
            series_keys,
            "inner",
        ).filter("_value between _low and _high")
        refined_df = _filter_median_buckets(
            _histogram(
                candidates_df, [*series_keys, "_count", "_before"], sub_bucket_expr
            ),
            series_keys,
        )
        buckets_df = materialize(
            refined_df.unionByName(buckets_df.filter(f"({is_unresolved}) is not true"))
        )

    # At most three buckets remain per group and column. Each starts at rank ``_before`` + 1.
    value_exprs = [
        f"max(if({rank} - _before between 1 and _size, _low, null))"
        for rank in _middle_ranks("_count")
    ]
    stats_df = aggregate(
        buckets_df, series_keys, {"_middle": _middle("max(_count)", value_exprs)}
    )
    pivot_exprs = {
        name: f"first(_middle) filter (where _column = {i})"
        for i, name in enumerate(columns)
    }
    return aggregate(stats_df, keys, pivot_exprs)


def _histogram(cells: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    agg_exprs = {
        "_size": "count(_value)",
        "_low": "min(_value)",
        "_high": "max(_value)",
    }
    return aggregate(
        cells.withColumn("_bucket", expr(bucket)), [*keys, "_bucket"], agg_exprs
    ).drop("_bucket")


def _build_initial_histogram(numbers: DataFrame) -> DataFrame:
    """Build the initial histogram for ungrouped data. Tasks sort and count locally to avoid one Spark row per value."""
    rows_per_chunk = _MAX_BUFFERED_VALUES // len(numbers.columns)

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in group_by_min_rows(batches, rows_per_chunk):
            for i, column in enumerate(pa.Table.from_batches(chunk).columns):
                # Adding zero normalizes -0.0 to 0.0, so equal values have the same bit pattern.
                buckets = _bucket_sorted_values(
                    np.sort(column.drop_null().to_numpy()) + 0.0
                )
                yield pa.record_batch(
                    {"_column": np.full(len(buckets["_size"]), i, np.int32), **buckets}
                )

    partials_df = numbers.mapInArrow(
        build_partial_histograms,
        "_column int, _bucket bigint, _size bigint, _low double, _high double",
    )
    agg_exprs = {"_size": "sum(_size)", "_low": "min(_low)", "_high": "max(_high)"}
    return aggregate(partials_df, ["_column", "_bucket"], agg_exprs).drop("_bucket")


def _bucket_sorted_values(sorted_values: np.ndarray) -> dict[str, Sequence]:
    """Return the non-empty buckets. Empty input gives one empty bucket, so the column still gets a count of 0."""
    if not len(sorted_values):
        return {
            "_bucket": [0],
            "_size": [0],
            **dict.fromkeys(["_low", "_high"], pa.nulls(1, pa.float64())),
        }
    bucket_ids = sorted_values.view(np.int64) >> _BITS_WITHIN_BUCKET
    offsets = np.flatnonzero(
        np.concatenate([[True], bucket_ids[1:] != bucket_ids[:-1], [True]])
    )
    starts, ends = offsets[:-1], offsets[1:] - 1
    return {
        "_bucket": bucket_ids[starts],
        "_size": np.diff(offsets),
        "_low": sorted_values[starts],
        "_high": sorted_values[ends],
    }


def _filter_median_buckets(
    buckets_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Keep only the buckets that contain a middle rank.

    On input, ``_before`` counts the values below the parent range. On output, it counts the values below the bucket.
    """
    window = Window.partitionBy(*series_keys, "_before").orderBy("_low")
    ranked_df = buckets_df.withColumn(
        "_before", col("_before") + F.sum("_size").over(window) - col("_size")
    )
    first_rank, _, last_rank = _middle_ranks("_count")
    return ranked_df.filter(
        f"_before < {last_rank} and _before + _size >= {first_rank}"
    )


def _middle_values_by_sort(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    sorted_array_exprs = {
        name: f"sort_array(collect_list(double({quote_identifier(name)})))"
        for name in columns
    }
    stats_exprs = {}
    for name in columns:
        count = f"bigint(size({quote_identifier(name)}))"
        stats_exprs[name] = _middle(
            count,
            [
                f"get({quote_identifier(name)}, int({rank} - 1))"
                for rank in _middle_ranks(count)
            ],
        )
    return with_expressions(
        aggregate(df, keys, sorted_array_exprs | dict(extra_aggs)), stats_exprs
    )


def _middle_ranks(count: str) -> list[str]:
    return [f"({count} div 2 + {offset})" for offset in range(3)]


def _middle(count: str, values: Sequence[str]) -> str:
    below, middle, above = values
    median = f"if({count} % 2 = 1, {middle}, ({below} + {middle}) / 2)"
    return f"struct({count} as count, {below} as below, {middle} as middle, {above} as above, {median} as median)"
