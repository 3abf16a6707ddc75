"""Skew-resistant cumulative window functions, implemented as a parallel prefix scan.

A regular window sorts an entire series in one task. Here a long series is range-partitioned into slices of roughly
equal size on its full sort key, so even rows with the same timestamp are distributed. Each slice is aggregated to a
summary, and a window over those few summaries computes the values carried in from the preceding and following slices.
These values are added as carry-in rows at the slice's boundaries, so every slice can then be windowed independently.
The choice of split points affects only load balancing, never the result.

Throughout this module, ``partition_cols`` lists the columns that identify a series (empty for a global ordering), and
``order`` lists the columns that sort it, ascending with nulls first. Together they must form a unique key.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from hazeline import settings
from hazeline.functions.sql_text import quote_identifier, quote_identifiers
from hazeline.operators.columns import aggregate, with_expressions
from hazeline.operators.joins import semi_join
from hazeline.workspace import materialize

# Approximate limit. The split points are copied to every task, and a single task windows each series' summaries.
MAX_SPLIT_POINTS = 32_768

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_LONG_SERIES_ROWS = 8_000_000

# Each side's value is also the sort position of its carry-in row; data rows sort between them, at 0.
_BEFORE, _AFTER = -1, 1


class _ScanSpec(NamedTuple):
    """A window function template, the output suffix for each side it scans, and its slice aggregation function."""

    function: str
    sides: Mapping[int, str]
    summarise: Callable[
        [DataFrame, Sequence[str], Sequence[str], Mapping[str, str]], DataFrame
    ]

    def over(
        self, expr: str, side: int, keys: Sequence[str], order: Sequence[str]
    ) -> str:
        """Build SQL that applies the function to ``expr`` over the rows strictly before or after the current row."""
        # A frame that ends at "unbounded following" is recomputed for every row, so reverse the sort to look ahead.
        partition = f"partition by {quote_identifiers(keys)}" if keys else ""
        sort = ", ".join(
            f"{quote_identifier(name)} {'asc' if side == _BEFORE else 'desc'}"
            for name in order
        )
        frame = "rows between unbounded preceding and 1 preceding"
        return (
            f"{self.function.format(expr)} over ({partition} order by {sort} {frame})"
        )


def with_neighbours(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
) -> DataFrame:
    """Add each named SQL expression's previous and next non-null values as ``<name>_before`` and ``<name>_after``."""
    spec = _ScanSpec(
        "last({}, true)", {_BEFORE: "_before", _AFTER: "_after"}, _slice_boundary_values
    )
    return _prefix_scan(df, partition_cols, order, values, spec)


def with_preceding_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
) -> DataFrame:
    """Add each named SQL expression's sum over the preceding rows of the series, or 0 if there are none."""
    totals = _prefix_scan(
        df,
        partition_cols,
        order,
        values,
        _ScanSpec("sum({})", {_BEFORE: ""}, _slice_totals),
    )
    return with_expressions(
        totals, {name: f"coalesce({quote_identifier(name)}, 0)" for name in values}
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers across the whole table, sorted by ``order`` and starting at ``first``."""
    return with_preceding_sums(df, [], order, {output_col: "1"}).withColumn(
        output_col, col(output_col) + first
    )


def _slice_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    return aggregate(df, keys, {name: f"sum({expr})" for name, expr in values.items()})


def _slice_boundary_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Return the last and first non-null value of each expression per slice.

    These can only occur in the last or first row with a given null mask, so only those rows are searched per column.
    """
    fields = ", ".join(
        f"{expr} as {quote_identifier(name)}" for name, expr in values.items()
    )
    null_mask = ", ".join(f"({expr}) is null" for expr in values.values())
    packed = df.selectExpr(
        *map(quote_identifier, keys),
        f"array({null_mask}) as _nulls",
        f"struct(struct({quote_identifiers(order)}) as _at, {fields}) as _row",
    )
    boundary_rows = aggregate(
        packed, [*keys, "_nulls"], {"_ends": "array(min(_row), max(_row))"}
    )
    boundary_aggs = {
        f"{name}{suffix}": f"{agg_func}({quote_identifier(name)}, _at) filter (where {quote_identifier(name)} is not null)"
        for name in values
        for suffix, agg_func in (("_before", "max_by"), ("_after", "min_by"))
    }
    return aggregate(boundary_rows.select(*keys, inline("_ends")), keys, boundary_aggs)


def _prefix_scan(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    spec: _ScanSpec,
) -> DataFrame:
    split_points = _compute_slice_boundaries(df, partition_cols, order)
    if split_points is None:
        return _with_window_columns(df, partition_cols, order, values, spec)

    sliced = _with_slice_id(df, [*partition_cols, *order], split_points)
    slice_keys = [*partition_cols, "_slice"]
    split_series_df = (
        semi_join(sliced, split_points, partition_cols[0]) if partition_cols else sliced
    )
    carry_structs = []
    for side, suffix in spec.sides.items():
        carry_exprs = [
            f"{spec.over(quote_identifier(name + suffix), side, partition_cols, ['_slice'])} as {quote_identifier(name)}"
            for name in values
        ]
        carry_structs.append(
            f"struct({side} as _side, struct({', '.join(carry_exprs)}) as _inherited)"
        )
    carry_rows = (
        spec.summarise(split_series_df, slice_keys, order, values)
        .withColumn("_edges", F.expr(f"array({', '.join(carry_structs)})"))
        .select(*slice_keys, inline("_edges"))
    )

    padded = sliced.withColumn("_side", lit(0)).unionByName(
        carry_rows, allowMissingColumns=True
    )
    padded_values = {
        name: f"if(_side = 0, {expr}, _inherited.{quote_identifier(name)})"
        for name, expr in values.items()
    }
    windowed = _with_window_columns(
        padded, slice_keys, ["_side", *order], padded_values, spec
    )
    return windowed.filter("_side = 0").drop("_slice", "_side", "_inherited")


def _with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    spec: _ScanSpec,
) -> DataFrame:
    # Repartition first; otherwise Spark computes every window input before the shuffle and shuffles those columns too.
    if keys:
        df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    input_exprs = {
        f"_input{position}": expr for position, expr in enumerate(values.values())
    }
    window_exprs = {
        name + suffix: spec.over(column, side, keys, order)
        for side, suffix in spec.sides.items()
        for name, column in zip(values, input_exprs)
    }
    return with_expressions(with_expressions(df, input_exprs), window_exprs).drop(
        *input_exprs
    )


def _compute_slice_boundaries(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Sample the sort keys at which new slices start. Return None if every series is small enough for one task."""
    spark = df.sparkSession
    lengths = aggregate(df, partition_cols, {"_length": "count(*)"})
    row_count, max_length = lengths.selectExpr(
        "coalesce(sum(_length), 0)", "coalesce(max(_length), 0)"
    ).first()
    rows_per_task = min(
        row_count // settings.shuffle_partitions(spark), _LONG_SERIES_ROWS
    )
    rows_per_slice = max(
        settings.SLICE_ROWS.of(spark),
        rows_per_task // _SLICES_PER_PARTITION,
        row_count // MAX_SPLIT_POINTS,
    )
    if max_length <= max(rows_per_task, rows_per_slice):
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sampled_keys = df.select(*partition_cols, *order).sample(
        fraction=samples_per_slice / rows_per_slice, seed=settings.SEED
    )
    ranked = sampled_keys.withColumn(
        "_rank", row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
    )
    return materialize(
        ranked.filter(col("_rank") % samples_per_slice == 0).drop("_rank")
    )


def _with_slice_id(
    df: DataFrame, sort_key: Sequence[str], split_points: DataFrame
) -> DataFrame:
    """Add ``_slice``, the number of split points at or before each row, by binary search unrolled into projections."""
    key = struct(*sort_key)
    sorted_split_points = split_points.agg(sort_array(collect_list(key))).scalar()
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(split_points.count().bit_length())):
        probe_index = col("_slice") + (1 << bit)
        should_advance = try_element_at(sorted_split_points, probe_index) <= key
        df = df.withColumn(
            "_slice", when(should_advance, probe_index).otherwise(col("_slice"))
        )
    return df
