"""Partition the booster's training data into blocks, with each feature value binned to one byte.

Each partition holds one block, and each DataFrame row holds a chunk of that block: bin indices and residuals. Every
block emits histograms on every pass, and these are larger than a million packed rows, so the block count is kept low.
Parallelism comes from replicating each block across several lanes instead. Work is divided among the lanes first by
model, then by the trees in a pass.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, floor, sort_array

from hazeline import settings
from hazeline.functions.arrays import compute_bin_indices, group_by_min_rows
from hazeline.models.boosting_steps import NUM_BINS
from hazeline.models.column_pieces import ColumnChunks
from hazeline.models.regions import compute_regions
from hazeline.models.tree_arrays import TreeArrays
from hazeline.operators.columns import aggregate, as_doubles

_SCHEMA = "block bigint, lane bigint, size bigint, bins binary, residuals binary"

_BLOCK_BYTES = 256 * 1024 * 1024
_BUCKETS_PER_DOUBLING = 128

# Trees are evaluated once per region per chunk, and a large chunk has only slightly more regions than a small one.
_PIECE_ROWS = 750_000

# Up to this many rows, replicating a block to another lane is cheaper than shuffling an extra block's histograms.
_MIN_ROWS_PER_BLOCK = 1_000_000

# A double represents 53-bit integers exactly. Three bits are headroom for residuals that exceed the largest label.
_SUM_BITS = 50


class BlockLayout(NamedTuple):
    """A layout of ``blocks`` blocks of about ``block_rows`` rows, with ``lanes`` replicas per model group (team).

    Residuals are rounded to integer multiples of ``quantum`` before they are summed. It is a power of two just large
    enough to make every sum exact, so results do not depend on summation order.
    """

    blocks: int
    block_rows: int
    teams: list[list[int]]
    lanes: int
    quantum: float

    def team_of(self, lane: int) -> list[int]:
        """Return the IDs of the models assigned to a lane."""
        return self.teams[lane // self.lanes]


class BlockChunk(NamedTuple):
    """A deserialized chunk of a block's rows within a task.

    ``bins`` has one array row per feature. ``residuals`` has one per model assigned to the lane, or initially a single
    row shared by all models.
    """

    block: int
    lane: int
    bins: np.ndarray
    residuals: np.ndarray

    def residuals_after(
        self, index_in_group: int, cohorts: Sequence[TreeArrays]
    ) -> np.ndarray:
        """Return one model's residuals after subtracting the predictions of additional tree cohorts."""
        residuals = self.residuals[index_in_group if len(self.residuals) > 1 else 0]
        for cohort in cohorts:
            residuals = residuals - compute_regions(
                self.bins, cohort.columns, cohort.borders
            ).outputs(cohort)
        return residuals

    def packed(self) -> pa.RecordBatch:
        row = {"block": self.block, "lane": self.lane, "size": self.bins.shape[1]}
        return pa.RecordBatch.from_pylist(
            [row | {"bins": self.bins.tobytes(), "residuals": self.residuals.tobytes()}]
        )


def unpack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockChunk]:
    """Yield the chunks of a task's block as zero-copy views."""
    for batch in batches:
        for block, lane, size, bins, residuals in zip(*batch.columns):
            yield BlockChunk(
                block.as_py(),
                lane.as_py(),
                np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, size.as_py()),
                np.frombuffer(residuals.as_buffer(), np.float64).reshape(
                    -1, size.as_py()
                ),
            )


def choose_layout(
    spark: SparkSession,
    row_count: int,
    max_label: float,
    num_features: int,
    model_costs: Sequence[int],
) -> BlockLayout:
    """Balance the models into groups of similar cost, and choose block and lane counts that use all cores.

    The block count exceeds a group's core count only when the block size limits require it.
    """
    if not math.isfinite(max_label):
        raise ValueError("the label has infinite values")
    cores = spark.sparkContext.defaultParallelism
    model_groups = [[] for _ in range(min(len(model_costs), cores))]
    for model_id in sorted(range(len(model_costs)), key=lambda i: -model_costs[i]):
        min(model_groups, key=lambda group: sum(model_costs[i] for i in group)).append(
            model_id
        )

    cores_per_group = cores // len(model_groups)
    max_rows = min(
        settings.BLOCK_ROWS.of(spark),
        _BLOCK_BYTES / (num_features + 8 * max(map(len, model_groups))),
    )
    min_blocks = max(
        math.ceil(row_count / max_rows),
        min(math.ceil(row_count / _MIN_ROWS_PER_BLOCK), cores_per_group),
    )
    num_lanes = max(cores_per_group // min_blocks, 1)
    concurrent_blocks = cores_per_group // num_lanes
    num_blocks = math.ceil(min_blocks / concurrent_blocks) * concurrent_blocks
    quantum = math.ldexp(1, math.frexp(max_label * row_count)[1] - _SUM_BITS)
    return BlockLayout(
        num_blocks, math.ceil(row_count / num_blocks), model_groups, num_lanes, quantum
    )


def compute_table_borders(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Run ``compute_bin_borders`` on the given feature columns of a DataFrame."""
    with ColumnChunks(as_doubles(df, features)) as chunks:
        return compute_bin_borders(chunks, len(features))


def compute_bin_borders(chunks: ColumnChunks, num_features: int) -> np.ndarray:
    """Compute each feature's candidate borders: one that isolates missing values, followed by quantiles of all rows.

    The quantiles come from a histogram, which, unlike a percentile sketch, does not depend on row order. Its buckets
    are logarithmic in both the value and its offset from the minimum, so neither outliers nor a large constant offset
    reduce its resolution.
    """
    min_values = chunks.least[:num_features]

    def count_buckets(matrix: np.ndarray, _: int) -> Iterator[pa.RecordBatch]:
        for feature, (values, min_value) in enumerate(zip(matrix, min_values)):
            if bucket_stats := _bucket_counts(values, min_value):
                yield pa.record_batch(
                    {
                        "feature": np.full(len(bucket_stats["n"]), feature),
                        **bucket_stats,
                    }
                )

    counts_df = chunks.map(
        count_buckets,
        "feature bigint, bucket double, offset_bucket double, top double, n bigint",
    )
    buckets_df = aggregate(
        counts_df,
        ["feature", "bucket", "offset_bucket"],
        {"top": "max(top)", "n": "sum(n)"},
    )
    window = Window.partitionBy("feature")
    quantile = floor(
        F.sum("n").over(window.orderBy("top"))
        / F.sum("n").over(window)
        * (NUM_BINS - 3)
    )
    borders_df = (
        buckets_df.withColumn("quantile", quantile)
        .groupBy("feature", "quantile")
        .agg(F.min("top").alias("border"))
    )

    borders = np.full((num_features, NUM_BINS), np.inf)
    borders[:, 0] = -np.inf
    for feature, values in (
        borders_df.groupBy("feature").agg(sort_array(collect_list("border"))).collect()
    ):
        borders[feature, 1 : len(values) + 1] = values
    return borders


def _bucket_counts(values: np.ndarray, min_value: float) -> dict[str, np.ndarray]:
    """Return each non-empty bucket's two keys, maximum value and row count, or ``{}`` if all values are missing."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    if not len(distinct):
        return {}
    with np.errstate(all="ignore"):
        coords = np.array([distinct, distinct - min_value])
        buckets = np.rint(
            np.sign(coords) * _BUCKETS_PER_DOUBLING * (np.log2(np.abs(coords)) + 1100)
        )
    buckets[np.isnan(buckets)] = 0
    ends = np.flatnonzero(
        np.append((buckets[:, 1:] != buckets[:, :-1]).any(axis=0), True)
    )
    sizes = np.diff(counts.cumsum()[ends], prepend=0)
    return {
        "bucket": buckets[0, ends],
        "offset_bucket": buckets[1, ends],
        "top": distinct[ends],
        "n": sizes,
    }


def mean_label(chunks: ColumnChunks, quantum: float) -> float:
    """Return the mean of the last column, quantized before summing so the result does not depend on row order."""

    def sum_labels(matrix: np.ndarray, _: int) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"quanta": [np.rint(matrix[-1] / quantum).sum()]})

    return (
        chunks.map(sum_labels, "quanta double").agg(F.sum("quanta")).first()[0]
        * quantum
        / chunks.row_count
    )


def pack_blocks(
    chunks: ColumnChunks, borders: np.ndarray, base_score: float, layout: BlockLayout
) -> DataFrame:
    """Partition rows (features first, label last) into evenly sized blocks, regardless of their values.

    Rows are binned map-side, so the shuffle moves whole chunks at one byte per feature value.
    """
    total_lanes = len(layout.teams) * layout.lanes

    def split_and_bin(matrix: np.ndarray, row_offset: int) -> Iterator[pa.RecordBatch]:
        first_block, offset_in_block = divmod(row_offset, layout.block_rows)
        boundaries = range(
            layout.block_rows - offset_in_block, matrix.shape[1], layout.block_rows
        )
        for block, part in enumerate(np.split(matrix, boundaries, axis=1), first_block):
            yield BlockChunk(
                block,
                0,
                np.array(list(map(compute_bin_indices, borders, part)), np.uint8),
                part[-1] - base_score,
            ).packed()

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in group_by_min_rows(
            unpack_block(batches), _PIECE_ROWS, lambda part: part.bins.shape[1]
        ):
            *_, bins, residuals = zip(*parts)
            yield parts[0]._replace(
                bins=np.hstack(bins), residuals=np.hstack(residuals)
            ).packed()

    replicated_df = chunks.map(split_and_bin, _SCHEMA).withColumn(
        "lane", expr(f"explode(sequence(0L, {total_lanes - 1}))")
    )
    partitioned_df = replicated_df.repartitionById(
        layout.blocks * total_lanes, expr(f"int(block * {total_lanes} + lane)")
    )
    return partitioned_df.mapInArrow(concat_chunks, _SCHEMA)


def subtract_trees(
    blocks_df: DataFrame,
    cohorts_by_model: Mapping[int, Sequence[TreeArrays]],
    layout: BlockLayout,
) -> DataFrame:
    """Subtract the given trees' predictions from the residuals in each block."""

    def update_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in unpack_block(batches):
            lane_models = enumerate(layout.team_of(chunk.lane))
            residuals = [
                chunk.residuals_after(i, cohorts_by_model.get(model_id, ()))
                for i, model_id in lane_models
            ]
            yield chunk._replace(residuals=np.array(residuals)).packed()

    return blocks_df.mapInArrow(update_residuals, _SCHEMA)
