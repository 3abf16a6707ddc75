"""Run one boosting pass over all blocks, advancing every in-progress cohort of trees by one step.

A pass consists of a list of requests. Each block computes a histogram or leaf statistics for each request, and these
partial results are combined by tree aggregation over successive shuffles. Only the results derived from the totals are
collected to the driver: a split, or a cohort's leaf values.
"""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.models.boosting_blocks import BlockLayout, BlockChunk, unpack_block
from hazeline.models.boosting_steps import (
    Histogram,
    BlockRows,
    PackedHistogram,
    LeafStats,
    merge_histograms,
    merge_leaf_stats,
    find_best_splits,
    fit_leaves,
    pack_histogram,
    build_histograms,
    compute_region_leaf_stats,
)
from hazeline.models.regions import Regions, compute_regions
from hazeline.models.tree_arrays import TreeArrays

_SCHEMA = "question bigint, block bigint, payload binary"
_RESULTS_PER_MERGE = 16

# Scoring the borders of one node takes about as long as scanning this many rows.
_ROWS_PER_NODE = 500

# Trees share one scan as long as their joint histogram stays small and has enough rows per non-empty node.
_MAX_JOINT_NODES = 200
_ROWS_PER_JOINT_NODE = 1_000


def estimate_search_cost(row_count: int, level: int) -> int:
    """Estimate the cost of one split search at the given level, in units of rows scanned."""
    return row_count + (_ROWS_PER_NODE << level)


class ModelAssignment(NamedTuple):
    """One model's state in a pass. ``unstored`` holds finished trees not yet applied to the blocks' residuals."""

    tree_depth: int
    learning_rate: float
    unstored: list[TreeArrays]
    growing: list[TreeArrays]


class _SplitRequest(NamedTuple):
    """A request for the ``count`` best next splits of a tree, given its existing splits."""

    columns: np.ndarray
    borders: np.ndarray
    count: int

    def cost(self, row_count: int) -> int:
        # Below the root, several trees share one scan of the rows: about six at first, and fewer at each level.
        level = len(self.columns)
        return estimate_search_cost(
            row_count * (level + 3) // 24 if level else row_count, level
        )

    def send(self, stats: Histogram) -> tuple:
        return tuple(pack_histogram(stats))

    def add(self, partials: Sequence[tuple]) -> Histogram:
        return merge_histograms([PackedHistogram(*packed) for packed in partials])

    def conclude(self, total: Histogram) -> list[tuple]:
        return find_best_splits(total, len(self.columns), self.count)


class _LeafRequest(NamedTuple):
    """A request for the leaf values of a cohort that has reached full depth."""

    splits: np.ndarray
    learning_rate: float

    def cost(self, row_count: int) -> int:
        return row_count * self.splits.shape[1] // 4

    def send(self, stats: LeafStats) -> tuple:
        return tuple(stats)

    def add(self, partials: Sequence[LeafStats]) -> LeafStats:
        return merge_leaf_stats(partials)

    def conclude(self, total: LeafStats) -> np.ndarray:
        return fit_leaves(total, self.learning_rate)


def run_pass(
    blocks_df: DataFrame,
    assignments: Mapping[int, ModelAssignment],
    layout: BlockLayout,
) -> dict[int, list[TreeArrays]]:
    """Return each model's growing cohorts with one more level, or with final leaf values if already at full depth."""
    cohort_keys, requests = zip(
        *(
            ((model_id, cohort_idx), request)
            for model_id, assignment in assignments.items()
            for cohort_idx, cohort in enumerate(assignment.growing)
            for request in _build_requests(assignment, cohort)
        )
    )
    joint_node_budget = layout.block_rows // _ROWS_PER_JOINT_NODE

    def build_response(
        request_id: int, block: int, stats: Any, is_final: bool
    ) -> pa.Table:
        request = requests[request_id]
        return _serialize_message(
            request_id,
            block,
            request.conclude(stats) if is_final else request.send(stats),
        )

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = list(unpack_block(batches))
        if not chunks:
            return
        block = chunks[0].block
        lane = chunks[0].lane % layout.lanes
        model_ids = layout.team_of(chunks[0].lane)
        group_request_ids = np.flatnonzero(
            [model_id in model_ids for model_id, _ in cohort_keys]
        )
        costs = np.array(
            [
                requests[request_id].cost(layout.block_rows)
                for request_id in group_request_ids
            ]
        )
        # Assign each lane a contiguous range of requests, so it only needs residuals for a few cohorts.
        lane_request_ids = group_request_ids[
            (costs.cumsum() - costs // 2) * layout.lanes // (costs.sum() + 1) == lane
        ]
        ids_by_cohort = {
            key: list(ids)
            for key, ids in groupby(lane_request_ids, cohort_keys.__getitem__)
        }
        cohort_inputs = _residuals_and_regions(
            chunks, model_ids, assignments, list(ids_by_cohort)
        )
        for request_ids, (residuals, regions) in zip(
            ids_by_cohort.values(), cohort_inputs
        ):
            rows = BlockRows(
                [chunk.bins for chunk in chunks], residuals, layout.quantum
            )
            block_stats = _compute_block_stats(
                [requests[i] for i in request_ids], rows, regions, joint_node_budget
            )
            for request_id, stats in zip(request_ids, block_stats, strict=True):
                yield from build_response(
                    request_id, block, stats, layout.blocks == 1
                ).to_batches()

    def merge_partials(messages: pa.Table, is_final: bool) -> pa.Table:
        request_id, block = (
            messages[name][0].as_py() for name in ("question", "block")
        )
        stats = requests[request_id].add(
            [pickle.loads(payload.as_buffer()) for payload in messages["payload"]]
        )
        return build_response(request_id, block, stats, is_final)

    def add_merge_stage(messages_df: DataFrame, num_groups: int) -> DataFrame:
        # Messages are small relative to their compute cost, so Spark would coalesce partitions and leave most cores idle.
        num_partitions = min(
            len(requests) * num_groups,
            blocks_df.sparkSession.sparkContext.defaultParallelism,
        )
        shuffled_df = messages_df.withColumn(
            "block", col("block") % num_groups
        ).repartition(num_partitions, "question", "block")
        return shuffled_df.groupBy("question", "block").applyInArrow(
            lambda group: merge_partials(group, num_groups == 1), _SCHEMA
        )

    messages_df, num_groups = (
        blocks_df.mapInArrow(process_block, _SCHEMA),
        layout.blocks,
    )
    while num_groups > 1:
        num_groups = math.ceil(num_groups / _RESULTS_PER_MERGE)
        messages_df = add_merge_stage(messages_df, num_groups)
    results = [
        pickle.loads(message.payload) for message in sorted(messages_df.collect())
    ]

    updated = {model_id: [] for model_id in assignments}
    for (model_id, cohort_idx), cohort_results in groupby(
        zip(cohort_keys, results, strict=True), itemgetter(0)
    ):
        assignment = assignments[model_id]
        updated[model_id].append(
            _grow_cohort(
                assignment,
                assignment.growing[cohort_idx],
                [result for _, result in cohort_results],
            )
        )
    return updated


def _build_requests(
    assignment: ModelAssignment, cohort: TreeArrays
) -> list[_SplitRequest | _LeafRequest]:
    if cohort.depth == assignment.tree_depth:
        return [
            _LeafRequest(
                np.array([cohort.columns, cohort.borders]), assignment.learning_rate
            )
        ]
    if cohort.depth == 0:
        return [_SplitRequest(cohort.columns[0], cohort.borders[0], len(cohort.leaves))]
    return [
        _SplitRequest(columns, borders, 1)
        for columns, borders in zip(cohort.columns, cohort.borders)
    ]


def _compute_block_stats(
    requests: Sequence[_SplitRequest | _LeafRequest],
    rows: BlockRows,
    regions: Sequence[Regions],
    joint_node_budget: int,
) -> Iterator[Histogram | LeafStats]:
    """Yield a block's partial statistics for the given requests, which all belong to one cohort."""
    if isinstance(requests[0], _LeafRequest):
        yield compute_region_leaf_stats(rows, regions, requests[0].splits)
    else:
        columns, borders, _ = map(np.array, zip(*requests))
        max_nodes = min(joint_node_budget // len(rows.stretches), _MAX_JOINT_NODES)
        yield from build_histograms(rows, regions, columns, borders, max_nodes)


def _residuals_and_regions(
    chunks: Sequence[BlockChunk],
    model_ids: list[int],
    assignments: Mapping[int, ModelAssignment],
    cohort_keys: Sequence[tuple[int, int]],
) -> Iterator[tuple[list[np.ndarray], list[Regions]]]:
    """Yield the per-chunk residuals and regions for each (model ID, growing cohort index) key, in order.

    The residuals have the predictions of all earlier cohorts subtracted.
    """
    for model_id, model_keys in groupby(cohort_keys, itemgetter(0)):
        residuals = [
            chunk.residuals_after(
                model_ids.index(model_id), assignments[model_id].unstored
            )
            for chunk in chunks
        ]
        cohort_indices = [cohort_idx for _, cohort_idx in model_keys]
        for cohort_idx, cohort in enumerate(
            assignments[model_id].growing[: cohort_indices[-1] + 1]
        ):
            regions = [
                compute_regions(chunk.bins, cohort.columns, cohort.borders)
                for chunk in chunks
            ]
            if cohort_idx in cohort_indices:
                yield residuals, regions
            for chunk_idx, chunk_regions in enumerate(
                regions if cohort_idx < cohort_indices[-1] else ()
            ):
                residuals[chunk_idx] = residuals[chunk_idx] - chunk_regions.outputs(
                    cohort
                )


def _grow_cohort(
    assignment: ModelAssignment, cohort: TreeArrays, results: list
) -> TreeArrays:
    if cohort.depth == assignment.tree_depth:
        return cohort._replace(leaves=results[0])
    columns, borders, means = zip(*(split for splits in results for split in splits))
    # Until the leaves are fitted, weight the n trees equally to remove as much residual as n boosting steps would.
    tree_weight = (1 - (1 - assignment.learning_rate) ** len(means)) / len(means)
    return TreeArrays(
        np.column_stack([cohort.columns, columns]),
        np.column_stack([cohort.borders, borders]),
        tree_weight * np.array(means),
    )


def _serialize_message(question: int, block: int, payload: Any) -> pa.Table:
    return pa.table(
        {"question": [question], "block": [block], "payload": [pickle.dumps(payload)]}
    )
