"""Gradient boosting of symmetric trees with squared-error loss, training many trees per pass over the data.

Each split is the best across all features and bin borders, based on histograms aggregated over all rows, and each leaf
is fitted on all rows. Growing one tree level per Spark job would take 2,400 passes for 300 trees of depth 8. Sharing
passes between trees reduces that to 33:

* Trees grow in cohorts of up to twelve. Each pass starts a new cohort and adds a level to every cohort in progress.
* A cohort searches for splits on the residuals of all earlier cohorts at their current depth. Each of its trees uses a
  different feature for the root split; otherwise they would all be identical.
* One more pass aggregates leaf statistics for a full-depth cohort, giving exactly the leaf values that fitting its
  trees sequentially would.

There is no sampling and all sums are exact, so a model depends only on the training rows, not on their order, the
cluster, or the other models sharing its passes. The packed rows are kept in one reliable checkpoint at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hazeline.models.boosting_blocks import (
    BlockLayout,
    compute_bin_borders,
    choose_layout,
    mean_label,
    pack_blocks,
    subtract_trees,
)
from hazeline.models.boosting_passes import (
    ModelAssignment,
    run_pass,
    estimate_search_cost,
)
from hazeline.models.column_pieces import ColumnChunks
from hazeline.models.symmetric_trees import MAX_LEAVES, SymmetricTrees
from hazeline.models.tree_arrays import MAX_DEPTH, TreeArrays
from hazeline.operators.columns import as_doubles
from hazeline.session import run_concurrently
from hazeline.workspace import delete_checkpoint, materialize

# Leaf statistics grow quadratically with a cohort's leaf count, so very deep trees use smaller cohorts.
COHORT_TREES = 12
_COHORT_LEAVES = 2 << MAX_DEPTH

# Tasks subtract the latest trees from the checkpointed residuals on the fly. Residuals are checkpointed again once
# there are enough pending trees per model, and enough work (trees times rows per block), to justify the cost.
_TREES_PER_CHECKPOINT = 48
_WORK_PER_CHECKPOINT = 12_000_000
_OVERHEAD_ROWS = 20_000


@dataclass(frozen=True, order=True)
class BoostingParams:
    """Hyperparameters for one gradient-boosted model."""

    tree_depth: int
    tree_count: int
    learning_rate: float

    def __post_init__(self) -> None:
        if not (
            1 <= self.tree_depth <= MAX_DEPTH
            and 0 < self.tree_count << self.tree_depth <= MAX_LEAVES
        ):
            raise ValueError(
                f"cannot fit {self.tree_count} trees of depth {self.tree_depth}"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"the learning rate must be above 0 and at most 1, not {self.learning_rate}"
            )

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> SymmetricTrees:
        """Fit a model on all labelled rows. Feature values may be missing."""
        return fit_together([self], df, features, label)[0]


PRODUCTION_PARAMS = BoostingParams(tree_depth=8, tree_count=300, learning_rate=0.1)
UNTUNED_PARAMS = BoostingParams(tree_depth=6, tree_count=1000, learning_rate=0.05)


class _TrainingState:
    """State of one model between passes: its completed and in-progress tree cohorts, oldest first."""

    def __init__(self, params: BoostingParams, features: int):
        self.target = params
        self.unstarted = params.tree_count
        self.cohort_trees = min(
            COHORT_TREES, features, _COHORT_LEAVES >> params.tree_depth
        )
        self.stored: list[TreeArrays] = []
        self.unstored: list[TreeArrays] = []
        self.growing = self._new_cohorts()

    def assignment(self) -> ModelAssignment:
        return ModelAssignment(
            self.target.tree_depth,
            self.target.learning_rate,
            self.unstored,
            self.growing,
        )

    def advance(self, updated_cohorts: list[TreeArrays]) -> None:
        oldest_is_complete = self.growing[0].depth == self.target.tree_depth
        self.unstored += updated_cohorts[:oldest_is_complete]
        self.growing = updated_cohorts[oldest_is_complete:] + self._new_cohorts()

    def _new_cohorts(self) -> list[TreeArrays]:
        """Start the next cohort of depth-zero trees, or return an empty list if all trees have been started."""
        num_trees = min(self.cohort_trees, self.unstarted)
        self.unstarted -= num_trees
        return (
            [TreeArrays(*np.zeros((2, num_trees, 0), int), np.zeros((num_trees, 1)))]
            if num_trees
            else []
        )

    def take_unstored(self) -> list[TreeArrays]:
        pending_cohorts, self.unstored = self.unstored, []
        self.stored += pending_cohorts
        return pending_cohorts

    def finished(
        self, features: Sequence[str], borders: np.ndarray, start: float
    ) -> SymmetricTrees:
        """Build the model, mapping bin indices to thresholds and adding the initial prediction to the first tree."""
        feature_indices, bin_indices, leaves = map(
            np.concatenate, zip(*self.stored, *self.unstored)
        )
        leaves[0] += start
        arrays = TreeArrays(
            feature_indices, borders[feature_indices, bin_indices], leaves
        )
        return SymmetricTrees(tuple(features), arrays, range(len(leaves)))


def fit_together(
    param_sets: Sequence[BoostingParams],
    df: DataFrame,
    features: Sequence[str],
    label: str,
) -> list[SymmetricTrees]:
    """Fit several models on the same data, sharing the binning and every pass. ``df`` is evaluated once."""
    if not features:
        raise ValueError("there are no features to fit on")
    with ColumnChunks(
        as_doubles(df, [*features, label]).dropna(subset=[label])
    ) as columns:
        layout = _plan_layout(df.sparkSession, param_sets, columns, len(features))
        borders, initial_prediction = run_concurrently(
            df.sparkSession,
            lambda: compute_bin_borders(columns, len(features)),
            lambda: mean_label(columns, layout.quantum),
        )
        blocks = materialize(pack_blocks(columns, borders, initial_prediction, layout))

    models = [_TrainingState(params, len(features)) for params in param_sets]
    try:
        while active_models := {
            model_id: model for model_id, model in enumerate(models) if model.growing
        }:
            if _worth_a_checkpoint(list(active_models.values()), layout.block_rows):
                pending_cohorts = {
                    model_id: model.take_unstored()
                    for model_id, model in active_models.items()
                }
                previous_blocks, blocks = blocks, materialize(
                    subtract_trees(blocks, pending_cohorts, layout)
                )
                delete_checkpoint(previous_blocks)
            assignments = {
                model_id: model.assignment()
                for model_id, model in active_models.items()
            }
            for model_id, updated_cohorts in run_pass(
                blocks, assignments, layout
            ).items():
                models[model_id].advance(updated_cohorts)
    finally:
        delete_checkpoint(blocks)
    return [model.finished(features, borders, initial_prediction) for model in models]


def _plan_layout(
    spark: SparkSession,
    param_sets: Sequence[BoostingParams],
    columns: ColumnChunks,
    features: int,
) -> BlockLayout:
    if not columns.row_count:
        raise ValueError("there are no labelled rows to fit")
    costs = [
        params.tree_count
        * sum(
            estimate_search_cost(columns.row_count, level)
            for level in range(params.tree_depth)
        )
        for params in param_sets
    ]
    max_abs_label = float(max(-columns.least[-1], columns.greatest[-1]))
    return choose_layout(spark, columns.row_count, max_abs_label, features, costs)


def _worth_a_checkpoint(models: Sequence[_TrainingState], block_rows: int) -> bool:
    num_pending_trees = sum(
        len(cohort.leaves) for model in models for cohort in model.unstored
    )
    pending_work = num_pending_trees * (block_rows + _OVERHEAD_ROWS)
    return (
        num_pending_trees >= _TREES_PER_CHECKPOINT * len(models)
        and pending_work >= _WORK_PER_CHECKPOINT
    )
