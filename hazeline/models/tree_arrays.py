"""NumPy representation of symmetric trees, for vectorized scoring of a batch of rows within a task.

A symmetric tree uses the same split at every node of a level. Bit k of a row's leaf index is set if its value in
``columns[k]`` exceeds the split threshold ``borders[k]``, so a whole batch needs one comparison per level. Missing
values always compare false. Batches have shape (features, rows).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazeline.functions.arrays import compute_bin_indices

MAX_DEPTH = 12


class TreeArrays(NamedTuple):
    """Per-level split columns and borders, plus leaf values, with one array row per tree."""

    columns: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.columns.shape[1]


class RankedTrees(NamedTuple):
    """Quantized trees whose borders index into each column's ``edges``, so most splits compare bytes, not doubles."""

    edges: list[np.ndarray]
    trees: TreeArrays

    def ranks(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Convert feature values to bin indices, on which the quantized trees reproduce the original predictions."""
        return np.stack(list(map(compute_bin_indices, self.edges, feature_matrix)))


def rank_tree_borders(trees: TreeArrays, column_count: int) -> RankedTrees:
    """Replace each border with its rank among its column's distinct borders, for scoring pre-binned values."""
    edges = []
    border_ranks = np.zeros(trees.borders.shape, int)
    for column in range(column_count):
        split_mask = trees.columns == column
        edges.append(np.unique(trees.borders[split_mask]))
        border_ranks[split_mask] = edges[-1].searchsorted(trees.borders[split_mask])
    return RankedTrees(edges, trees._replace(borders=border_ranks))


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of doubles into a matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def iter_leaf_indices(
    feature_matrix: np.ndarray, columns: np.ndarray, borders: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row, one array per tree."""
    for tree_columns, tree_borders in zip(columns.tolist(), borders.tolist()):
        leaf_indices = np.zeros(
            feature_matrix.shape[1], np.uint8 if len(tree_columns) <= 8 else np.uint16
        )
        for column, border in zip(reversed(tree_columns), reversed(tree_borders)):
            leaf_indices += leaf_indices
            leaf_indices += (feature_matrix[column] > border).view(np.uint8)
        yield leaf_indices


def iter_tree_outputs(
    feature_matrix: np.ndarray, trees: TreeArrays
) -> Iterator[np.ndarray]:
    """Yield the leaf value of every row, one array per tree."""
    for leaf_values, leaf_indices in zip(
        trees.leaves, iter_leaf_indices(feature_matrix, trees.columns, trees.borders)
    ):
        yield leaf_values.take(leaf_indices)


def sum_tree_outputs(feature_matrix: np.ndarray, trees: TreeArrays) -> np.ndarray:
    """Compute each row's prediction by summing its leaf values across all trees."""
    predictions = np.zeros(feature_matrix.shape[1])
    for output in iter_tree_outputs(feature_matrix, trees):
        predictions += output
    return predictions
