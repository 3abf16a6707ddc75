"""Group binned rows into regions by their outcome at every split in a set of symmetric trees.

Rows in the same region share a leaf in every tree. Trees grown on the same residuals tend to repeat splits, so there
are usually far fewer regions than rows, and per-tree computations only need to run once per region.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hazeline.models.tree_arrays import TreeArrays, sum_tree_outputs

# Region IDs are compacted before the ID range can exceed this multiple of the row count.
_NUMBERS_PER_ROW = 8


class Regions(NamedTuple):
    """Each row's region ID, and the bins of one representative row per region, in the same layout as the input bins."""

    of_rows: np.ndarray
    examples: np.ndarray

    def outputs(self, trees: TreeArrays) -> np.ndarray:
        """Return each row's sum of leaf values. ``trees`` must be the trees these regions were computed for."""
        return sum_tree_outputs(self.examples, trees).take(self.of_rows)


def compute_regions(
    bins: np.ndarray, columns: np.ndarray, borders: np.ndarray
) -> Regions:
    """Compute the regions defined by the given splits. Supports up to 254 distinct borders per column."""
    row_count = bins.shape[1]
    region_ids = np.zeros(row_count, np.uint8)
    num_ids = 1
    for digits, base in _encode_bin_digits(bins, columns, borders):
        if num_ids > 1 and num_ids * base > _NUMBERS_PER_ROW * row_count:
            region_ids, used_ids = compact_ids(region_ids.astype(np.intp), num_ids)
            num_ids = len(used_ids)
        num_ids *= base
        region_ids = region_ids.astype(np.min_scalar_type(num_ids), copy=False)
        region_ids *= base
        region_ids += digits
    if num_ids == 1:
        return Regions(region_ids, bins[:, :1])
    region_ids, used_ids = compact_ids(region_ids.astype(np.intp), num_ids)
    return Regions(
        region_ids,
        bins.take(find_representative_indices(region_ids, len(used_ids)), axis=1),
    )


def merge_regions(
    parts: Sequence[Regions], columns: np.ndarray, borders: np.ndarray
) -> Regions:
    """Merge the regions of all parts, regrouping by a subset of the splits they were computed for."""
    merged_ids, representatives = compute_regions(
        np.hstack([part.examples for part in parts]), columns, borders
    )
    offsets = np.cumsum([0] + [part.examples.shape[1] for part in parts])
    return Regions(
        np.hstack(
            [
                merged_ids[offset:].take(part.of_rows)
                for offset, part in zip(offsets, parts)
            ]
        ),
        representatives,
    )


def compact_ids(ids: np.ndarray, num_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Remap IDs in ``range(num_ids)`` to dense ranks without sorting. Return the ranks and the distinct original IDs."""
    is_used = np.zeros(num_ids, bool)
    is_used[ids] = True
    used_ids = np.flatnonzero(is_used)
    ranks = np.empty(num_ids, np.min_scalar_type(len(used_ids)))
    ranks[used_ids] = np.arange(len(used_ids))
    return ranks.take(ids), used_ids


def find_representative_indices(ids: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the index of one occurrence of each ID in ``range(num_ids)``. Every ID must be present."""
    indices = np.empty(num_ids, np.intp)
    indices[ids.astype(np.intp)] = np.arange(len(ids))
    return indices


def _encode_bin_digits(
    bins: np.ndarray, columns: np.ndarray, borders: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Encode the number of borders each row exceeds in each column as mixed-radix digits.

    Pack as many columns as fit into one byte, and yield each byte array with its base.
    """
    digits = np.zeros(bins.shape[1], np.uint8)
    base = 1
    for column in set(columns.ravel().tolist()):
        column_borders = set(borders[columns == column].tolist())
        if base * (len(column_borders) + 1) > 256:
            yield digits, base
            digits, base = np.zeros_like(digits), 1
        digits *= len(column_borders) + 1
        for border in column_borders:
            digits += (bins[column] > border).view(np.uint8)
        base *= len(column_borders) + 1
    yield digits, base
