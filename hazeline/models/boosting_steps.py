"""Per-task numerical routines for a boosting pass. See ``hazeline.models.boosting`` for an overview."""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import starmap
from typing import NamedTuple

import numpy as np

from hazeline.models.regions import (
    Regions,
    find_representative_indices,
    compute_regions,
    compact_ids,
    merge_regions,
)
from hazeline.models.tree_arrays import iter_leaf_indices

NUM_BINS = 256

# L2 regularization: added to a leaf's row count to shrink the values of nearly empty leaves toward zero.
LEAF_PENALTY = 3.0

_REGIONS_PER_TALLY = 200_000

# Small enough that a batch's cell indices leave room in the CPU cache for the histogram cells.
_ROWS_PER_SWEEP = 32_768

# For regions with up to this many rows, rescanning is cheaper than caching the region's sums.
_DENSE_REGION_ROWS = 200


class Histogram(NamedTuple):
    """Additive statistics for choosing a tree's next split. Their size is bounded by the size of the tree.

    ``row_counts`` and ``residual_sums`` have one entry per feature, node and bin. Only non-empty ``nodes`` are stored.
    """

    nodes: np.ndarray
    row_counts: np.ndarray
    residual_sums: np.ndarray


class PackedHistogram(NamedTuple):
    """A histogram encoded for shuffling: a bitmap of the ``occupied`` cells, and the values of those cells only.

    Values are byte-transposed (all first bytes, then all second bytes, and so on) so unused bytes compress well.
    """

    nodes: np.ndarray
    occupied: np.ndarray
    count_bytes: np.ndarray
    sum_bytes: np.ndarray


class LeafStats(NamedTuple):
    """Additive statistics for fitting the leaves of a group of trees. Their size is bounded by the size of the trees.

    ``row_counts`` and ``residual_sums`` have one entry per tree and leaf. ``overlaps`` holds, for each tree, sparse
    counts of the rows that each of its leaves shares with each leaf of the preceding trees.
    """

    row_counts: np.ndarray
    residual_sums: np.ndarray
    overlaps: list[tuple[np.ndarray, np.ndarray]]


class _PackedSegment(NamedTuple):
    """Chunks of bins and 64-bit words. Each word packs a row's residual above a count of 1 in the low ``count_bits``.

    Summing words therefore gives both a row count and a residual sum. Neither can overflow within a segment.
    """

    count_bits: int
    pieces: list[tuple[np.ndarray, np.ndarray]]


class BlockRows:
    """A block's bins and residuals, stored per chunk. Residuals are summed as integer multiples of ``quantum``."""

    def __init__(
        self,
        bins: Sequence[np.ndarray],
        residuals: Sequence[np.ndarray],
        quantum: float,
    ):
        self.bins = bins
        self.residuals = residuals
        self.quantum = quantum

    @cached_property
    def stretches(self) -> list[_PackedSegment]:
        return _pack_segments(
            [
                (bins, quantized, int(np.abs(quantized).sum()))
                for bins, quantized in self.pieces()
            ]
        )

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's bins and quantized residuals."""
        for bins, residuals in zip(self.bins, self.residuals):
            yield bins, np.rint(residuals / self.quantum).astype(np.int64)


def _pack_segments(
    chunks: list[tuple[np.ndarray, np.ndarray, int]],
) -> list[_PackedSegment]:
    """Recursively halve the chunks into segments whose word sums cannot overflow.

    Each chunk holds bins, quantized residuals and their absolute sum. The residuals are packed into words in place.
    """
    row_count = sum(len(quantized) for _, quantized, _ in chunks)
    count_bits = row_count.bit_length()
    if (
        row_count == 1
        or count_bits + sum(abs_sum for *_, abs_sum in chunks).bit_length() < 64
    ):
        for _, quantized, _ in chunks:
            quantized <<= count_bits
            quantized += 1
        return [
            _PackedSegment(count_bits, [(bins, words) for bins, words, _ in chunks])
        ]
    if len(chunks) == 1:
        halves = zip(*(np.array_split(array, 2, axis=-1) for array in chunks[0][:2]))
        chunks = [
            (bins, quantized, int(np.abs(quantized).sum()))
            for bins, quantized in halves
        ]
    return _pack_segments(chunks[: len(chunks) // 2]) + _pack_segments(
        chunks[len(chunks) // 2 :]
    )


def build_histogram(
    rows: BlockRows, columns: np.ndarray, borders: np.ndarray
) -> Histogram:
    """Build a block's histogram over the nodes defined by one tree's splits."""
    regions = [compute_regions(bins, columns, borders) for bins in rows.bins]
    return next(build_histograms(rows, regions, columns[None], borders[None], 0))


def build_histograms(
    rows: BlockRows,
    regions: Sequence[Regions],
    columns: np.ndarray,
    borders: np.ndarray,
    max_nodes: int,
) -> Iterator[Histogram]:
    """Build one histogram per tree from the trees' splits and each chunk's regions.

    Trees share one scan as long as the rows occupy at most ``max_nodes`` of their joint nodes.
    """
    region_ids, representatives = merge_regions(regions, columns, borders)
    leaves = np.array(list(iter_leaf_indices(representatives, columns, borders)))
    total = None
    tree_groups = list(_joint_nodes(leaves, columns.shape[1], max_nodes))
    for count_bits, chunks in rows.stretches:
        segment_region_ids, region_ids = np.split(
            region_ids, [sum(len(words) for _, words in chunks)]
        )
        histograms = starmap(
            partial(_decode_histogram, count_bits, rows.quantum),
            _sum_words_by_tree(chunks, segment_region_ids, tree_groups, max_nodes),
        )
        total = (
            histograms if total is None else list(map(_add_in_place, total, histograms))
        )
    return iter(total)


def _joint_nodes(
    leaves: np.ndarray, level: int, max_nodes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group consecutive trees that can share a scan.

    For each group, yield the joint node ID of every region and the mapping from joint nodes to each tree's nodes.
    """
    first_tree = 0
    joint_ids = np.zeros(leaves.shape[1], np.uint8)
    node_count = 1
    for tree, leaf_ids in enumerate(leaves):
        refined_ids, used_ids = compact_ids(
            joint_ids.astype(np.intp) << level | leaf_ids, node_count << level
        )
        if tree > first_tree and len(used_ids) > max_nodes:
            yield joint_ids, leaves[
                first_tree:tree, find_representative_indices(joint_ids, node_count)
            ]
            first_tree, (refined_ids, used_ids) = tree, compact_ids(
                leaf_ids, 1 << level
            )
        joint_ids, node_count = refined_ids, len(used_ids)
    yield joint_ids, leaves[
        first_tree:, find_representative_indices(joint_ids, node_count)
    ]


def _sum_words_by_tree(
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
    region_ids: np.ndarray,
    tree_groups: Sequence[tuple[np.ndarray, np.ndarray]],
    max_nodes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tree's nodes and its word sums per node, feature and bin.

    Most rows fall in a few dense regions. The first scan caches their sums, so later scans only read the other rows.
    """
    dense_regions = (
        _find_dense_regions(region_ids, max_nodes)
        if len(tree_groups) > 1
        else np.zeros(0, np.intp)
    )
    dense_totals = ()
    for group_idx, (joint_ids, nodes) in enumerate(tree_groups):
        node_count = nodes.shape[1]
        if group_idx == 0 and len(dense_regions):
            slots = joint_ids.astype(np.intp)
            slots[dense_regions] = node_count + np.arange(len(dense_regions))
            totals, dense_totals = np.split(
                _accumulate_totals(
                    chunks, region_ids, slots, node_count + len(dense_regions)
                ),
                [node_count],
            )
            chunks, region_ids = _filter_rows_by_region(
                chunks, region_ids, slots < node_count
            )
        else:
            totals = _accumulate_totals(chunks, region_ids, joint_ids, node_count)
        for node, total in zip(joint_ids[dense_regions].tolist(), dense_totals):
            totals[node] += total
        yield from zip(map(np.unique, nodes), _roll_up_by_tree(totals, nodes))


def _find_dense_regions(region_ids: np.ndarray, max_regions: int) -> np.ndarray:
    """Return up to ``max_regions`` of the densest regions, always excluding at least one non-empty region."""
    sizes = np.bincount(region_ids)
    rank = len(sizes) - min(max_regions + 1, np.count_nonzero(sizes))
    return np.flatnonzero(
        sizes > max(np.partition(sizes, rank)[rank], _DENSE_REGION_ROWS)
    )


def _filter_rows_by_region(
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
    region_ids: np.ndarray,
    region_mask: np.ndarray,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    filtered_chunks, filtered_region_ids = [], []
    for bins, words in chunks:
        chunk_region_ids, region_ids = np.split(region_ids, [len(words)])
        row_indices = np.flatnonzero(region_mask.take(chunk_region_ids))
        filtered_chunks.append(
            (bins.take(row_indices, axis=1), words.take(row_indices))
        )
        filtered_region_ids.append(chunk_region_ids.take(row_indices))
    return filtered_chunks, np.concatenate(filtered_region_ids)


def _accumulate_totals(
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
    region_ids: np.ndarray,
    slots: np.ndarray,
    slot_count: int,
) -> np.ndarray:
    totals = np.empty((slot_count, len(chunks[0][0]), NUM_BINS), np.int64)
    _add_words(totals, (slots.astype(np.uint32) * NUM_BINS).take(region_ids), chunks)
    return totals


def _decode_histogram(
    count_bits: int, quantum: float, nodes: np.ndarray, words: np.ndarray
) -> Histogram:
    words = words.swapaxes(0, 1)
    counts = words.astype(np.uint32, order="C") & ((1 << count_bits) - 1)
    return Histogram(
        nodes.astype(np.intp),
        counts,
        np.multiply(words >> count_bits, quantum, order="C"),
    )


def _add_in_place(total: Histogram, other: Histogram) -> Histogram:
    np.add(total.row_counts, other.row_counts, out=total.row_counts)
    np.add(total.residual_sums, other.residual_sums, out=total.residual_sums)
    return total


def _add_words(
    totals: np.ndarray,
    cell_offsets: np.ndarray,
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
) -> None:
    """Fill ``totals`` one feature at a time, so that feature's cells stay in the CPU cache for the whole scan."""
    batches = []
    index_buffer = np.empty(_ROWS_PER_SWEEP, np.intp)
    for bins, words in chunks:
        chunk_offsets, cell_offsets = np.split(cell_offsets, [len(words)])
        for start in range(0, len(words), _ROWS_PER_SWEEP):
            row_slice = slice(start, start + _ROWS_PER_SWEEP)
            batches.append(
                (chunk_offsets[row_slice], bins[:, row_slice], words[row_slice])
            )
    for feature in range(totals.shape[1]):
        feature_totals = np.zeros(len(totals) * NUM_BINS, np.int64)
        for offsets, bins, words in batches:
            np.add.at(
                feature_totals,
                np.add(offsets, bins[feature], out=index_buffer[: len(words)]),
                words,
            )
        totals[:, feature] = feature_totals.reshape(-1, NUM_BINS)


def _roll_up_by_tree(totals: np.ndarray, nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Roll up joint node totals into per-tree totals by recursively halving the group of trees."""
    if len(nodes) == 1:
        yield totals
        return
    for half in np.array_split(nodes, 2):
        keys = list(zip(*half.tolist()))
        distinct = sorted(set(keys))
        merged = np.zeros((len(distinct), *totals.shape[1:]), totals.dtype)
        by_key = dict(zip(distinct, merged))
        for key, total in zip(keys, totals):
            by_key[key] += total
        yield from _roll_up_by_tree(merged, np.array(distinct).T)


def pack_histogram(histogram: Histogram) -> PackedHistogram:
    """Encode a histogram in a compact, lossless sparse format."""
    is_occupied = histogram.row_counts > 0
    cells = np.flatnonzero(is_occupied)
    counts = histogram.row_counts.take(cells)
    cell_stats = counts.astype(
        np.min_scalar_type(int(counts.max()))
    ), histogram.residual_sums.take(cells)
    byte_planes = (
        values.view(np.uint8).reshape(len(cells), -1).T.copy() for values in cell_stats
    )
    return PackedHistogram(
        histogram.nodes, np.packbits(is_occupied, axis=-1), *byte_planes
    )


def merge_histograms(histograms: Sequence[PackedHistogram]) -> Histogram:
    """Unpack and sum partial histograms."""
    nodes = np.unique(np.concatenate([packed.nodes for packed in histograms]))
    num_features = len(histograms[0].occupied)
    row_counts, residual_sums = np.zeros((2, num_features, len(nodes), NUM_BINS))
    for packed in histograms:
        cells = np.flatnonzero(np.unpackbits(packed.occupied).view(bool))
        if len(packed.nodes) < len(nodes):
            slots = (
                np.arange(num_features)[:, None] * len(nodes)
                + nodes.searchsorted(packed.nodes)
            ).ravel()
            cells += ((slots - np.arange(len(slots))) * NUM_BINS).take(
                cells // NUM_BINS
            )
        counts = np.stack(packed.count_bytes, axis=1).view(
            f"u{len(packed.count_bytes)}"
        )
        np.add.at(row_counts.ravel(), cells, counts.ravel().astype(float))
        np.add.at(
            residual_sums.ravel(),
            cells,
            np.stack(packed.sum_bytes, axis=1).view(float).ravel(),
        )
    return Histogram(nodes, row_counts, residual_sums)


def find_best_splits(
    histogram: Histogram, level: int, count: int
) -> list[tuple[int, int, np.ndarray]]:
    """Return the top ``count`` features by squared error reduction, breaking ties by lowest feature index.

    Each result holds the feature, its best border, and the mean residual of every leaf the split would produce.
    """
    nodes, candidates = histogram.nodes, []
    for column, (counts, sums) in enumerate(
        zip(histogram.row_counts, histogram.residual_sums)
    ):
        left_weights = counts.cumsum(axis=1, dtype=counts.dtype) + LEAF_PENALTY
        left_sums = sums.cumsum(axis=1)
        right_weights = left_weights[:, -1:] + LEAF_PENALTY - left_weights
        right_sums = left_sums[:, -1:] - left_sums
        left_means = np.divide(left_sums, left_weights, out=left_weights)
        right_means = np.divide(right_sums, right_weights, out=right_weights)
        gains = np.einsum("nb,nb->b", left_means, left_sums) + np.einsum(
            "nb,nb->b", right_means, right_sums
        )
        border = int(gains.argmax())
        means = np.zeros((2, 1 << level))
        means[:, nodes] = left_means[:, border], right_means[:, border]
        candidates.append((-gains[border], column, border, means.ravel()))
    return [split[1:] for split in sorted(candidates)[:count]]


def compute_region_leaf_stats(
    rows: BlockRows, regions: Sequence[Regions], splits: np.ndarray
) -> LeafStats:
    """Run ``compute_leaf_stats`` on a block, given each chunk's regions. Regions are batched to bound memory use."""
    accumulated, pending = [], []
    for chunk_regions, (_, quantized) in zip(regions, rows.pieces()):
        region_ids = chunk_regions.of_rows.astype(np.intp)
        pending.append(
            (
                chunk_regions.examples,
                np.bincount(region_ids, quantized * rows.quantum),
                np.bincount(region_ids),
            )
        )
        if (
            chunk_regions is regions[-1]
            or sum(len(sizes) for *_, sizes in pending) >= _REGIONS_PER_TALLY
        ):
            bins, residuals, sizes = map(np.hstack, zip(*pending))
            stats, pending = (
                compute_leaf_stats(bins, residuals, splits, sizes.astype(float)),
                [],
            )
            accumulated = [
                merge_leaf_stats([*accumulated, stats]) if accumulated else stats
            ]
    return accumulated[0]


def compute_leaf_stats(
    bins: np.ndarray,
    residuals: np.ndarray,
    splits: np.ndarray,
    weights: np.ndarray | None = None,
) -> LeafStats:
    """Compute leaf statistics from binned rows for the trees with columns ``splits[0]`` and borders ``splits[1]``.

    If ``weights`` is given, each input row represents that many rows, and its residual is the sum over those rows.
    """
    _, tree_count, depth = splits.shape
    stats = LeafStats(
        np.zeros((tree_count, 1 << depth)), np.zeros((tree_count, 1 << depth)), []
    )
    previous_offsets = []
    for tree, leaf_ids in enumerate(iter_leaf_indices(bins, *splits)):
        leaf_ids = leaf_ids.astype(np.intp)
        stats.row_counts[tree] = np.bincount(leaf_ids, weights, 1 << depth)
        stats.residual_sums[tree] = np.bincount(leaf_ids, residuals, 1 << depth)
        overlaps = [_sparse_counts(leaf_ids[:0])]
        for previous_tree, cell_offsets in enumerate(previous_offsets):
            cells, counts = _sparse_counts(cell_offsets + leaf_ids, weights)
            overlaps.append((cells + (previous_tree << 2 * depth), counts))
        stats.overlaps.append(tuple(map(np.concatenate, zip(*overlaps))))
        previous_offsets.append(leaf_ids << depth)
    return stats


def merge_leaf_stats(partials: Sequence[LeafStats]) -> LeafStats:
    """Sum partial leaf statistics."""
    row_counts, residual_sums, overlaps = zip(*partials)
    merged = [
        _sparse_counts(*map(np.concatenate, zip(*tree_overlaps)))
        for tree_overlaps in zip(*overlaps)
    ]
    return LeafStats(sum(row_counts), sum(residual_sums), merged)


def fit_leaves(stats: LeafStats, learning_rate: float) -> np.ndarray:
    """Compute the leaf values that boosting these trees sequentially on all aggregated rows would produce.

    Each tree must be fitted to the residuals left by the preceding trees. The overlap counts give each earlier leaf's
    contribution to each of the tree's leaves, so the rows do not need to be rescanned.
    """
    values = np.zeros_like(stats.residual_sums)
    leaf_count = values.shape[1]
    for tree, (cells, overlap_counts) in enumerate(stats.overlaps):
        explained = np.bincount(
            cells & (leaf_count - 1),
            overlap_counts * values.take(cells // leaf_count),
            leaf_count,
        )
        values[tree] = (
            learning_rate
            * (stats.residual_sums[tree] - explained)
            / (stats.row_counts[tree] + LEAF_PENALTY)
        )
    return values


def _sparse_counts(
    cells: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell indices as uint32, and their total weights in the smallest dtype that fits."""
    if 32 * len(cells) < cells.max(initial=0):
        distinct, inverse = np.unique(cells, return_inverse=True)
        counts = np.bincount(inverse, weights)
    else:
        dense = np.bincount(cells, weights)
        distinct = np.flatnonzero(dense > 0)
        counts = dense[distinct]
    return distinct.astype(np.uint32), counts.astype(
        np.min_scalar_type(int(counts.max(initial=0)))
    )
