"""Tests that the booster's per-region computations match their row-by-row equivalents."""

import numpy as np
import pytest

from hazeline.models import boosting_steps
from hazeline.models.boosting_steps import (
    NUM_BINS,
    BlockRows,
    build_histograms,
    compute_region_leaf_stats,
    compute_leaf_stats,
)
from hazeline.models.regions import compute_regions
from hazeline.models.tree_arrays import TreeArrays, iter_leaf_indices, sum_tree_outputs


def make_block_and_trees(depth, largest=99):
    rng = np.random.default_rng(depth)
    bins = rng.integers(256, size=(4, 6_000), dtype=np.uint8)
    residuals = rng.integers(-largest, 9, 6_000) / 4
    features = rng.integers(4, size=(6, depth))
    thresholds = rng.integers(256, size=(6, depth))
    block = BlockRows(
        np.array_split(bins, 3, axis=1), np.array_split(residuals, 3), 0.25
    )
    return (
        bins,
        residuals,
        block,
        TreeArrays(features, thresholds, rng.normal(size=(6, 1 << depth))),
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 9])
def test_region_outputs_and_leaf_stats_match_per_row_results(depth, monkeypatch):
    monkeypatch.setattr(boosting_steps, "_REGIONS_PER_TALLY", 1_000)
    bins, residuals, block, trees = make_block_and_trees(depth)
    splits = np.array(trees[:2])
    np.testing.assert_array_equal(
        compute_regions(bins, *splits).outputs(trees), sum_tree_outputs(bins, trees)
    )
    regions = [compute_regions(chunk, *splits) for chunk in block.bins]
    np.testing.assert_equal(
        compute_region_leaf_stats(block, regions, splits),
        compute_leaf_stats(bins, residuals, splits),
    )


@pytest.mark.parametrize("largest", [99, 2**40])
@pytest.mark.parametrize("most_nodes", [0, 100, 10_000])
def test_shared_counts_produce_exact_histogram_per_tree(most_nodes, largest):
    bins, residuals, block, (features, thresholds, _) = make_block_and_trees(4, largest)
    regions = [compute_regions(chunk, features, thresholds) for chunk in block.bins]
    histograms = build_histograms(block, regions, features, thresholds, most_nodes)
    for histogram, leaf_indices in zip(
        histograms, iter_leaf_indices(bins, features, thresholds), strict=True
    ):
        nodes, node_indices = np.unique(leaf_indices, return_inverse=True)
        np.testing.assert_array_equal(histogram.nodes, nodes)
        for flat_indices, counts, sums in zip(
            node_indices * NUM_BINS + bins, *histogram[1:], strict=True
        ):
            np.testing.assert_array_equal(
                counts.ravel(), np.bincount(flat_indices, minlength=counts.size)
            )
            np.testing.assert_array_equal(
                sums.ravel(), np.bincount(flat_indices, residuals, sums.size)
            )


def test_deep_trees_with_shared_splits_count_rows_once(monkeypatch):
    bins, _, block, (features, thresholds, _) = make_block_and_trees(7)
    features[:, 1:], thresholds[:, 1:], row_counts = (
        features[0, 1:],
        thresholds[0, 1:],
        [],
    )
    monkeypatch.setattr(
        boosting_steps,
        "_add_words",
        lambda _, offsets, *__: row_counts.append(len(offsets)),
    )
    regions = [compute_regions(chunk, features, thresholds) for chunk in block.bins]
    assert len(list(build_histograms(block, regions, features, thresholds, 256))) == 6
    assert sum(row_counts) == bins.shape[1]


def spy_on_counts(monkeypatch):
    row_counts = []
    original_add_words = boosting_steps._add_words

    def add_words_spy(totals, offsets, *args):
        row_counts.append(len(offsets))
        original_add_words(totals, offsets, *args)

    monkeypatch.setattr(boosting_steps, "_add_words", add_words_spy)
    return row_counts


@pytest.mark.parametrize("largest", [99, 2**40])
@pytest.mark.parametrize("scattered", [0, 600])
def test_rows_in_dense_regions_are_counted_once_across_different_trees(
    scattered, largest, monkeypatch
):
    bins, _, block, (features, thresholds, _) = make_block_and_trees(4, largest)
    thresholds, rng = thresholds // 2 + 64, np.random.default_rng(1)
    dense_indices = rng.permutation(6_000)[scattered:]
    bins[:, dense_indices] = bins[:, dense_indices] // 4 + 192 * (
        rng.random(len(dense_indices)) < 0.1
    )
    expected = [
        boosting_steps.build_histogram(block, *splits)
        for splits in zip(features, thresholds)
    ]
    row_counts = spy_on_counts(monkeypatch)
    regions = [compute_regions(chunk, features, thresholds) for chunk in block.bins]
    np.testing.assert_equal(
        list(build_histograms(block, regions, features, thresholds, 8)), expected
    )
    assert sum(row_counts) < 2.2 * bins.shape[1]


def test_block_with_multiword_sums_still_counts_rows_once(monkeypatch):
    bins, _, block, (features, thresholds, _) = make_block_and_trees(1, 2**45)
    row_counts = spy_on_counts(monkeypatch)
    regions = [compute_regions(chunk, features, thresholds) for chunk in block.bins]
    assert len(block.stretches) > 4
    assert len(list(build_histograms(block, regions, features, thresholds, 64))) == 6
    assert sum(row_counts) == bins.shape[1]
