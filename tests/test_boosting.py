"""Tests for symmetric-tree gradient boosting, using row-level reference implementations and held-out accuracy."""

import numpy as np
import pytest

from hazeline import settings
from hazeline.models import boosting, boosting_passes
from hazeline.models.boosting import BoostingParams, fit_together
from hazeline.models.boosting_blocks import compute_table_borders, choose_layout
from hazeline.models.boosting_passes import run_pass
from hazeline.models.boosting_steps import (
    LEAF_PENALTY,
    BlockRows,
    merge_histograms,
    merge_leaf_stats,
    fit_leaves,
    pack_histogram,
    build_histogram,
    compute_leaf_stats,
)
from hazeline.models.selection import GRID, grid_search
from hazeline.models.symmetric_trees import SymmetricTrees
from hazeline.operators.metrics import error_summary
from hazeline.queries import training
from hazeline.session import temporary_conf, create_small_dataframe
from hazeline.workspace import glob_paths, materialize
from tests.support import collect_column, get_data_dir, create_table_df

FEATURES = ("x", "z", "noise")


@pytest.fixture(scope="module")
def curved(spark):
    """Return data whose label is quadratic in x and offset where z is missing. A third of the rows are identical."""
    rng = np.random.default_rng(3)
    x, z, noise = rng.uniform(-2, 2, (3, 3_000))
    z[rng.random(len(z)) < 0.2] = np.nan
    data = np.column_stack(
        [x, z, noise, x**2 + 3 * np.isnan(z) + rng.normal(0, 0.1, len(x))]
    )
    data[::3] = data[0]
    rows = [(row_id, *values) for row_id, values in enumerate(data.tolist())]
    return create_small_dataframe(
        spark, rows, "id int, x double, z double, noise double, y double"
    )


def compute_reference_leaf_values(values, residuals, columns, borders, learning_rate):
    leaves, residuals = [], residuals.copy()
    for tree_columns, tree_borders in zip(columns, borders):
        leaf_ids = 2 ** np.arange(len(tree_columns)) @ (
            values[tree_columns] > tree_borders[:, None]
        )
        masks = [leaf_ids == leaf_id for leaf_id in range(2 ** len(tree_columns))]
        leaves.append(
            np.array(
                [
                    learning_rate * residuals[mask].sum() / (mask.sum() + LEAF_PENALTY)
                    for mask in masks
                ]
            )
        )
        residuals -= leaves[-1][leaf_ids]
    return np.array(leaves)


def assert_leaves_were_fitted_on_all_rows(model, df, params):
    pdf = df.toArrow().to_pandas()
    labels, (columns, borders, leaves) = pdf["y"].to_numpy(), model.arrays
    values = pdf[list(FEATURES)].to_numpy().T
    expected = compute_reference_leaf_values(
        values, labels - labels.mean(), columns, borders, params.learning_rate
    )
    expected[0] += labels.mean()
    assert leaves.shape == (params.tree_count, 2**params.tree_depth)
    np.testing.assert_allclose(leaves, expected, atol=1e-9)


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_leaves_fitted_from_stats_match_sequential_fit(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(256, size=(3, 900), dtype=np.uint8)
    residuals = rng.normal(size=900)
    splits = np.array(
        [rng.integers(3, size=(6, depth)), rng.integers(256, size=(6, depth))]
    )
    partial_stats = [
        compute_leaf_stats(bins[:, part], residuals[part], splits)
        for part in np.array_split(np.arange(900), 4)
    ]
    expected = compute_reference_leaf_values(bins, residuals, *splits, 0.3)
    for stats in (
        compute_leaf_stats(bins, residuals, splits),
        merge_leaf_stats([merge_leaf_stats(partial_stats[:3]), partial_stats[3]]),
    ):
        np.testing.assert_allclose(fit_leaves(stats, 0.3), expected, atol=1e-12)


def compute_leaf_indices(values, columns, borders):
    return 2 ** np.arange(len(columns)) @ (values[columns] > borders[:, None])


def compute_split_score(leaf_ids, residuals):
    return sum(
        residuals[mask].sum() ** 2 / (mask.sum() + LEAF_PENALTY)
        for mask in leaf_ids == np.unique(leaf_ids)[:, None]
    )


def test_every_split_matches_best_score_from_exhaustive_search(
    spark, curved, monkeypatch
):
    passes = []

    def run_and_record_pass(blocks, assignments, layout):
        results = run_pass(blocks, assignments, layout)
        passes.append(
            (list(assignments[0].unstored), assignments[0].growing, results[0])
        )
        return results

    monkeypatch.setattr(boosting, "run_pass", run_and_record_pass)
    with temporary_conf(spark, {settings.BLOCK_ROWS.key: 1_000}):
        BoostingParams(3, 14, 0.3).fit(curved, FEATURES, "y")

    pdf = curved.toArrow().to_pandas()
    borders = compute_table_borders(curved, FEATURES)
    values = pdf[list(FEATURES)].to_numpy().T
    num_checked = 0

    def predict(batch):
        return sum(
            leaves[compute_leaf_indices(values, columns, borders[columns, bins])]
            for columns, bins, leaves in zip(*batch)
        )

    for finished, growing, updated in passes:
        for index, batch in enumerate(updated):
            if batch.depth == growing[index].depth:
                continue
            residuals = (
                pdf["y"].to_numpy()
                - pdf["y"].mean()
                - sum(map(predict, finished + growing[:index]))
            )
            for tree_index, (columns, bins, _) in enumerate(zip(*batch)):
                node_ids = compute_leaf_indices(
                    values, columns[:-1], borders[columns, bins][:-1]
                )
                candidates = set(range(len(FEATURES))) - set(
                    batch.columns[:tree_index, 0] if batch.depth == 1 else ()
                )
                best_score = max(
                    compute_split_score(
                        2 * node_ids + (values[column] > border), residuals
                    )
                    for column in candidates
                    for border in np.unique(borders[column])
                )
                actual_score = compute_split_score(
                    compute_leaf_indices(values, columns, borders[columns, bins]),
                    residuals,
                )
                assert actual_score == pytest.approx(best_score, rel=1e-9)
                num_checked += 1
    assert num_checked == 14 * 3


def test_bin_borders_handle_sparse_values_large_offsets_and_outliers(spark):
    feature_exprs = {
        "sparse": "if(id % 40000 = 7, id, null)",
        "offset": "1.7e12 + id",
        "outlier": "if(id = 0, -1e300, id)",
    }
    df = spark.range(120_000).selectExpr(
        *[f"double({expr}) as {name}" for name, expr in feature_exprs.items()]
    )
    sparse, offset, outlier = compute_table_borders(df, list(feature_exprs))
    assert sparse[:5].tolist() == [-np.inf, 7, 40_007, 80_007, np.inf]
    for borders in (offset - 1.7e12, outlier):
        assert (
            np.bincount(borders.searchsorted(np.arange(120_000))).max() < 120_000 / 100
        )


def test_long_fit_is_exact_across_checkpoints_and_cache_eviction(
    spark, curved, monkeypatch
):
    monkeypatch.setattr(boosting, "_WORK_PER_CHECKPOINT", 0)
    params = BoostingParams(3, 170, 0.1)
    model = params.fit(curved, FEATURES, "y")
    assert_leaves_were_fitted_on_all_rows(model, curved, params)

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return run_pass(*args)

    monkeypatch.setattr(boosting, "run_pass", clear_cache_and_run_pass)
    np.testing.assert_array_equal(
        params.fit(curved, FEATURES, "y").arrays.leaves, model.arrays.leaves
    )


def test_models_do_not_depend_on_partitioning_block_size_or_shared_passes(
    spark, curved
):
    param_sets = [BoostingParams(2, 5, 0.5), BoostingParams(4, 20, 0.3)]
    with temporary_conf(spark, {settings.BLOCK_ROWS.key: 170}):
        models = fit_together(param_sets, curved.repartition(7, "noise"), FEATURES, "y")
    for model, params in zip(models, param_sets, strict=True):
        assert_leaves_were_fitted_on_all_rows(model, curved, params)
        np.testing.assert_equal(model.arrays, params.fit(curved, FEATURES, "y").arrays)
    assert error_summary(models[1].transform(curved), "y").first().r2 > 0.9


def test_fit_requires_at_least_one_labeled_row(spark):
    df = create_small_dataframe(spark, [(None, 7), (1, None)], "x double, y double")
    assert collect_column(
        BoostingParams(2, 3, 0.1).fit(df, ["x"], "y").transform(df), "prediction", "x"
    ) == [7, 7]
    with pytest.raises(ValueError, match="no labelled rows"):
        BoostingParams(2, 3, 0.1).fit(df.where("y is null"), ["x"], "y")


def test_stored_trees_support_mixed_depths_and_use_strict_border_comparison(spark):
    trees = [
        {
            "tree_id": 9,
            "features": ["z", "x"],
            "borders": [0, 5],
            "leaves": [10, 20, 30, 40],
        },
        {"tree_id": 2, "features": ["x"], "borders": [1], "leaves": [1, 2]},
    ]
    model = SymmetricTrees.from_table(
        create_table_df(spark, "deployed_trees", trees), FEATURES[:2]
    )
    df = create_small_dataframe(
        spark, [(0, 1, 0), (1, 5, 1), (2, 6, None)], "id int, x double, z double"
    )
    assert collect_column(model.transform(df), "prediction", "id") == [11, 22, 32]


@pytest.mark.parametrize(
    ("tree", "complaint"),
    [
        ({"features": ["x"], "borders": [1], "leaves": [1]}, "a leaf for each outcome"),
        ({"features": ["other"], "borders": [1], "leaves": [1, 2]}, "unknown features"),
        (
            {"features": ["x"] * 13, "borders": [1] * 13, "leaves": [0] * 2**13},
            "too large",
        ),
    ],
)
def test_rejects_invalid_stored_trees(spark, tree, complaint):
    with pytest.raises(ValueError, match=complaint):
        SymmetricTrees.from_table(
            create_table_df(spark, "deployed_trees", [tree | {"tree_id": 0}]), FEATURES
        )


def test_grid_is_sorted_by_depth_tree_count_and_learning_rate():
    assert len(set(GRID)) == 90
    assert list(GRID) == sorted(GRID)


def test_grid_search_scores_match_manual_cross_validation(curved):
    grid = [
        BoostingParams(1, 4, 0.05),
        BoostingParams(3, 4, 0.4),
        BoostingParams(3, 8, 0.4),
    ]
    search = grid_search(curved, FEATURES, "y", "id", grid)
    scores = []
    for fold in range(3):
        model = grid[1].fit(curved.where(f"id div 1000 != {fold}"), FEATURES, "y")
        scores.append(
            error_summary(model.transform(curved.where(f"id div 1000 = {fold}")), "y")
            .first()
            .r2
        )
    assert search.best == grid[2]
    assert search.mean_r2[grid[1]] == pytest.approx(np.mean(scores))
    assert search.mean_r2[grid[0]] < search.mean_r2[grid[1]] < search.mean_r2[grid[2]]
    assert_leaves_were_fitted_on_all_rows(search.model, curved, grid[2])


def test_production_model_training_error_decreases_monotonically(spark):
    curve = (
        training.learning_curve(spark, get_data_dir("sf0.01"))
        .orderBy("iteration")
        .toArrow()
        .to_pandas()
    )
    assert curve["iteration"].tolist() == list(range(300))
    assert curve["train_rmse"].is_monotonic_decreasing
    np.testing.assert_allclose(
        curve["test_r2"], 1 - curve["test_rmse"] ** 2 / curve["test_variance"]
    )
    assert curve["test_r2"].iloc[-1] > 0.89


def test_city_model_scores_unseen_and_missing_cities(spark, small_dir):
    predictions = training.boosting_with_city(spark, small_dir).toArrow().to_pandas()
    assert predictions["update_id"].is_unique
    assert set(predictions["city_seen"]) == {True, False}
    assert np.isfinite(predictions["prediction"]).all()
    assert predictions["test_r2"].iloc[0] > 0.5


def test_layout_parallelizes_across_models_before_splitting_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    layout = choose_layout(spark, 4_000_000, 500.0, 12, [1] * 2 * cores)
    assert (layout.blocks, layout.lanes) == (1, 1)
    assert sorted(
        model_id for model_group in layout.teams for model_id in model_group
    ) == list(range(2 * cores))
    assert {len(model_group) for model_group in layout.teams} == {2}
    assert (
        choose_layout(spark, 10**10, 500.0, 12, [1]).block_rows
        <= settings.BLOCK_ROWS.default
    )


def test_fit_keeps_one_checkpoint_at_a_time_and_cleans_up(spark, curved, monkeypatch):
    materialize(spark.range(1))
    pattern = f"{spark.sparkContext.getCheckpointDir()}/*"
    checkpoints_per_pass = []
    initial_paths = set(glob_paths(spark, pattern))

    def record_checkpoints_and_run_pass(*args):
        checkpoints_per_pass.append(set(glob_paths(spark, pattern)) - initial_paths)
        return run_pass(*args)

    monkeypatch.setattr(boosting, "_worth_a_checkpoint", lambda *_: True)
    monkeypatch.setattr(boosting, "run_pass", record_checkpoints_and_run_pass)
    param_sets = [
        BoostingParams(1, 3 + i % 4, 0.5)
        for i in range(spark.sparkContext.defaultParallelism + 2)
    ]
    for model, params in zip(
        fit_together(param_sets, curved, FEATURES, "y"), param_sets, strict=True
    ):
        assert_leaves_were_fitted_on_all_rows(model, curved, params)
    assert {len(checkpoints) for checkpoints in checkpoints_per_pass} == {1}
    assert set(glob_paths(spark, pattern)) <= initial_paths


@pytest.mark.parametrize("largest", [5, 2**38])
def test_bit_packed_counts_and_sums_do_not_overflow(largest):
    rng = np.random.default_rng(0)
    bins = rng.integers(2, size=(2, 30_000), dtype=np.uint8)
    residuals = rng.integers(-largest, 3, 30_000) / 4
    rows = BlockRows(
        np.array_split(bins, 3, axis=1), np.array_split(residuals, 3), 0.25
    )
    histogram = build_histogram(rows, np.array([0]), np.array([0]))
    cell_ids = 2 * bins[0] + bins[1]
    np.testing.assert_array_equal(
        histogram.row_counts[1, :, :2].ravel(), np.bincount(cell_ids)
    )
    np.testing.assert_array_equal(
        histogram.residual_sums[1, :, :2].ravel(), np.bincount(cell_ids, residuals)
    )


def test_packed_histograms_are_sparse_and_merge_exactly():
    rng = np.random.default_rng(1)
    bins = rng.integers(256, size=(3, 2_000), dtype=np.uint8)
    residuals = rng.integers(-99, 99, 2_000) / 4
    bins[:, :700] = 9
    splits = np.array([0, 1, 2, 0]), np.array([50, 100, 150, 200])
    full_histogram, *partial_histograms = (
        build_histogram(
            BlockRows([bins[:, row_slice]], [residuals[row_slice]], 0.25), *splits
        )
        for row_slice in (slice(None), slice(600), slice(600, None))
    )
    assert (
        sum(array.nbytes for array in pack_histogram(full_histogram))
        < full_histogram.residual_sums.nbytes / 2
    )
    merged = merge_histograms(
        [pack_histogram(histogram) for histogram in partial_histograms]
    )
    np.testing.assert_equal(merge_histograms([pack_histogram(merged)]), full_histogram)


def test_block_count_is_constant_until_blocks_are_full(spark):
    cores = spark.sparkContext.defaultParallelism
    assert {
        choose_layout(spark, cores * num_rows, 500.0, 12, [1]).blocks
        for num_rows in (10**6, 6 * 10**6)
    } == {cores}


def test_joint_and_per_tree_histograms_produce_same_model(spark, curved, monkeypatch):
    params = BoostingParams(5, 6, 0.3)
    baseline_model = params.fit(curved, FEATURES, "y")
    monkeypatch.setattr(boosting_passes, "_ROWS_PER_JOINT_NODE", 1)
    with temporary_conf(spark, {settings.BLOCK_ROWS.key: 1_500}):
        np.testing.assert_equal(
            params.fit(curved, FEATURES, "y").arrays, baseline_model.arrays
        )
