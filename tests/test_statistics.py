"""Tests for metrics, correlations, train/test splits and encoders against hand-computed cases."""

import math

import numpy as np
import pytest
from hazeline.operators.features import OneHotEncoder, Preprocessor, Scaler
from hazeline.operators.metrics import error_summary, residual_histogram
from hazeline.operators.profiling import count_nulls
from hazeline.queries import evaluation, features
from hazeline.session import create_small_dataframe
from tests.support import collect_column, read_arrow_table


@pytest.mark.parametrize(
    ("pairs", "r2", "rmse"),
    [
        ([(1, 2), (2, 3), (3, 4), (None, 1), (9, math.nan)], -0.5, 1),
        ([(0.1, 0.1)] * 7, 1, 0),
        ([(1, 1), (1, 3)], 0, math.sqrt(2)),
        ([(1, 3)], None, 2),
        ([], None, None),
    ],
)
def test_r2_and_rmse(spark, pairs, r2, rmse):
    summary = error_summary(
        create_small_dataframe(spark, pairs, "label double, prediction double"), "label"
    ).first()
    assert (summary.r2, summary.rmse) == pytest.approx((r2, rmse))


def test_residual_histogram_includes_upper_edge_and_expands_zero_width_range(spark):
    uniform_hist_df = residual_histogram(
        spark.range(31).selectExpr("double(id) as a", "0d as p"), "a", "p"
    )
    assert collect_column(uniform_hist_df, "row_count", "bin_no") == [1] * 29 + [2]
    constant_hist_df = residual_histogram(
        spark.range(3).selectExpr("4d as a", "0d as p"), "a", "p", bins=2
    )
    assert sorted(constant_hist_df.collect()) == [(0, 3.5, 4, 0), (1, 4, 4.5, 3)]


def test_residual_quantiles_are_within_rank_error_bound(spark, small_dir):
    prediction_log = (
        read_arrow_table(small_dir, "prediction_log")
        .to_pandas()
        .eval("residual = actual - predicted")
        .dropna()
    )
    groups = prediction_log.groupby(["run_id", "split_name"])["residual"]
    estimates = evaluation.approx_residual_quantiles(spark, small_dir).collect()
    assert len(estimates) == 5 * groups.ngroups
    for run_id, split_name, pct, pair_count, estimate in estimates:
        residuals = groups.get_group((run_id, split_name))
        assert pair_count == len(residuals)
        assert (residuals < estimate).sum() <= (pct / 100 + 0.001) * pair_count + 1
        assert (residuals > estimate).sum() <= (1.001 - pct / 100) * pair_count + 1


@pytest.mark.parametrize(
    "query", [features.train_test_split, features.train_test_split_exact]
)
def test_splits_are_independent_of_city_and_id_order(spark, small_dir, query):
    split = (
        query(spark, small_dir)
        .toArrow()
        .to_pandas()
        .sort_values("reading_id", ignore_index=True)
    )
    is_test = split["split_name"] == "test"
    assert abs(is_test.sum() - len(split) / 5) <= 2 * math.sqrt(len(split))
    for grouping in (split["city"], split.index * 10 // len(split)):
        group_stats = is_test.groupby(grouping).agg(["sum", "count"])
        assert (
            (group_stats["sum"] - group_stats["count"] / 5).abs()
            <= 3 * np.sqrt(group_stats["count"])
        ).all()


def test_scaler_uses_population_standard_deviation(spark):
    df = create_small_dataframe(spark, [(1, 0.1), (3, 0.1)], "x double, stuck double")
    assert sorted(Scaler.fit(df, df.columns).transform(df).collect()) == [
        (-1, 0),
        (1, 0),
    ]


def test_unseen_categories_are_encoded_as_null(spark):
    encoder = OneHotEncoder.fit(
        create_small_dataframe(spark, [("b",), ("a",), (None,), ("b",)], "c string"),
        ["c"],
    )
    encoded_df = encoder.transform(
        create_small_dataframe(spark, [("a",), ("b",), ("z",), (None,)], "c string")
    )
    assert encoder.slot_count == 2
    assert dict(encoded_df.collect()) == {"a": 0, "b": 1, "z": None, None: None}


def test_preprocessor_supports_all_numeric_or_all_categorical_features(spark):
    df = create_small_dataframe(
        spark, [(1, 1, "b"), (2, 3, "a")], "id int, x int, c string"
    )
    numeric, categorical = (
        Preprocessor.fit(df, [name]).entries(df, ["id"]).collect()
        for name in ("x", "c")
    )
    assert sorted(numeric) == [(1, 0, "x", -1), (2, 0, "x", 1)]
    assert sorted(categorical) == [(1, 1, "c=b", 1), (2, 0, "c=a", 1)]


def test_feature_vector_has_numeric_features_first_and_zeros_for_unseen_categories(
    spark,
):
    schema = "id int, c string, x double, d string, empty string"
    train_df = create_small_dataframe(
        spark, [(1, "b", 1, "p", None), (2, "a", 3, "q", None)], schema
    )
    test_df = create_small_dataframe(
        spark, [(1, "b", None, "p", "new"), (2, "unseen", 5, None, None)], schema
    )
    vectors = collect_column(
        Preprocessor.fit(train_df, train_df.columns[1:]).with_vector(test_df),
        "features",
        "id",
    )
    assert [vector.toArray().tolist() for vector in vectors] == [
        [0, 0, 1, 1, 0],
        [3, 0, 0, 0, 0],
    ]
