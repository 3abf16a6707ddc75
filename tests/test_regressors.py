"""Tests for least squares against NumPy and for MLlib-based regressors on held-out data."""

import logging
import math

import numpy as np
import pytest
from hazeline.operators.metrics import error_summary
from hazeline.queries import training
from hazeline.schema import LABEL, POLLUTANT_COLUMNS
from hazeline.sources.tables import read_table
from tests.support import read_arrow_table


def predict_least_squares(train, test):
    varying_cols = [name for name in POLLUTANT_COLUMNS if train[name].nunique() > 1]
    mean = train[varying_cols].mean()
    std = train[varying_cols].std(ddof=0)
    weights = np.linalg.lstsq(
        (train[varying_cols] - mean) / std,
        train[LABEL] - train[LABEL].mean(),
        rcond=1e-9,
    )[0]
    return (
        (test[varying_cols] - mean) / std @ weights + train[LABEL].mean()
    ).to_numpy()


def r2(labels, predictions):
    return 1 - ((labels - predictions) ** 2).mean() / labels.var(ddof=0)


def split(data_dir, table_name):
    return (
        read_arrow_table(data_dir, table_name)
        .to_pandas()
        .sort_values("sample_id", ignore_index=True)
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_least_squares_matches_numpy_including_collinear_and_constant_features(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train = split(data_dir, "train_split")
    test = split(data_dir, "test_split")
    scored = training.linear_regression(spark, data_dir).orderBy("sample_id").toArrow()
    np.testing.assert_allclose(
        scored["prediction"], predict_least_squares(train, test), atol=1e-8
    )
    np.testing.assert_allclose(
        scored["test_r2"], r2(test[LABEL], predict_least_squares(train, test))
    )

    folds = (
        training.linear_cross_validation(spark, data_dir).orderBy("fold_no").collect()
    )
    for fold, indices in zip(folds, np.array_split(train.index, 3), strict=True):
        held_out = train.loc[indices]
        assert (fold.row_count, fold.first_sample_id) == (
            len(held_out),
            held_out["sample_id"].min(),
        )
        assert fold.r2 == pytest.approx(
            r2(held_out[LABEL], predict_least_squares(train.drop(indices), held_out)),
            abs=1e-10,
        )


@pytest.mark.parametrize(
    ("query", "least_r2"),
    [(training.decision_tree, 0.5), (training.random_forest, 0.75)],
)
def test_tree_regressors_exceed_min_r2_and_predict_within_label_range(
    spark, small_dir, query, least_r2
):
    scored = query(spark, small_dir).toArrow().to_pandas()
    labels = split(small_dir, "train_split")[LABEL]
    assert scored["prediction"].between(labels.min(), labels.max()).all()
    np.testing.assert_allclose(
        scored["test_r2"], r2(scored[LABEL], scored["prediction"])
    )
    assert scored["test_r2"].iloc[0] > least_r2
