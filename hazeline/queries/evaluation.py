"""Queries that evaluate the logged runs and the deployed model."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.models.diagnostics import error_curve, importances
from hazeline.operators import metrics
from hazeline.plans.evaluation import (
    errors_by_label_origin,
    evaluate_blank_fields,
    measure_split_leakage,
)
from hazeline.queries.scoring import load_deployed_predictor, deployed_trees
from hazeline.schema import LABEL, POLLUTANT_COLUMNS, OPTIONAL_POLLUTANTS
from hazeline.sources.tables import read_table, read_repartitioned_table

_ACTUAL_AND_PREDICTED = ("actual", "predicted")
_RUN_AND_SPLIT = ("run_id", "split_name")


def _load_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").filter("split_name = 'test'")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual (actual minus predicted) of each logged prediction; null if either value is missing."""
    predictions = read_table(spark, data_dir, "prediction_log")
    return predictions.select(
        "entry_id",
        *_RUN_AND_SPLIT,
        metrics.residual(*_ACTUAL_AND_PREDICTED).alias("residual")
    )


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of determination per logged run and split."""
    summary = metrics.error_summary(
        read_table(spark, data_dir, "prediction_log"),
        *_ACTUAL_AND_PREDICTED,
        _RUN_AND_SPLIT
    )
    return summary.select(*_RUN_AND_SPLIT, "pair_count", "r2")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error and bias per logged run and split, overall and by severity band."""
    summary = metrics.errors_by_band(
        read_table(spark, data_dir, "prediction_log"),
        *_ACTUAL_AND_PREDICTED,
        _RUN_AND_SPLIT
    )
    return summary.select(
        *_RUN_AND_SPLIT, "category", "pair_count", "mean_residual", "rmse"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each run's test residuals with 30 equal-width bins."""
    return metrics.residual_histogram(
        _load_test_predictions(spark, data_dir), *_ACTUAL_AND_PREDICTED, ["run_id"]
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles per run and split, for use as prediction intervals."""
    return metrics.residual_quantiles(
        read_table(spark, data_dir, "prediction_log"),
        *_ACTUAL_AND_PREDICTED,
        _RUN_AND_SPLIT
    )


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of severity bands on the test split."""
    return metrics.band_confusion(
        _load_test_predictions(spark, data_dir), *_ACTUAL_AND_PREDICTED, ["run_id"]
    )


def city_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's bias and error per city, over the readings with an observed AQI."""
    labelled = read_table(spark, data_dir, "readings").dropna(subset=["city", LABEL])
    summary = metrics.error_summary(
        load_deployed_predictor(spark, data_dir).transform(labelled),
        LABEL,
        keys=["city"],
    )
    return summary.select("city", "row_count", "mean_residual", "rmse", "r2")


def filled_label_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed model's error on observed and imputed labels."""
    summary = errors_by_label_origin(
        read_table(spark, data_dir, "readings"), deployed_trees(spark, data_dir)
    )
    return summary.select("label_origin", "row_count", "mean_residual", "rmse")


def blank_field_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the deployed model's predictions change when one form field, or every optional one, is blank."""
    scenarios = (
        {"none": ()}
        | {name: (name,) for name in POLLUTANT_COLUMNS}
        | {"optional": OPTIONAL_POLLUTANTS}
    )
    test_df = read_repartitioned_table(spark, data_dir, "test_split")
    return evaluate_blank_fields(
        load_deployed_predictor(spark, data_dir), test_df, scenarios
    )


def split_leakage_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the production model's data leakage from imputing before the split rather than within each split."""
    return measure_split_leakage(read_table(spark, data_dir, "readings"))


def deployed_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's test error after each boosting iteration, to help choose the number of trees."""
    curve = error_curve(
        deployed_trees(spark, data_dir),
        read_table(spark, data_dir, "test_split"),
        LABEL,
    )
    return curve.select("tree_id", "tree_count", "rmse", "r2")


def deployed_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's importance as its effect on the deployed model's predictions on the training split."""
    return importances(
        deployed_trees(spark, data_dir), read_table(spark, data_dir, "train_split")
    )
