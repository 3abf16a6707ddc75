"""Queries that train, compare and tune AQI regressors. The test split is never used for fitting or tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hazeline.models.boosting import PRODUCTION_PARAMS, UNTUNED_PARAMS
from hazeline.models.diagnostics import importances
from hazeline.models.linear import cross_validate_linear
from hazeline.models.predictor import Predictor
from hazeline.models.selection import LEARNERS, Regressor, evaluate, grid_search
from hazeline.operators.metrics import error_summary
from hazeline.plans.evaluation import score_holdout
from hazeline.plans.model_study import compare_models, compare_on_mixed_features
from hazeline.plans.training import trace_learning
from hazeline.schema import LABEL, POLLUTANT_COLUMNS, OPTIONAL_POLLUTANTS
from hazeline.sources.tables import read_table
from hazeline.workspace import new_scratch_path


def _load_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_split"), read_table(
        spark, data_dir, "test_split"
    )


def _fit(spark: SparkSession, data_dir: str, learner_name: str) -> Regressor:
    return LEARNERS[learner_name](
        read_table(spark, data_dir, "train_split"), POLLUTANT_COLUMNS, LABEL
    )


def _score_test_split(
    spark: SparkSession, data_dir: str, model: Regressor
) -> DataFrame:
    return score_holdout(
        model, read_table(spark, data_dir, "test_split"), ["sample_id"]
    ).drop("residual")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the least-squares baseline."""
    return _score_test_split(
        spark, data_dir, _fit(spark, data_dir, "linear_regression")
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a single deep regression tree, with its fitted depth."""
    model = _fit(spark, data_dir, "decision_tree")
    return _score_test_split(spark, data_dir, model).withColumn(
        "tree_depth", lit(model.trees[0].depth)
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a random forest of 100 bagged trees."""
    return _score_test_split(spark, data_dir, _fit(spark, data_dir, "random_forest"))


def adaboost_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from AdaBoost.R2 (up to 50 shallow trees), with the final tree count."""
    model = _fit(spark, data_dir, "adaboost_r2")
    return _score_test_split(spark, data_dir, model).withColumn(
        "tree_count", lit(len(model.trees))
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from 100 boosted trees of depth 3 at learning rate 0.1."""
    return _score_test_split(
        spark, data_dir, _fit(spark, data_dir, "gradient_boosting")
    )


def boosting_high_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from 100 boosted trees of depth 6 at learning rate 0.3."""
    return _score_test_split(
        spark, data_dir, _fit(spark, data_dir, "boosting_high_rate")
    )


def boosting_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions and residuals from the untuned booster (1,000 symmetric trees, depth 6)."""
    train_df, test_df = _load_splits(spark, data_dir)
    return score_holdout(
        UNTUNED_PARAMS.fit(train_df, POLLUTANT_COLUMNS, LABEL), test_df, ["sample_id"]
    )


def boosting_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions and residuals from the production booster (300 symmetric trees, depth 8, learning rate 0.1)."""
    train_df, test_df = _load_splits(spark, data_dir)
    return score_holdout(
        PRODUCTION_PARAMS.fit(train_df, POLLUTANT_COLUMNS, LABEL),
        test_df,
        ["sample_id"],
    )


def boosting_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production booster on raw readings with city as a categorical feature, and score labelled late readings."""
    train_df = read_table(spark, data_dir, "readings").dropna(subset=[LABEL])
    late_df = (
        read_table(spark, data_dir, "late_readings")
        .dropna(subset=[LABEL])
        .dropDuplicates(["update_id"])
    )
    predictor = Predictor.fit(train_df, [*POLLUTANT_COLUMNS, "city"], LABEL)
    holdout_df = (
        predictor.encoders[0]
        .transform(late_df)
        .selectExpr(
            *late_df.columns,
            "fit_rows > 0 as city_seen",
            f"{train_df.count()}L as train_rows",
        )
    )
    scored_df = score_holdout(
        predictor, holdout_df, ["update_id", "city_seen", "train_rows"]
    )
    return scored_df.select(
        "update_id", LABEL, "city_seen", "train_rows", "prediction", "test_r2"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seven regressors by test R2."""
    return compare_models(*_load_splits(spark, data_dir))


def mixed_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six regressors on raw pollutant readings and one-hot encoded city, and score labelled late readings."""
    train_df = read_table(spark, data_dir, "readings")
    late_df = read_table(spark, data_dir, "late_readings")
    return compare_on_mixed_features(
        train_df,
        late_df.dropDuplicates(["update_id"]),
        [*POLLUTANT_COLUMNS, "city"],
        ["update_id"],
    )


def train_vs_test_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the untuned booster on the train and test splits to measure overfitting."""
    train_df, test_df = _load_splits(spark, data_dir)
    metrics_df = evaluate(
        {"untuned": UNTUNED_PARAMS.fit(train_df, POLLUTANT_COLUMNS, LABEL)},
        {"train": train_df, "test": test_df},
        LABEL,
    )
    return metrics_df.select("split_name", "row_count", "label_variance", "rmse", "r2")


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold CV scores for 90 booster configurations, and the test R2 of the best refitted on all training rows."""
    train_df, test_df = _load_splits(spark, data_dir)
    search = grid_search(train_df, POLLUTANT_COLUMNS, LABEL, "sample_id")
    test_r2 = lit(
        error_summary(search.model.transform(test_df), LABEL).first()["r2"]
    ).cast("double")
    return search.to_table(spark).withColumn("test_r2", when(col("is_best"), test_r2))


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear regression on the tuning folds as a baseline for tuned models."""
    metrics_df = cross_validate_linear(
        read_table(spark, data_dir, "train_split"),
        POLLUTANT_COLUMNS,
        LABEL,
        "sample_id",
    )
    return metrics_df.select("fold_no", "row_count", "first_sample_id", "rmse", "r2")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pollutants by feature importance in the untuned booster."""
    train_df = read_table(spark, data_dir, "train_split")
    return importances(UNTUNED_PARAMS.fit(train_df, POLLUTANT_COLUMNS, LABEL), train_df)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production booster's train and test error after each iteration."""
    train_df, test_df = _load_splits(spark, data_dir)
    return trace_learning(
        PRODUCTION_PARAMS.fit(train_df, POLLUTANT_COLUMNS, LABEL),
        train_df,
        test_df,
        LABEL,
        new_scratch_path(spark, "curves"),
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions before saving and after reloading the production model, with and without optional pollutants."""
    train_df, test_df = _load_splits(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    fitted_predictor = Predictor.fit(train_df, POLLUTANT_COLUMNS, LABEL)
    fitted_predictor.save(spark, model_path)
    predictors = {
        "fitted": fitted_predictor,
        "loaded": Predictor.load(spark, model_path),
    }
    for suffix, null_columns in {
        "prediction": (),
        "sparse": OPTIONAL_POLLUTANTS,
    }.items():
        for name, predictor in predictors.items():
            input_df = test_df.withColumns(
                {column: lit(None).cast("double") for column in null_columns}
            )
            test_df = predictor.transform(input_df).withColumnRenamed(
                "prediction", f"{name}_{suffix}"
            )
    return test_df.drop(*POLLUTANT_COLUMNS)
