"""Queries that validate form requests and run inference with the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions import bands
from hazeline.models.predictor import Predictor
from hazeline.models.symmetric_trees import SymmetricTrees
from hazeline.operators.forms import distinct_requests, parse_fields, profile_fields
from hazeline.operators.medians import column_medians
from hazeline.operators.metrics import residual
from hazeline.plans.scoring import (
    backfill_index,
    run_scoring_with_trees,
    screen_requests,
)
from hazeline.schema import LABEL, POLLUTANT_COLUMNS
from hazeline.sources.tables import read_table
from hazeline.workspace import new_scratch_path


def deployed_trees(spark: SparkSession, data_dir: str) -> SymmetricTrees:
    """Load the deployed tree ensemble from ``data_dir``."""
    return SymmetricTrees.from_table(
        read_table(spark, data_dir, "deployed_trees"), POLLUTANT_COLUMNS
    )


def load_deployed_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    """Build a predictor from the deployed model and the training split's medians."""
    trees_df, train_df = (
        read_table(spark, data_dir, name) for name in ("deployed_trees", "train_split")
    )
    return Predictor.from_trees(trees_df, train_df, POLLUTANT_COLUMNS)


def request_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and select the 12 feature columns in the order the model expects."""
    return distinct_requests(
        read_table(spark, data_dir, "form_requests"), POLLUTANT_COLUMNS
    )


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's missing required fields, and write accepted and rejected requests separately."""
    validated_df = screen_requests(
        read_table(spark, data_dir, "form_requests"),
        new_scratch_path(spark, "screened"),
    )
    return validated_df.select("request_id", "lacking_fields", "accepted")


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's fields as numbers, counting blank fields and listing invalid ones."""
    parsed_df = parse_fields(request_projection(spark, data_dir), POLLUTANT_COLUMNS)
    return parsed_df.select(
        "request_id", *POLLUTANT_COLUMNS, "blank_count", "invalid_fields"
    )


def fill_from_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's 12 features, imputing blanks with training medians. Invalid values become null."""
    medians = column_medians(
        read_table(spark, data_dir, "train_split"), POLLUTANT_COLUMNS
    )
    parsed_df = parse_fields(
        request_projection(spark, data_dir), POLLUTANT_COLUMNS, medians
    )
    return parsed_df.selectExpr(
        "request_id",
        *POLLUTANT_COLUMNS,
        "blank_count as filled_count",
        "invalid_fields"
    )


def request_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each request field against the training data to check for drift."""
    return profile_fields(
        request_projection(spark, data_dir),
        read_table(spark, data_dir, "train_split"),
        POLLUTANT_COLUMNS,
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's predicted AQI, band and message to a table, and read the results back."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("form_requests", "deployed_trees", "train_split")
    ]
    return run_scoring_with_trees(*tables, new_scratch_path(spark, "scores"))


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's prediction and residual for every test row."""
    scored_df = deployed_trees(spark, data_dir).transform(
        read_table(spark, data_dir, "test_split")
    )
    return scored_df.select(
        "sample_id",
        LABEL,
        "prediction",
        residual(LABEL, "prediction").alias("residual"),
    )


def backfill_missing_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the AQI and band for each stored reading with a missing AQI."""
    backfilled_df = backfill_index(
        read_table(spark, data_dir, "readings"),
        load_deployed_predictor(spark, data_dir),
    )
    return backfilled_df.select(
        "reading_id", "city", "date_text", "filled_count", "prediction", "category"
    )


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, colour and result message for every logged prediction."""
    columns = bands.band_columns(col("predicted"))
    return (
        read_table(spark, data_dir, "prediction_log")
        .withColumns(columns)
        .select("entry_id", *columns)
    )


def format_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every logged prediction for display."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.select(
        "entry_id", bands.shown_value(col("predicted")).alias("shown_value")
    )
