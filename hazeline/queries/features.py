"""Queries for train/test splitting and feature preprocessing."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.models.mllib import VECTOR, assembler
from hazeline.operators import columns
from hazeline.operators.features import (
    OneHotEncoder,
    Preprocessor,
    Scaler,
    TargetEncoder,
    ordered_target_codes,
)
from hazeline.operators.splitting import exact_split, exact_test_size, stable_split
from hazeline.schema import LABEL, POLLUTANT_COLUMNS
from hazeline.sources.tables import read_table


def _load_late_readings(
    spark: SparkSession, data_dir: str, *column_names: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "late_readings")
        .select("update_id", *column_names)
        .dropDuplicates(["update_id"])
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the readings."""
    return columns.nan_to_null(read_table(spark, data_dir, "readings"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that must not be used as features, ignoring any that are absent."""
    return columns.drop_columns(nan_to_null(spark, data_dir), ["_id", "aqi_bucket"])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the readings by data type."""
    readings = nan_to_null(spark, data_dir)
    return readings.select(*columns.columns_of_kind(readings, "numeric"))


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's ``label`` and its MLlib feature vector, expanded to one column per feature."""
    train_df = read_table(spark, data_dir, "train_split")
    features = columns.feature_columns(train_df, LABEL, ["sample_id"])
    assembled = (
        assembler(features)
        .transform(train_df)
        .withColumn("slots", vector_to_array(VECTOR))
    )
    feature_exprs = [
        f"slots[{index}] as feature_{index}" for index in range(len(features))
    ]
    return assembled.selectExpr("sample_id", f"{LABEL} as label", *feature_exprs)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings roughly 80/20, keeping each reading's assignment stable as the table grows."""
    return stable_split(
        read_table(spark, data_dir, "readings").select("reading_id", "city"),
        "reading_id",
    )


def train_test_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings randomly, holding out exactly 20% (rounded up) as the test set."""
    readings = read_table(spark, data_dir, "readings").select("reading_id", "city")
    row_count = readings.count()
    test_size = exact_test_size(row_count)
    size_exprs = [
        f"{row_count - test_size}L as train_rows",
        f"{test_size}L as test_rows",
    ]
    return exact_split(readings, "reading_id").selectExpr("*", *size_exprs)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both splits with a scaler fitted on the training split only."""
    train_df, test_df = (
        read_table(spark, data_dir, f"{name}_split").select(
            lit(name).alias("split_name"), "*"
        )
        for name in ("train", "test")
    )
    return Scaler.fit(train_df, POLLUTANT_COLUMNS).transform(
        train_df.unionByName(test_df)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each late reading's city and band label, fitted on the stored readings."""
    categorical_columns = ["city", "aqi_bucket"]
    encoder = OneHotEncoder.fit(
        read_table(spark, data_dir, "readings"), categorical_columns
    )
    return encoder.transform(
        _load_late_readings(spark, data_dir, *categorical_columns)
    ).selectExpr(
        "update_id",
        f"int({encoder.slot_count}) as slot_count",
        "city_slot",
        "aqi_bucket_slot as bucket_slot",
    )


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each late reading's features (scaled pollutants, then one-hot city), fitted on the stored readings."""
    features = ["city", *POLLUTANT_COLUMNS]
    preprocessor = Preprocessor.fit(read_table(spark, data_dir, "readings"), features)
    return preprocessor.entries(
        _load_late_readings(spark, data_dir, *features), ["update_id"]
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each late reading's city as its mean AQI in the stored readings, so trees can split on it."""
    encoder = TargetEncoder.fit(read_table(spark, data_dir, "readings"), "city", LABEL)
    return encoder.transform(_load_late_readings(spark, data_dir, "city"))


def ordered_target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each reading's city as the smoothed mean AQI of that city's preceding readings."""
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "city", LABEL
    )
    return ordered_target_codes(readings, "city", LABEL, ["reading_id"]).drop(LABEL)
