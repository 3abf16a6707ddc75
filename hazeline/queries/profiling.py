"""Data profiling queries for the readings table."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import correlation, profiling
from hazeline.operators.columns import unpivot_summaries
from hazeline.operators.medians import estimate_medians, middle_values
from hazeline.operators.panel import READINGS_PANEL, parse_readings
from hazeline.operators.severity import audit_band_labels
from hazeline.schema import LABEL, POLLUTANT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS
from hazeline.sources.tables import read_table, read_repartitioned_table

PREVIEW_ROWS = 20


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of the readings table."""
    return profiling.table_shape(read_table(spark, data_dir, "readings"))


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 readings, ordered by ``reading_id``."""
    first_rows = profiling.get_first_rows(
        read_table(spark, data_dir, "readings"), ["reading_id"], PREVIEW_ROWS
    )
    return first_rows.select("reading_id", "row_no", *RECORD_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each record column."""
    return profiling.count_nulls(
        read_table(spark, data_dir, "readings").select(*RECORD_COLUMNS)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per city, ranked by descending count."""
    return profiling.value_counts(read_table(spark, data_dir, "readings"), "city")


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric column."""
    medians = unpivot_summaries(
        middle_values(read_table(spark, data_dir, "readings"), [], NUMERIC_COLUMNS),
        [],
        NUMERIC_COLUMNS,
    )
    return medians.selectExpr(
        "column_name", "count as value_count", "median as median_value"
    )


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's median in one pass using quantile sketches, with at most 0.1% rank error."""
    medians = estimate_medians(
        read_table(spark, data_dir, "readings"), [], NUMERIC_COLUMNS
    )
    estimates = unpivot_summaries(medians, [], NUMERIC_COLUMNS)
    return estimates.selectExpr(
        "column_name", "count as value_count", "median as median_estimate"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, using pairwise complete observations."""
    return correlation.correlation_matrix(
        read_repartitioned_table(spark, data_dir, "readings"), NUMERIC_COLUMNS
    )


def city_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's correlation with AQI, per city."""
    readings = read_table(spark, data_dir, "readings").filter("city is not null")
    return correlation.correlations_with(readings, POLLUTANT_COLUMNS, LABEL, ["city"])


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each city's time coverage: invalid dates, duplicate timestamps, date range and missing days."""
    return profiling.profile_time_coverage(
        parse_readings(read_table(spark, data_dir, "readings")), READINGS_PANEL
    )


def monthly_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics and completeness per city, showing the seasonality behind monthly imputation."""
    return profiling.summarize_by_month(
        parse_readings(read_table(spark, data_dir, "readings")), READINGS_PANEL
    )


def published_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published band labels with the bands derived from the AQI values."""
    return audit_band_labels(
        read_table(spark, data_dir, "readings"), "aqi_bucket", LABEL
    )
