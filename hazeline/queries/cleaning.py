"""Queries that impute and analyse missing values in the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazeline.functions import times
from hazeline.operators import gaps
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.interpolation import forward_backward_fill, interpolate
from hazeline.operators.median_fill import (
    fill_with_estimated_medians,
    fill_with_group_medians,
    fill_with_median_cascade,
    fill_with_table_medians,
)
from hazeline.operators.panel import (
    READINGS_PANEL,
    resolve_null_entities,
    parse_readings,
)
from hazeline.operators.severity import count_days_per_band
from hazeline.schema import LABEL, NUMERIC_COLUMNS
from hazeline.sources.tables import read_table


def _load_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_table(spark, data_dir, "readings"))


def _load_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_parsed_readings(spark, data_dir).select(
        "reading_id", "city", "observed_at", *NUMERIC_COLUMNS
    )


def _median_fill(spark: SparkSession, data_dir: str, *group_keys: str) -> DataFrame:
    readings = _load_time_series(spark, data_dir).withColumns(
        times.calendar_parts("observed_at")
    )
    return fill_with_group_medians(
        readings.select("reading_id", *group_keys, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        [group_keys],
    )


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's timestamp, returning null for invalid or malformed dates."""
    return _load_parsed_readings(spark, data_dir).select(
        "reading_id", "date_text", "observed_at"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each reading's year and month, the grouping keys for median imputation."""
    readings = _load_parsed_readings(spark, data_dir).select(
        "reading_id", "observed_at"
    )
    return readings.withColumns(times.calendar_parts("observed_at"))


def fill_entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null cities with the last city in code point order, as the cleaning step does."""
    cities = read_table(spark, data_dir, "readings").selectExpr(
        "reading_id", "city", "city is null as city_filled"
    )
    return resolve_null_entities(cities, "city")


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each city's missing values by time-weighted linear interpolation."""
    return interpolate(_load_time_series(spark, data_dir), READINGS_PANEL)


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, the published band label within each city's time series."""
    labels = _load_parsed_readings(spark, data_dir).select(
        "reading_id", "city", "observed_at", "aqi_bucket"
    )
    return forward_backward_fill(
        labels, READINGS_PANEL, ["aqi_bucket"]
    ).withColumnRenamed("aqi_bucket_from", "filled_from")


def median_fill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw readings with the median per city, year and month."""
    return _median_fill(spark, data_dir, "city", "year_no", "month_no")


def median_fill_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw readings with the median per city and year."""
    return _median_fill(spark, data_dir, "city", "year_no")


def median_fill_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw readings with the median per city."""
    return _median_fill(spark, data_dir, "city")


def median_fill_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the raw readings with each column's global median."""
    return fill_with_table_medians(
        read_table(spark, data_dir, "readings").select("reading_id", *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def median_fill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the raw readings with monthly medians, falling back to yearly, city and then global medians."""
    return fill_with_median_cascade(_load_time_series(spark, data_dir), READINGS_PANEL)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with approximate city medians, then global medians; ``filled_count`` counts each row's imputed values."""
    null_count = expr(" + ".join(f"int({name} is null)" for name in NUMERIC_COLUMNS))
    imputed = fill_with_estimated_medians(
        _load_time_series(spark, data_dir).withColumn("gaps", null_count),
        NUMERIC_COLUMNS,
        ["city"],
    )
    return imputed.select(
        "reading_id",
        "city",
        (col("gaps") - null_count).alias("filled_count"),
        *NUMERIC_COLUMNS,
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the readings per city, then impute any remaining nulls with column medians."""
    cleaned = clean_readings(read_table(spark, data_dir, "readings"))
    return cleaned.rows.select("reading_id", "city", "observed_at", *NUMERIC_COLUMNS)


def band_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per city and severity band after imputing missing AQI values."""
    aqi_readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "city", "date_text", LABEL
    )
    return count_days_per_band(
        clean_readings(aqi_readings).rows, "city", "observed_at", LABEL
    )


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed values and the values filled by each imputation method, per city and numeric column."""
    return gaps.fill_provenance(
        resolve_null_entities(_load_time_series(spark, data_dir), "city"),
        READINGS_PANEL,
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive missing values (a sensor outage) before interpolation, with its length."""
    return gaps.find_gap_runs(_load_time_series(spark, data_dir), READINGS_PANEL)


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest interpolation and monthly median imputation against observed values, per numeric column."""
    return gaps.backtest_fills(_load_time_series(spark, data_dir), READINGS_PANEL)
