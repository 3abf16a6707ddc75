"""Streaming monitors: running aggregates with small per-key state and no watermark, so late rows are never dropped."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from hazeline.functions import bands
from hazeline.functions.times import hour_start, month_start
from hazeline.models.predictor import Predictor
from hazeline.operators.metrics import error_aggregates
from hazeline.operators.panel import parse_readings
from hazeline.plans.scoring import score_forms
from hazeline.schema import LABEL, NUMERIC_COLUMNS
from hazeline.sources.keyed_table import KeyedTable


class Monitor(NamedTuple):
    """A streaming aggregate and its grouping keys."""

    summary: DataFrame
    keys: list[str]

    def table(self, folder: str) -> KeyedTable:
        """Return the table in ``folder`` that ``publish`` writes to."""
        return KeyedTable(self.summary.sparkSession, folder, self.keys)

    def publish(self, folder: str) -> DataStreamWriter:
        """Return a writer that upserts the aggregates changed by each micro-batch. Replaying a batch is idempotent."""
        table = self.table(folder)
        return self.summary.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.put(batch_df)
        )


def _build_monitor(
    df: DataFrame, keys: dict[str, Column], *aggregates: Column
) -> Monitor:
    return Monitor(
        df.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(*aggregates),
        list(keys),
    )


def monthly_null_counts(readings: DataFrame) -> Monitor:
    """Count rows and each numeric column's nulls by city and month. Null keys form their own groups."""
    keys = {"city": col("city"), "month_start": month_start(col("observed_at"))}
    null_counts = [
        count_if(isnull(name)).alias(f"missing_{name}") for name in NUMERIC_COLUMNS
    ]
    return _build_monitor(
        parse_readings(readings), keys, count("*").alias("row_count"), *null_counts
    )


def city_status(readings: DataFrame) -> Monitor:
    """Track the latest measured AQI, its band and the number of measured readings for each city."""
    measured_df = parse_readings(readings).dropna(subset=["city", "observed_at", LABEL])
    latest = F.max(struct("observed_at", "reading_id", LABEL)).alias("latest")
    totals_df = measured_df.groupBy("city").agg(count("*").alias("row_count"), latest)
    status_df = totals_df.select(
        "city",
        "row_count",
        "latest.reading_id",
        "latest.observed_at",
        f"latest.{LABEL}",
    )
    return Monitor(
        status_df.withColumns(bands.band_columns(col(LABEL))).drop("message"), ["city"]
    )


def hourly_band_counts(requests: DataFrame, predictor: Predictor) -> Monitor:
    """Count deduplicated requests by hour and predicted band. Unparseable requests count as ``Error``."""
    keys = {
        "hour_start": hour_start("received_at"),
        "category": coalesce("category", lit("Error")),
    }
    return _build_monitor(
        score_forms(requests, predictor, ("received_at",)),
        keys,
        count("*").alias("request_count"),
    )


def daily_model_errors(prediction_log: DataFrame) -> Monitor:
    """Compute error metrics for the logged predictions by run and calendar day."""
    keys = {"run_id": col("run_id"), "log_day": col("logged_at").cast("date")}
    return _build_monitor(
        prediction_log, keys, *error_aggregates("actual", "predicted")
    )
