"""Tables with one reading per city and timestamp, updated by upserting corrections and late-arriving rows.

Delivered rows take precedence over rows from the initial load. They are ranked by latest delivery time, then highest
ID; initial rows are ranked by highest ID. Each row retains its ``delivered_at`` and ``source_id``, so merges are
idempotent and batches can be applied in any order.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.operators.joins import semi_join
from hazeline.operators.panel import PanelSpec, parse_readings
from hazeline.operators.revisions import (
    interpolate_with_flags,
    latest_per_key,
    find_upserts,
    undo_interpolation,
    drop_superseded_rows,
)
from hazeline.schema import NUMERIC_COLUMNS
from hazeline.session import run_concurrently
from hazeline.sources.keyed_table import KeyedTable
from hazeline.workspace import materialize

log = logging.getLogger(__name__)

_SERIES_PANEL = PanelSpec(entity="city", time="observed_at", values=NUMERIC_COLUMNS)
_KEYS = (_SERIES_PANEL.entity, _SERIES_PANEL.time)
_PRECEDENCE = ("delivered_at", "source_id")


class MergeStats(NamedTuple):
    inserted: int
    updated: int


def _prepare_stored_versions(readings: DataFrame) -> DataFrame:
    metadata_cols = {
        "origin": lit("stored"),
        "delivered_at": lit(None).cast("timestamp_ntz"),
    }
    return (
        parse_readings(readings)
        .withColumnRenamed("reading_id", "source_id")
        .withColumns(metadata_cols)
    )


def _prepare_late_versions(batch_df: DataFrame) -> DataFrame:
    return (
        parse_readings(batch_df)
        .withColumnRenamed("update_id", "source_id")
        .withColumn("origin", lit("late"))
    )


def _select_candidates(versions: DataFrame, *columns: str) -> DataFrame:
    return versions.filter(_SERIES_PANEL.placed).select(*_KEYS, *_PRECEDENCE, *columns)


def _get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    return latest_per_key(_select_candidates(versions, *columns), _KEYS, _PRECEDENCE)


class CurrentReadings:
    """The latest version of each reading by city and timestamp. Rows missing either key go to ``quarantine``."""

    _COLUMNS = ("origin", *NUMERIC_COLUMNS, "aqi_bucket")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/current", _KEYS, _SERIES_PANEL.time)
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", ["source_id", "origin"]
        )

    def create(self, readings: DataFrame) -> None:
        """Initialize the table from ``readings`` if it does not exist."""
        if not self.table.exists():
            versions = _prepare_stored_versions(readings)
            self._set_aside(versions)
            self.table.put(_get_latest_versions(versions, *self._COLUMNS))

    def merge(self, batch_df: DataFrame) -> MergeStats:
        """Upsert rows with a new key or higher precedence in one commit, and return the insert and update counts."""
        versions = _prepare_late_versions(batch_df)
        incoming_df, _ = run_concurrently(
            self.table.spark,
            lambda: materialize(_get_latest_versions(versions, *self._COLUMNS)),
            lambda: self._set_aside(versions),
        )
        upserts = materialize(
            find_upserts(
                self.table.read(near=incoming_df), incoming_df, _KEYS, _PRECEDENCE
            )
        )
        stats = MergeStats(
            *upserts.selectExpr(
                "count_if(not is_update)", "count_if(is_update)"
            ).first()
        )
        if any(stats):
            self.table.put(upserts.drop("is_update"))
        log.info("%d keys inserted and %d updated", *stats)
        return stats

    def read(self) -> DataFrame:
        return self.table.read().select(
            *_KEYS, "origin", "source_id", *NUMERIC_COLUMNS, "aqi_bucket"
        )

    def _set_aside(self, versions: DataFrame) -> None:
        self.quarantine.put(
            versions.filter(f"not {_SERIES_PANEL.placed}").dropDuplicates(
                self.quarantine.keys
            )
        )


class InterpolatedReadings:
    """The deduplicated readings with missing values interpolated. ``refreshed`` flags cities recomputed for a batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEYS, _SERIES_PANEL.time)

    def create(self, readings: DataFrame) -> None:
        """Initialize the table from ``readings`` if it does not exist."""
        if not self.table.exists():
            self._put(_prepare_stored_versions(readings), refreshed=False)

    def refresh(self, batch_df: DataFrame) -> None:
        """Recompute the cities that have valid rows in the batch. No other city is shuffled or rewritten."""
        incoming_df = _prepare_late_versions(batch_df).filter(_SERIES_PANEL.placed)
        candidates = self.table.read(near=incoming_df.select(_SERIES_PANEL.entity))
        existing_df = undo_interpolation(
            semi_join(candidates, incoming_df, _SERIES_PANEL.entity), _SERIES_PANEL
        )
        self._put(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            refreshed=True,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*_KEYS, "refreshed", *NUMERIC_COLUMNS)

    def _put(self, versions: DataFrame, refreshed: bool) -> None:
        latest_df = drop_superseded_rows(
            _select_candidates(versions, *NUMERIC_COLUMNS), _KEYS, _PRECEDENCE
        )
        self.table.put(
            interpolate_with_flags(materialize(latest_df), _SERIES_PANEL).withColumn(
                "refreshed", lit(refreshed)
            )
        )
