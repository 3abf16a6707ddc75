"""Tests for the batch jobs and CLI: outputs, reports, failure handling and recovery."""

import logging
import math
from datetime import datetime

import pandas as pd
import pytest
from hazeline.models.boosting import BoostingParams
from hazeline.plans.corrections import CurrentReadings, InterpolatedReadings
from hazeline.plans.exploration import run_exploration
from hazeline.schema import NUMERIC_COLUMNS
from hazeline.sources.tables import read_table
from tests.support import read_csv_folder, create_table_df

FAST_BOOSTING = BoostingParams(4, 24, 0.3)


def test_run_exploration_writes_reports(spark, small_dir, tmp_path):
    run_exploration(read_table(spark, small_dir, "readings"), str(tmp_path))
    before, after = (
        read_csv_folder(tmp_path / f"rows_per_city_{stage}")
        for stage in ("before", "after")
    )
    assert before.equals(after)
    assert after["row_count"].is_monotonic_decreasing
    assert after["row_count"].sum() == sum(
        len(read_csv_folder(tmp_path / split)) for split in ("train", "test")
    )
    assert (
        read_csv_folder(tmp_path / "first_rows_after")[list(NUMERIC_COLUMNS)]
        .notna()
        .all(axis=None)
    )


EXISTING_READINGS = [
    {"reading_id": 1, "city": "A", "date_text": "2020-01-01", "aqi": 10},
    {"reading_id": 2, "city": "A", "date_text": "2020-01-02"},
    {"reading_id": 3, "city": "A", "date_text": "2020-01-03", "aqi": 30},
    {"reading_id": 4, "city": "B", "date_text": "2020-01-01", "aqi": 5},
    {"reading_id": 5, "city": None, "date_text": "2020-01-01", "aqi": 5},
]
UPDATE_BATCH = [
    {
        "update_id": 1,
        "delivered_at": datetime(2024, 1, 2),
        "city": "A",
        "date_text": "2020-01-03 00:00:00",
    },
    {
        "update_id": 2,
        "delivered_at": datetime(2024, 1, 2),
        "city": "A",
        "date_text": "2020-01-05",
        "aqi": 90,
    },
    {
        "update_id": 3,
        "delivered_at": datetime(2024, 1, 2),
        "city": "B",
        "date_text": "junk",
        "aqi": 1,
    },
]
STALE_UPDATE_BATCH = [
    UPDATE_BATCH[1] | {"update_id": 9, "delivered_at": datetime(2024, 1, 1), "aqi": 0}
]


def test_merge_counts_changes_and_ignores_duplicate_or_stale_batches(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    current.create(create_table_df(spark, "readings", EXISTING_READINGS))
    batches = [
        create_table_df(spark, "late_readings", rows)
        for rows in (UPDATE_BATCH * 2, UPDATE_BATCH, STALE_UPDATE_BATCH)
    ]
    assert [current.merge(batch_df) for batch_df in batches] == [(1, 1), (0, 0), (0, 0)]
    assert [
        row.aqi for row in current.read().orderBy("city", "observed_at").collect()
    ] == [10, None, None, 90, 5]
    assert sorted(
        current.quarantine.read().select("origin", "source_id").collect()
    ) == [("late", 3), ("stored", 5)]


def test_refresh_rewrites_only_affected_cities_and_ignores_imputed_values(
    spark, tmp_path
):
    interpolated = InterpolatedReadings(spark, str(tmp_path))
    interpolated.create(create_table_df(spark, "readings", EXISTING_READINGS))
    for rows in (UPDATE_BATCH, UPDATE_BATCH + STALE_UPDATE_BATCH):
        interpolated.refresh(create_table_df(spark, "late_readings", rows))
        actual = (
            interpolated.read()
            .orderBy("city", "observed_at")
            .select("refreshed", "aqi")
            .collect()
        )
        assert actual == [(True, 10), (True, 30), (True, 50), (True, 90), (False, 5)]
    assert set(
        pd.concat(map(pd.read_parquet, max(tmp_path.iterdir()).rglob("*.parquet")))[
            "city"
        ]
    ) == {"A"}
