"""Streaming results match batch results regardless of row order, batch boundaries, restarts and replays."""

from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from hazeline import settings
from hazeline.operators import revisions
from hazeline.operators.interpolation import interpolate
from hazeline.operators.panel import PanelSpec
from hazeline.operators.revisions import (
    interpolate_with_flags,
    compute_interpolation_changes,
)
from hazeline.queries import streams_sql
from hazeline.queries.scoring import load_deployed_predictor
from hazeline.schema import SOURCE_NAMES
from hazeline.session import temporary_conf, create_small_dataframe
from hazeline.sources.tables import read_table, stream_folder, stream_requests
from hazeline.streaming import monitors
from hazeline.streaming.running import run_available_now, start_with_interval
from hazeline.streaming.scoring import score_request_stream
from hazeline.workspace import materialize
from tests.support import assert_same_rows, read_arrow_table, run_duckdb_query


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def crash_after_second_batch(monkeypatch) -> None:
    """Fail the query once, after its second micro-batch is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise InterruptedError("stopped before the commit")

        return original_foreach_batch(writer, process_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


def shuffle_and_split(table: pa.Table) -> list[pa.Table]:
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(table)), 3
        )
    ]


def stream_batches_with_replay(
    landing: Path,
    batches: Sequence,
    make_writer: Callable[[], DataStreamWriter],
    write_batch=pq.write_table,
) -> None:
    """Write each batch to the landing directory and restart the query for it. The second batch is replayed."""
    checkpoint = str(landing.parent / "checkpoint")
    for batch_index, batch in enumerate(batches):
        write_batch(batch, landing / f"{batch_index}.parquet")
        if batch_index == 1:
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                run_available_now(make_writer(), checkpoint)
        run_available_now(make_writer(), checkpoint)


@pytest.mark.usefixtures("crash_after_second_batch")
@pytest.mark.parametrize(
    ("table", "build", "sql"),
    [
        ("readings", monitors.monthly_null_counts, streams_sql.STREAM_NULL_COUNTS),
        ("readings", monitors.city_status, streams_sql.STREAM_CITY_STATUS),
        (
            "prediction_log",
            monitors.daily_model_errors,
            streams_sql.STREAM_MODEL_ERRORS,
        ),
        ("form_requests", monitors.hourly_band_counts, streams_sql.STREAM_BAND_COUNTS),
    ],
    ids=["null counts", "city status", "model errors", "band counts"],
)
def test_monitors_count_each_row_exactly_once(
    spark, awkward_dir, landing, tmp_path, table, build, sql
):
    predictor_args = (
        [load_deployed_predictor(spark, awkward_dir)]
        if table == "form_requests"
        else []
    )
    monitor = build(stream_folder(spark, str(landing), table), *predictor_args)
    output_dir = str(tmp_path / "summary")
    stream_batches_with_replay(
        landing,
        shuffle_and_split(read_arrow_table(awkward_dir, table)),
        lambda: monitor.publish(output_dir),
    )
    expected = run_duckdb_query(sql, awkward_dir)
    assert_same_rows(
        monitor.table(output_dir).read().select(*expected.column_names), expected
    )


def test_late_data_rewrites_only_new_and_changed_rows(spark, any_limits):
    rng, rows = np.random.default_rng(5), []
    for city in range(60):
        late_start = rng.integers(-2, 12)
        late_span = rng.integers(0, 4)
        for day in rng.integers(0, 12, 20).tolist():
            values = [
                float(rng.integers(100)) if rng.random() < density else None
                for density in (0.05, 0.2, 0.7)
            ]
            is_late = bool(
                late_start <= day <= late_start + late_span and rng.random() < 0.7
            )
            rows.append((len(rows), city, date(2020, 1, day + 1), *values, is_late))
    panel = PanelSpec("city", "day", ("rare", "sparse", "dense"), "id")
    schema = "id int, city int, day date, rare double, sparse double, dense double, late boolean"
    df = create_small_dataframe(spark, rows, schema)
    stored_df = materialize(interpolate_with_flags(df.filter("not late"), panel))
    changes_df = compute_interpolation_changes(
        stored_df, df.filter("late"), panel
    ).select(*df.columns)
    assert_same_rows(
        changes_df, interpolate(df, panel).exceptAll(stored_df.select(*df.columns))
    )


def test_incremental_batch_splits_skewed_city_across_partitions(spark, monkeypatch):
    panel = PanelSpec("city", "time", ("v",), "id")
    partition_sizes = []
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 500) as city",
        "timestamp_seconds(id) as time",
        "if(id < 500, 1d, null) as v",
    )
    stored_df = materialize(
        interpolate_with_flags(df.filter("v is null"), panel).repartition(8)
    )

    def materialize_spy(combined_df):
        materialized_df = materialize(combined_df)
        partition_sizes.extend(
            count
            for _, count in materialized_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return materialized_df

    monkeypatch.setattr(revisions, "materialize", materialize_spy)
    skew_join_conf = {
        settings.BROADCAST_BYTES.key: 1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with temporary_conf(spark, skew_join_conf):
        assert (
            compute_interpolation_changes(stored_df, df.filter("v = 1"), panel)
            .filter("v = 1")
            .count()
            == 60_000
        )
    assert max(partition_sizes) < 60_000 / 4


def test_each_request_is_scored_exactly_once_across_restarts(
    spark, awkward_dir, landing, tmp_path
):
    predictor = load_deployed_predictor(spark, awkward_dir)
    output_dir = str(tmp_path / "results")
    for batch_index, batch in enumerate(
        shuffle_and_split(read_arrow_table(awkward_dir, "form_requests"))
    ):
        column_names = [
            SOURCE_NAMES.get(name, name) if batch_index == 1 else name
            for name in batch.column_names
        ]
        pq.write_table(
            batch.rename_columns(column_names), landing / f"{batch_index}.parquet"
        )
        writer = score_request_stream(
            stream_requests(spark, str(landing)), predictor, output_dir
        )
        query = start_with_interval(
            writer, str(tmp_path / "checkpoint"), every="100 milliseconds"
        )
        query.processAllAvailable()
        query.stop()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_duckdb_query(streams_sql.SCORE_STREAM, awkward_dir),
    )
