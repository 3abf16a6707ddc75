"""Tests for ingesting an upload directory into a collection and splitting it. Malformed files are synthetic."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline import settings
from hazeline.session import temporary_conf
from hazeline.sources import upload_files
from hazeline.sources.upload_files import parse_scan, scan_uploads
from hazeline.workspace import materialize

SPLIT_READ_CONF = {
    settings.WHOLE_FILE_BYTES.key: 1,
    settings.BROADCAST_BYTES.key: 1,
    "spark.sql.files.maxPartitionBytes": 2_000,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LARGE_CSV_CONTENT = (
    "\n" * 3_000 + "AQI,City\n" + "".join(f"{i},Big\n" for i in range(5_000))
)


@pytest.fixture
def upload(tmp_path):
    def write_files(files):
        for name, text in files.items():
            (path := tmp_path / "up {loads}" / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_text(text, "latin-1")
        return str(tmp_path / "up {loads}")

    return write_files


def test_large_file_is_split_across_tasks_without_broadcast(spark, upload):
    with temporary_conf(spark, SPLIT_READ_CONF):
        parsed_df = parse_scan(
            scan_uploads(
                spark, upload({"hot.csv": LARGE_CSV_CONTENT, "cold.csv": "AQI\n1\n"})
            )
        )
    assert (
        parsed_df.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
        < 5_000 / 3
    )


def test_small_files_are_packed_into_few_partitions(spark, upload, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(upload_files, "materialize", materialize_spy)
    upload_dir = upload({f"{i}.csv": "AQI\n1\n" for i in range(100 * parallelism)})
    assert parse_scan(scan_uploads(spark, upload_dir)).count() == 100 * parallelism
    assert max(partition_counts) <= 2 * parallelism
