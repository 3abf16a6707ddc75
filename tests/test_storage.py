"""Tests for file and collection round trips and the state left by failed writes."""

import json
import logging
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from hazeline.session import temporary_conf, create_small_dataframe
from hazeline.sources.documents import scan_documents, to_documents, write_documents
from hazeline.sources.sorted_folder import read_with_row_numbers, write_sorted
from hazeline.sources.tables import read_table


def inject_failure(df):
    return df.withColumn("id", expr("if(id = 3, raise_error('stopped midway'), id)"))


def test_scan_warns_when_export_has_no_complete_documents(spark, caplog):
    with caplog.at_level(logging.WARNING, "hazeline"):
        scan_result = scan_documents(
            create_small_dataframe(spark, [("{",)], "json_text string")
        )
    assert (scan_result.documents.count(), scan_result.broken.count()) == (0, 1)
    assert "no complete document" in caplog.text


def test_file_name_order_matches_sort_order(spark, any_limits, tmp_path):
    df = spark.range(2_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', nullif(string(id % 11), '5')) as city"
    )
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_sorted(df, ["city", "id"], str(tmp_path / "sorted"))
    files = sorted(Path(tmp_path, "sorted").glob("*.parquet"))
    written_ids = pa.concat_tables(map(pq.read_table, files))["id"].to_pylist()
    assert len(files) == 8
    assert (
        written_ids
        == df.toArrow()
        .sort_by([("city", "ascending"), ("id", "ascending")])["id"]
        .to_pylist()
    )
    numbered_df = read_with_row_numbers(spark, str(tmp_path / "sorted")).select(
        "row_no", "id"
    )
    assert sorted(numbered_df.collect()) == list(enumerate(written_ids, 1))
