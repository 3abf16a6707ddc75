"""Tests for KeyedTable upserts, partition pruning, compaction and cleanup."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import expr

from hazeline import settings
from hazeline.session import temporary_conf, create_small_dataframe
from hazeline.sources.keyed_table import KeyedTable

SCHEMA = "city string, day date, version int"


def test_latest_row_per_key_survives_failed_writes_and_compaction(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path / "st[1]"), ["id"], most_pieces=2)

    expected = {}
    for version, keys in enumerate([[], [1, 2, None], [2, 3], [None, 2], [], [4, 1]]):
        with temporary_conf(spark, {settings.TABLE_BUCKETS.key: 1 + version}):
            open_table().put(
                create_small_dataframe(
                    spark, [(key, version) for key in keys], "id bigint, version int"
                )
            )
        expected |= dict.fromkeys(keys, version)
        rows = open_table().read().collect()
        assert (len(rows), dict(rows)) == (len(expected), expected)
    with pytest.raises(Exception, match="stopped midway"):
        open_table().put(
            spark.range(5).withColumn(
                "version", expr("if(id = 3, raise_error('stopped midway'), 9)")
            )
        )
    assert dict(open_table().read().collect()) == expected
    assert len(open_table().superseded_folders()) == 3


def test_small_batches_do_not_read_or_rewrite_other_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["city", "day"], "day", most_pieces=8)
    initial_rows = [
        (f"city {city}", date(year, 1, 1), 0)
        for city in range(40)
        for year in (2019, 2020)
    ]
    table.put(create_small_dataframe(spark, initial_rows, SCHEMA))
    batches = [
        create_small_dataframe(spark, [("city 0", date(2020, 1, 1 + n % 3), n)], SCHEMA)
        for n in range(1, 41)
    ]

    def get_input_files(df):
        return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}

    untouched_files = get_input_files(table.read()) - get_input_files(
        table.read(near=batches[0])
    )
    assert len(untouched_files) == 2 * settings.TABLE_BUCKETS.default - 1
    for batch_id, batch_df in enumerate(batches):
        assert get_input_files(table.read(near=batch_df)).isdisjoint(untouched_files)
        table.put(batch_df, str(batch_id))
        assert table.has_batch(str(batch_id))

    table.retire()
    assert get_input_files(table.read()) == untouched_files | get_input_files(
        table.read(near=batches[0])
    )
    assert table.superseded_folders() == []
    assert len(list(tmp_path.iterdir())) <= table.most_pieces + 4
    latest_df = (
        table.read(near=batches[0].select("city"))
        .filter("city = 'city 0'")
        .orderBy("day")
    )
    assert [row.version for row in latest_df.collect()] == [0, 39, 40, 38]
    assert table.read().count() == len(initial_rows) + 2


def test_compaction_merges_small_files_without_rewriting_large_ones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], most_pieces=2)
    table.put(spark.range(40_000).selectExpr("id", "md5(string(id)) as value"))
    large_files = set(table.read().inputFiles())
    for value in "abc":
        table.put(
            create_small_dataframe(spark, [(7, value)], "id bigint, value string")
        )
    assert large_files < set(table.read().inputFiles())
    assert table.read().selectExpr(
        "count(*)", "max(if(id = 7, value, null))"
    ).first() == (40_000, "c")
