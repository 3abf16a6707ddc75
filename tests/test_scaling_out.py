"""Tests that hot keys are split across tasks, broadcasts respect size limits, and plans run in the JVM."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from hazeline import settings, workspace
from hazeline.operators.joins import join_lookup, semi_join
from hazeline.operators.ordered import (
    with_preceding_sums,
    with_neighbours,
    with_row_numbers,
)
from hazeline.queries import cleaning, evaluation, profiling, scoring
from hazeline.session import temporary_conf

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_series_with_single_timestamp_is_split_across_tasks(spark):
    df = spark.range(60_000).selectExpr("'hot' as city", "0 as time", "id")
    with temporary_conf(spark, NO_COALESCE_CONF | {settings.SLICE_ROWS.key: 1_000}):
        neighbours_df = with_neighbours(
            df, ["city"], ["time", "id"], {"near": "if(id % 9000 = 0, id, null)"}
        )
        result = (
            neighbours_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    assert result["task"].value_counts(normalize=True).max() < 0.3
    interior_rows = result.query("0 < id < 54000")
    assert (
        interior_rows["near_before"] == (interior_rows["id"] - 1) // 9000 * 9000
    ).all()
    assert (
        interior_rows["near_after"] == (interior_rows["id"] // 9000 + 1) * 9000
    ).all()


def test_preceding_sums_and_row_numbers_are_independent_of_slice_boundaries(
    spark, any_limits
):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, null, string(id % 3)) as key", "-id as reversed"
    )
    totals = with_preceding_sums(df, ["key"], ["id"], {"earlier": "id"}).collect()
    assert all(row.earlier == sum(range(row.id % 3, row.id, 3)) for row in totals)
    assert all(
        row.place == 300 - row.id
        for row in with_row_numbers(df, ["reversed"], "place", 1).collect()
    )


def test_lost_shuffle_output_is_recomputed_deterministically(spark):
    with temporary_conf(spark, {settings.SLICE_ROWS.key: 100}):
        numbered_df = with_row_numbers(
            spark.range(5_000).repartition(7), ["id"], "place"
        )
        before = sorted(numbered_df.collect())
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(numbered_df.collect()) == before == [(i, i) for i in range(5_000)]


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 1000))
    assert "BroadcastHashJoin" in get_executed_plan(join_lookup(df, lookup_df, ["id"]))
    with temporary_conf(spark, {settings.BROADCAST_BYTES.key: 5_000}):
        assert "Broadcast" not in get_executed_plan(join_lookup(df, lookup_df, ["id"]))


def test_shuffled_lookup_join_splits_skewed_partition(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha1(string(id)) as payload"
    )
    skew_join_conf = {
        settings.BROADCAST_BYTES.key: 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with temporary_conf(spark, skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("wanted", [0, 3, 2_000])
def test_semi_join_filters_by_small_and_large_key_sets(spark, wanted):
    df, keys_df = (
        spark.range(size).selectExpr("nullif(id, 1) as id") for size in (3_000, wanted)
    )
    assert semi_join(df, keys_df, "id").count() == wanted


def test_slice_summaries_push_down_hot_key_filter(spark, awkward_dir):
    with temporary_conf(
        spark,
        {settings.SLICE_ROWS.key: 100, "spark.sql.maxMetadataStringLength": 1_000},
    ):
        assert "EqualTo(city,Hot)" in get_executed_plan(
            cleaning.interpolate_time(spark, awkward_dir)
        )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.interpolate_time,
        cleaning.fill_forward_backward,
        cleaning.median_fill_month,
    ],
)
def test_imputation_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_scoring_uses_one_udf_call_and_no_shuffle(spark, small_dir):
    plan = get_executed_plan(scoring.backfill_missing_aqi(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("predict(") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "struct<aqi:double,aqi_bucket:string>" in get_executed_plan(
        profiling.published_band_audit(spark, small_dir)
    )
    assert "EqualTo(split_name,test)" in get_executed_plan(
        evaluation.band_confusion(spark, small_dir)
    )


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first_path, second_path = (
        workspace.new_scratch_path(spark, "test") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(workspace.get_shared_folder(spark))
    assert (
        "ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_session_never_falls_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert workspace.new_scratch_path(cluster_session, "test").startswith(
        "hdfs:///scratch/hazeline/test-"
    )
