"""Tests for exact deduplication."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazeline.llm import exact_dedup, queries, queries_sql
from hazeline.session import temporary_conf
from tests.llm.support import make_corpus, run_duckdb_query
from tests.support import assert_same_rows


def test_query_matches_reference_sql(spark, corpus_dir, documents):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus_dir),
        run_duckdb_query(queries_sql.EXACT_DUPLICATES, documents),
    )


@pytest.mark.parametrize("ranges", [1, 23])
def test_merges_groups_split_across_range_partitions(spark, ranges):
    texts = ["the same" if i % 3 == 0 else "x" * 40 + str(i % 150) for i in range(900)]
    texts += ["the same", "the same", "alone", "alone", None]
    docs = make_corpus(spark, texts, [*range(900), 897, None, None, None, 5])
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": ranges}):
        result_df = exact_dedup.find_exact_duplicates(docs, survivor="largest")
        assert_same_rows(
            result_df, run_duckdb_query(queries_sql.EXACT_DUPLICATES, docs.toArrow())
        )


def test_spreads_hot_key_across_range_partitions(spark):
    df = spark.range(6_000).selectExpr(
        "id as doc_id", "binary(if(id % 2 = 0, 'hot', string(id))) as content"
    )
    partition_sizes_df = (
        exact_dedup._partition_by_range(df).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6_000 / 5


def test_normalised_dedup_keeps_smallest_id_and_original_text(spark):
    docs = make_corpus(spark, ["b", "Hello  World", "hello world\n", None, " "])
    assert sorted(
        row[:2]
        for row in exact_dedup.drop_exact_duplicates(
            docs, exact_dedup.normalise_case_and_whitespace
        ).collect()
    ) == [
        (0, "b"),
        (1, "Hello  World"),
        (3, None),
    ]


def test_deduplicates_identical_rows_and_preserves_null_text(spark):
    docs = make_corpus(spark, ["a", "a", "A", "", None], [1, 1, 1, 2, 3])
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, survivor="largest")
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "A"),
        (1, "a"),
        (3, None),
    ]
