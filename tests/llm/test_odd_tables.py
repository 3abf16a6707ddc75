"""Edge-case tests for every text query: empty tables, duplicate rows, null IDs and conflicting column names."""

from collections import Counter

import pytest

from hazeline.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)

QUERIES = [
    queries.pii_summary,
    queries.exact_duplicates,
    queries.source_mixture,
    queries.token_budget,
    queries.near_duplicates,
    queries.languages,
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.document_quality,
]
IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, None, None]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd")
    text = make_random_text(1, 40)
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, text, text, text, text, None], IDS)
    )
    docs.write.parquet(f"{base_dir}/odd/documents.parquet")
    docs.limit(0).write.parquet(f"{base_dir}/empty/documents.parquet")
    return base_dir


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_result_per_input_row(spark, folders, query):
    rows = query(spark, f"{folders}/odd").collect()
    assert Counter(row.doc_id for row in rows) == Counter(IDS)
    assert not any("extra" in row or None in row[1:] for row in rows)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_table_returns_empty_result(spark, folders, query):
    assert query(spark, f"{folders}/empty").collect() == []
