"""Tests for the corpus pipeline stages, from raw documents to tokens."""

import pytest

import corpus_pipeline
from hazeline.llm import queries
from hazeline.llm.corpus import read_documents
from hazeline.workspace import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    sha256,
    with_conflicting_columns,
)

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, texts):
    docs = read_documents(spark, corpus_dir)
    kept_ids = {}
    for name, stage in FILTERS.items():
        docs = stored(stage(spark, docs, corpus_dir))
        kept_ids[name] = set(collect_by_id(docs))

    assert kept_ids["language_id"] >= set(range(200)) - {
        doc_id for doc_id in range(200) if len(texts[doc_id]) < 20
    }
    assert all(
        any(map(str.isalpha, texts[doc_id])) for doc_id in kept_ids["language_id"]
    )
    assert kept_ids["exact_dedup"] == set(
        {texts[doc_id]: doc_id for doc_id in sorted(kept_ids["language_id"])}.values()
    )
    components = collect_by_id(queries.near_duplicates(spark, corpus_dir))
    min_ids = {
        components[doc_id].component_id: doc_id
        for doc_id in sorted(kept_ids["exact_dedup"], reverse=True)
    }
    assert (
        kept_ids["simhash_near_dedup"]
        == set(min_ids.values())
        < kept_ids["exact_dedup"]
    )
    assert set() < kept_ids["source_mixing"] < kept_ids["simhash_near_dedup"]

    tokenized = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert tokenized.keys() == kept_ids["source_mixing"]
    assert all(
        row.decodes_to_text and row.decoded_sha256 == sha256(texts[row.doc_id])
        for row in tokenized.values()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    texts = [*EDGE_CASE_TEXTS, *[make_random_text(1, 40)] * 3, make_random_text(2, 40)]
    docs = with_conflicting_columns(
        make_corpus(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None])
    )
    result_df = stored(stage(spark, docs, corpus_dir))
    if name in FILTERS:
        assert result_df.dtypes == docs.dtypes
        assert set() < set(result_df.collect()) <= set(docs.collect())
    else:
        assert result_df.filter("decodes_to_text").count() == len(texts)
    assert stored(stage(spark, docs.limit(0), corpus_dir)).isEmpty()
