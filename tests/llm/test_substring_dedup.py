"""Tests for substring deduplication across documents."""

import random

import pytest

from hazeline.llm import queries, queries_sql, substring_dedup
from hazeline.llm.repeated_windows import FAN_OUT
from hazeline.llm.suffix_automaton import SuffixAutomaton
from hazeline.session import temporary_conf
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_random_text,
    run_duckdb_query,
    split_words,
)
from tests.support import LOW_THRESHOLD_CONF, assert_same_rows

LOW_BROADCAST_CONF = {substring_dedup.BROADCAST_REFERENCES.key: 2, FAN_OUT.key: 4}


def reference_deduplicated_texts(rows, window_size):
    def ngrams(words):
        return (
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(ngrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


def test_query_matches_duckdb(spark, corpus_dir, documents):
    actual = queries.repeated_passages(spark, corpus_dir).toArrow()
    assert sum(actual["n_removed"].to_pylist()) > 0
    assert_same_rows(actual, run_duckdb_query(queries_sql.REPEATED_PASSAGES, documents))


@pytest.mark.parametrize(
    "limits",
    [{}, LOW_BROADCAST_CONF, LOW_THRESHOLD_CONF],
    ids=["broadcast", "both", "shuffled"],
)
def test_overlapping_duplicates_match_sliding_window_reference(spark, limits):
    rng = random.Random(2)
    word_pool = make_random_text(0, 4_000).split()
    rows = [
        (doc_id, make_random_text(doc_id, rng.randrange(90), vocabulary=4))
        for doc_id in range(-20, 40)
    ]
    for doc_id in range(40, 90):
        starts = rng.sample(range(len(word_pool)), 3)
        rows.append(
            (
                doc_id,
                "\n".join(
                    " ".join(word_pool[i : i + rng.choice([4, 5, 6, 300])])
                    for i in starts
                ),
            )
        )
    rows += [
        rows[70],
        (None, rows[75][1]),
        (rows[60][0], rows[80][1]),
        (2**62, rows[81][1]),
        (3, None),
    ]
    with temporary_conf(spark, limits):
        deduplicated_df = substring_dedup.remove_duplicate_substrings(
            make_corpus(spark, *list(zip(*rows))[::-1]), window_words=5
        )
        actual = [(row.doc_id, row.kept_text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == sorted(
        reference_deduplicated_texts(rows, 5), key=str
    )


def test_spans_are_maximal_and_intra_document_repeats_are_preserved(spark):
    passage = make_random_text(1, 70_000)
    texts = [f"{passage} {passage}", f"new {passage} end", "la " * 50, "la " * 13]
    results = collect_by_id(
        substring_dedup.remove_duplicate_substrings(make_corpus(spark, texts))
    )
    assert [results[doc_id].spans for doc_id in range(4)] == [
        [],
        [(1, 70_001)],
        [],
        [(0, 13)],
    ]
    assert results[1].kept_text == "new end"


def test_matching_statistics_return_longest_suffix_match_lengths():
    references = [
        make_random_text(seed, 40, vocabulary=3).encode() for seed in range(5)
    ]
    query = make_random_text(9, 300, vocabulary=4).encode().split()

    def has_match(words):
        return any(
            b" %s " % b" ".join(words) in b" %s " % reference
            for reference in references
        )

    expected = [
        sum(has_match(query[start:end]) for start in range(end))
        for end in range(1, len(query) + 1)
    ]
    statistics = SuffixAutomaton.of(enumerate(references)).matching_statistics(
        b" ".join(query)
    )
    assert [match_length for match_length, _ in statistics] == expected
