"""Tests for the document quality rules and their label model."""

import random
from collections import Counter

import pytest

from hazeline.llm import quality, queries
from hazeline.llm.label_model import LabelModel
from tests.llm.support import collect_by_id, make_corpus, make_random_text, split_words
from tests.support import get_data_dir, read_arrow_table


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_query_matches_reference_metrics(spark, corpus_dir, texts):
    results = collect_by_id(queries.document_quality(spark, corpus_dir))
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert reference_metrics(texts[doc_id]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


def test_overlapping_ngrams_and_duplicate_lines_match_reference_metrics(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#\r\n", "\n"], k=size % 60))
        for size in range(300)
    ]
    for doc_id, row in collect_by_id(
        quality.compute_text_metrics(make_corpus(spark, texts))
    ).items():
        assert reference_metrics(texts[doc_id]).items() <= row.asDict().items()


def test_predictions_agree_with_unseen_ground_truth_labels(spark):
    results = collect_by_id(queries.document_quality(spark, get_data_dir("sf0.01")))
    labels = read_arrow_table(get_data_dir("sf0.01"), "labels").to_pylist()
    labeled_rows = [(results[label["doc_id"]], label["quality"]) for label in labels]
    confusion_matrix = Counter(
        (is_good, row.kept) for row, is_good in labeled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_clean_documents_pass_despite_one_failing_rule(spark):
    texts = [
        make_random_text(seed, 15 + 7 * seed) + ("." if seed % 10 else "")
        for seed in range(60)
    ]
    scored_rows = quality.score_quality(make_corpus(spark, texts)).collect()
    assert sum(row.whole_sentences is False for row in scored_rows) == 6
    assert all(row.good for row in scored_rows)


def test_label_model_recovers_true_accuracies(spark):
    true_accuracies = {
        "a": (0.95, 0.9),
        "b": (0.8, 0.7),
        "c": (0.99, 0.4),
        "d": (0.7, 0.85),
    }
    vote_exprs = [
        f"if(rand({seed}) < 0.2, null, if(good, rand({seed + 100}) < {tpr}, rand({seed + 200}) > {tnr})) {name}"
        for seed, (name, (tpr, tnr)) in zip(
            range(1_000, 9_000, 1_000), true_accuracies.items()
        )
    ]
    votes_df = (
        spark.range(200_000).selectExpr("id % 10 < 7 as good").selectExpr(*vote_exprs)
    )
    model = LabelModel.fit(votes_df, list(true_accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for name, accuracy in true_accuracies.items():
        assert model.accuracies[name] == pytest.approx(accuracy, abs=0.03)
