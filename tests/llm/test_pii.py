"""Tests for PII detection. All addresses and card, phone and account numbers are synthetic or published test values."""

import random
import re

from pyspark.sql.functions import col

from hazeline.llm import pii, queries
from tests.llm.support import collect_by_id, make_corpus, sha256


def is_luhn_valid(digits):
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_spans(spark, texts):
    results = collect_by_id(pii.detect_pii(make_corpus(spark, texts)))
    return [results[doc_id].spans for doc_id in range(len(texts))]


def test_query_matches_reference_regexes(spark, corpus_dir, texts):
    results = collect_by_id(queries.pii_summary(spark, corpus_dir))
    assert results.keys() == texts.keys()
    assert sum(row.n_card for row in results.values()) > 0
    for doc_id, row in results.items():
        spans = reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(serialized_spans)
        assert row.spans.startswith(serialized_spans)


def test_base_spans_match_reference_regexes_on_fuzzed_texts(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "+",
        "-",
        " ",
        "(",
        "0001",
        "256",
        "1.2.3",
        "4111111111111111",
        "555123",
        "😀",
        "_",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(2_000)]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in ("email", "ip", "card", "phone")
        ] == reference_spans(text)


def test_extended_pii_types_depend_on_validators_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "ssn 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "ssn 666-45-6789": [],
        "378282246310005": ["issuer_card"],
        "tracking 378282246310005": [],
        "+1 (269) 555-0196 4111111111111111": ["issuer_card", "local_phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, list(expected))
    ] == list(expected.values())


def test_context_adjusts_score_without_dropping_span(spark):
    spans = collect_spans(spark, ["Server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"])
    assert [span.score for (span,) in spans] == [0.9, 0.6, 0.3]


def test_detects_pii_at_end_of_long_character_runs(spark):
    texts = [char * 1_000_000 + " @ + ( a@b.example" for char in "a9."] + [
        "0" * 9_000 + ".1.1.1"
    ]
    assert [[span.kind for span in spans] for spans in collect_spans(spark, texts)] == [
        ["email"]
    ] * 3 + [["ip"]]


def test_redaction_covers_overlapping_spans(spark):
    docs = make_corpus(spark, ["😀 10.0.0.1, me@1.2.3.4.example!", "nothing", None])
    detected_df = pii.detect_pii(docs, keep=["doc_id", "text"]).orderBy("doc_id")
    redacted_df = detected_df.select(pii.redact_spans(col("text"), col("spans")))
    assert [text for (text,) in redacted_df.collect()] == [
        "😀 <IP>, <EMAIL>!",
        "nothing",
        None,
    ]
