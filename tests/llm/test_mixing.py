"""Tests for sampling a corpus to match target mixture weights."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from hazeline import settings
from hazeline.llm import mixing, queries
from hazeline.llm.mixing import MixtureConfig, TemperatureWeights, FixedWeights
from hazeline.session import temporary_conf
from tests.llm.support import collect_by_id, make_corpus, split_words
from tests.support import assert_same_rows

TARGETS = {
    "source": FixedWeights({"hot": 2, "cold": 2, None: 1}),
    "lang": FixedWeights({"en": 0.6}, other=0.2),
    "topic": TemperatureWeights(0),
}


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.range(30_000).selectExpr(
        "id as doc_id",
        "case when id % 10 < 6 then 'hot' when id % 10 < 9 then 'cold' end as source",
        "if(id % 10 < 3, 'en', array('en', 'de', 'fr')[int(id % 3)]) as lang",
        "if(id % 7 < 2, 'law', 'general') as topic",
        "id % 101 + id % 10 * 20 as n_tokens",
    )


def compute_shares(mixture_df, column):
    report = mixing.mixture_report(mixture_df, list(TARGETS)).collect()
    total_tokens = sum(row.tokens for row in report) / len(TARGETS)
    return {row.value: row[column] / total_tokens for row in report}


def test_expected_and_sampled_tokens_match_target_marginals(profiles):
    mixture_df = mixing.assign_sampling_rates(
        profiles, MixtureConfig(TARGETS, token_share=0.3)
    )
    expected = {
        "hot": 0.4,
        "cold": 0.4,
        None: 0.2,
        "en": 0.6,
        "de": 0.2,
        "fr": 0.2,
        "law": 0.5,
        "general": 0.5,
    }
    expected = {value: 0.3 * share for value, share in expected.items()}
    assert compute_shares(mixture_df, "expected_tokens") == pytest.approx(
        expected, rel=1e-3
    )
    assert compute_shares(mixture_df, "drawn_tokens") == pytest.approx(
        expected, rel=0.06
    )
    assert mixture_df.agg(F.max("copies")).first()[0] == 1


def test_underrepresented_source_is_fully_sampled_or_upsampled(profiles):
    targets = {"source": FixedWeights({None: 1, "hot": 1})}
    capped_df = (
        mixing.assign_sampling_rates(profiles, MixtureConfig(targets, token_share=0.8))
        .groupBy("source")
        .agg(avg("copies"))
    )
    assert {None: 1.0, "cold": 0.0}.items() <= dict(capped_df.collect()).items()
    upsampled_df = mixing.explode_samples(
        mixing.assign_sampling_rates(
            profiles, MixtureConfig(targets, token_share=0.8, most_rate=5)
        )
    )
    tokens_by_source = dict(upsampled_df.groupBy("source").sum("n_tokens").collect())
    assert tokens_by_source[None] == pytest.approx(tokens_by_source["hot"], rel=0.03)


def test_raking_gives_same_rates_when_cell_count_exceeds_threshold(spark, profiles):
    config = MixtureConfig(
        {"source": TemperatureWeights(0.5), "lang": TemperatureWeights(0.5)},
        token_share=0.5,
        most_sweeps=2,
    )
    expected_df = mixing.rake(profiles, config)
    with temporary_conf(spark, {settings.SLICE_ROWS.key: 1}):
        assert_same_rows(mixing.rake(profiles.repartition(5), config), expected_df)


def test_assigns_topic_with_most_distinct_keywords(spark):
    docs = make_corpus(
        spark,
        [
            "All Rights reserved.",
            "price price server, DATABASE",
            "server price",
            "plain",
            None,
        ],
    )
    topics = [
        row.topic for row in mixing.profile_documents(docs).orderBy("doc_id").collect()
    ]
    assert topics == ["law", "software", "commerce", "general", "general"]


def test_query_assigns_sampling_rate_to_every_document(spark, corpus_dir, texts):
    results = collect_by_id(queries.source_mixture(spark, corpus_dir))
    assert {doc_id: row.n_tokens for doc_id, row in results.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(
        0 <= row.rate <= 1 and row.kept == row.copies for row in results.values()
    )


def test_rejects_invalid_mixture_config():
    with pytest.raises(ValueError, match="token share"):
        MixtureConfig(TARGETS, token_share=1.5)
    with pytest.raises(ValueError, match="negative"):
        FixedWeights({"en": -1})
