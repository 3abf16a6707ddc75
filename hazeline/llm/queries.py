"""Predefined queries that run the text operators on all of ``<data_dir>/documents.parquet``, one row per document.

Large outputs are returned as SHA-256 digests so that runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from hazeline.llm import mixing, pii, token_counts
from hazeline.llm.bpe import ByteBpe
from hazeline.llm.corpus import in_fold, read_documents, text_bytes
from hazeline.llm.exact_dedup import find_exact_duplicates
from hazeline.llm.language_id import LanguageProfiles
from hazeline.llm.quality import score_quality
from hazeline.llm.simhash import find_near_duplicates
from hazeline.llm.substring_dedup import remove_duplicate_substrings
from hazeline.llm.vocabulary import resolve_tokenizer_path
from hazeline.workspace import stored

RANK_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses, IP addresses, cards and phone numbers in each document, and list all its PII spans."""

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]
    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        zeroifnull(array_max("spans.score")).alias("top_score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), survivor="largest")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate under ``BALANCED_MIXTURE`` and whether it is sampled."""
    mixture_df = mixing.assign_sampling_rates(
        stored(mixing.profile_documents(read_documents(spark, data_dir)))
    )
    return mixture_df.withColumn("kept", col("copies") > 0)


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte and token counts, whether it exceeds the context window, and how many code points fit."""
    docs = read_documents(spark, data_dir)
    prefix_tokens = col("prefix_tokens")
    keep = ["doc_id", length(text_bytes()).cast("long").alias("n_bytes")]
    n_tokens = token_counts.total_tokens(prefix_tokens).cast("long")
    return token_counts.count_prefix_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), keep
    ).select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within_budget(prefix_tokens, CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return LanguageProfiles.fit(docs.filter(~held_out)).identify(
        docs, ["doc_id", held_out.alias("held_out")]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate a passage from an earlier document, and hash the remaining text."""
    deduplicated_df = remove_duplicate_substrings(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def round_trip_digests() -> list[Column]:
    """Return the summary columns for a BPE round trip: token count, token id digest and decoded output digest."""
    return [
        expr("length(token_ids) div 4 as n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE and return its ``round_trip_digests``."""
    round_trip_df = ByteBpe(spark, resolve_tokenizer_path(RANK_FILE)).round_trip(
        read_documents(spark, data_dir)
    )
    return round_trip_df.select("doc_id", *round_trip_digests())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they have at least 10 words, at most 20% repetition and a ``good`` quality label."""
    base_failed = expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("good")).alias("kept"),
        "quality",
    )
