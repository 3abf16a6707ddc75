"""Small corpora and helpers for the text operator tests. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from hazeline.session import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept document payload score rate copies topic n_tokens n_words text_hash fingerprint spans _source content "
    "range_no token_ids lang_pred place"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "two  words\n\n",
    "no\xa0break em \x1c\x1f \x85 space \x00 nul",
    "Ünïcödé ÀÉ İ ß 漢字かな 😀👩‍👩‍👧 𝒜𝒷 é",
    "it's we'll THEY'RE 'r 'l ''ve !'d   'm",
    "<|endoftext|>a <|endoftext|><|endoftext|> !<|endoftext",
]


def make_corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a single-source English corpus in three partitions, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return create_small_dataframe(spark, rows, SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"'extra' as {name}" for name in CONFLICTING_COLUMNS], "1 as `odd.name`"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(data: str | bytes | None) -> str:
    return hashlib.sha256(
        data if isinstance(data, bytes) else (data or "").encode()
    ).hexdigest()


def make_random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random alphabetic words from a vocabulary of the given size, skewed towards a few short words."""
    rng = random.Random(seed)
    word_ids = (
        rng.randrange(8 if rng.random() < 0.3 else vocabulary) % vocabulary
        for _ in range(num_words)
    )
    syllables = dict(
        zip("0123456789", ("a", "of", "in", "to", "be", "he", "on", "it", "ra", "lu"))
    )
    return " ".join(
        "".join(syllables[digit] for digit in str(word_id)) for word_id in word_ids
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def run_duckdb_query(sql: str, documents: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        return connection.register("documents", documents).sql(sql).to_arrow_table()
