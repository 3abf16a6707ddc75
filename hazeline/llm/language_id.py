"""Language identification using hyperdimensional computing, based on Joshi, Halseth and Kanerva (2016).

Each letter is assigned a random bipolar vector. An n-gram is encoded by rotating each letter vector by its position and
multiplying the results, giving a vector nearly orthogonal to that of any other n-gram. A text's profile is the sum of
its n-gram vectors, and a language's prototype is the profile of all its texts. N-grams are weighted by the square root
of their count so that a heavily repeated word cannot dominate the profile.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from hazeline.llm.batches import map_values, split_batches
from hazeline.llm.corpus import ID_ONLY, KeepColumns, valid_utf8_text, row_as_struct
from hazeline.settings import SEED

UNDETERMINED = "und"

# Prototypes are collected and broadcast to every task, so cap the number of languages.
MAX_LANGUAGES = 2_000

_LETTER_BITS = 16
_ALPHABET_SIZE = 1 << _LETTER_BITS
_NGRAMS_PER_STEP = 256


@dataclass(frozen=True)
class HypervectorConfig:
    """Vector dimensionality, n-gram length and random seed for the letter vectors."""

    dimensions: int = 1024
    gram_letters: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.dimensions < 64
            or self.dimensions % 8
            or not 1 <= self.gram_letters <= 64 // _LETTER_BITS
        ):
            raise ValueError(
                "the dimensions must be a multiple of 8 from 64, and an n-gram has 1 to 4 letters"
            )


class ProfileEncoder:
    """Per-task text profile encoder. Bipolar vectors are bit-packed, so multiplication becomes XOR."""

    def __init__(self, config: HypervectorConfig):
        self.space = config
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        self.symbols = (is_letter * (code_points % (_ALPHABET_SIZE - 1) + 1)).astype(
            np.uint16
        )
        letter_vectors = np.random.default_rng(config.seed).integers(
            256, size=(_ALPHABET_SIZE, config.dimensions // 8), dtype="u1"
        )
        self.rotated = [
            np.roll(letter_vectors, offset, axis=1)
            for offset in range(config.gram_letters)
        ]

    def count_grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct n-grams and their counts, ignoring case and collapsing non-letter runs to one separator."""
        symbols = self.symbols.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        )
        is_letter = symbols > 0
        if not is_letter.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols = symbols[1:][is_letter[1:] | is_letter[:-1]].astype(np.int64)
        ngrams = symbols.copy()
        for offset in range(1, self.space.gram_letters):
            ngrams[offset:] |= symbols[:-offset] << (offset * _LETTER_BITS)
        return np.unique(ngrams, return_counts=True)

    def bundle(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the n-gram vectors."""
        negative_weights = np.zeros(self.space.dimensions)
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            chunk = slice(start, start + _NGRAMS_PER_STEP)
            ngram_bits = 0
            for offset, vectors in enumerate(self.rotated):
                ngram_bits ^= vectors.take(
                    (ngrams[chunk] >> (offset * _LETTER_BITS)) & (_ALPHABET_SIZE - 1),
                    axis=0,
                )
            negative_weights += weights[chunk] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(weights.dtype)
        return weights.sum() - 2 * negative_weights


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """Fitted model holding the sorted language labels and their unit-length prototype vectors."""

    space: HypervectorConfig
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, config: HypervectorConfig = HypervectorConfig()
    ) -> Self:
        """Fit on all rows with a ``lang`` label and at least one letter in ``text``, including duplicate rows."""
        ngram_counts = (
            _count_ngrams(docs, config)
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        # Integer weights keep the sums exact, so the prototypes do not depend on partitioning.
        partial_vectors = _bundle_ngram_vectors(
            ngram_counts.select(
                "lang", "gram", F.round(64 * sqrt("count")).alias("weight")
            ),
            config,
        )
        sums = (
            partial_vectors.select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        vectors = sums.groupBy("lang").agg(
            sort_array(collect_list(struct("pos", "sum")))["sum"]
        )
        rows = vectors.orderBy("lang").take(MAX_LANGUAGES + 1)
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language label"
            )
        prototypes = np.array([vector for _, vector in rows]).reshape(
            -1, config.dimensions
        )
        return cls(
            config,
            tuple(lang for lang, _ in rows),
            prototypes / np.linalg.norm(prototypes, axis=1)[:, None],
        )

    def identify(self, docs: DataFrame, keep: KeepColumns = ID_ONLY) -> DataFrame:
        """Predict ``lang_pred`` from each full text, with its cosine similarity, clipped to [0, 1], as ``score``.

        Ties go to the first language. Null texts and texts without letters get ``und`` with score 0, as do all texts
        if the model has no languages. Rows are scored independently, so duplicates get the same prediction. Empty
        input returns an empty result.
        """
        config, languages = self.space, self.languages
        broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(self.prototypes)

        def make_predictor() -> Callable[[str], tuple[str, float]]:
            encoder = ProfileEncoder(config)
            prototypes = broadcast_prototypes.value

            def predict_language(text: str) -> tuple[str, float]:
                ngrams, counts = encoder.count_grams(text)
                if not (languages and len(ngrams)):
                    return UNDETERMINED, 0.0
                profile = encoder.bundle(ngrams, np.sqrt(counts, dtype=np.float32))
                similarities = prototypes @ profile / np.linalg.norm(profile)
                return languages[similarities.argmax()], min(
                    max(float(similarities.max()), 0.0), 1.0
                )

            return predict_language

        return map_values(
            docs,
            valid_utf8_text(),
            keep,
            "lang_pred string, score double",
            make_predictor,
        )

    def accepted(self, docs: DataFrame, noise_margin: float = 3.0) -> DataFrame:
        """Filter to rows whose text is similar to a known language, preserving all columns.

        Unrelated vectors have a cosine similarity of about ``1 / sqrt(dimensions)``, and the score must be at least
        ``noise_margin`` times that. If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(valid_utf8_text().rlike(r"\p{L}"))
        meets_threshold = (col("score") > 0) & (
            col("score") >= noise_margin / self.space.dimensions**0.5
        )
        return (
            self.identify(docs, [row_as_struct()])
            .filter(meets_threshold)
            .select("document.*")
        )


def _count_ngrams(docs: DataFrame, config: HypervectorConfig) -> DataFrame:
    """Return ``lang``, ``gram`` and ``count`` rows, pre-aggregated within each batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ProfileEncoder(config)
        for batch in split_batches(batches):
            for lang, texts in _group_by_language(batch, "text"):
                ngrams, counts = map(
                    np.concatenate, zip(*map(encoder.count_grams, texts.to_pylist()))
                )
                totals = (
                    pa.table({"gram": ngrams, "n": counts})
                    .group_by("gram", False)
                    .aggregate([("n", "sum")])
                )
                columns = {
                    "lang": pa.repeat(lang, len(totals)),
                    "gram": totals["gram"],
                    "count": totals["n_sum"],
                }
                yield from pa.table(columns).to_batches()

    labelled_df = docs.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    return labelled_df.mapInArrow(count_partition, "lang string, gram long, count long")


def _bundle_ngram_vectors(
    weighted_ngrams: DataFrame, config: HypervectorConfig
) -> DataFrame:
    """Return ``lang`` and partial ``vector`` rows that sum to each language's profile."""

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ProfileEncoder(config)
        for batch in batches:
            for lang, ngrams, weights in _group_by_language(batch, "gram", "weight"):
                vector = encoder.bundle(ngrams.to_numpy(), weights.to_numpy())
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    return weighted_ngrams.mapInArrow(
        bundle_partition, "lang string, vector array<double>"
    )


def _group_by_language(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Yield each language in the batch, followed by the requested columns filtered to that language."""
    encoded_langs = batch["lang"].dictionary_encode()
    for index, lang in enumerate(encoded_langs.dictionary.to_pylist()):
        yield lang, *batch.select(columns).filter(
            encoded_langs.indices.to_numpy() == index
        ).columns
