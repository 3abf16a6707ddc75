"""Word unigram model with add-one smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so only a bounded number of the most frequent words is broadcast. This resolves
most tokens map-side and removes the hot keys from the join that handles the remaining words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    size,
    zeroifnull,
)

from hazeline import settings
from hazeline.llm.batches import split_batches
from hazeline.llm.corpus import valid_utf8_text
from hazeline.llm.word_numbers import (
    SLICE_MEGABYTES,
    NumberedWords,
    WordColumns,
    lowered_words,
    sums_between,
)
from hazeline.workspace import stored

# Maximum number of frequent words to broadcast. Words over the length limit are excluded to bound the size in bytes.
BROADCAST_WORDS = settings.PositiveIntSetting("spark.hazeline.broadcastWords", 500_000)
_MAX_BROADCAST_WORD_BYTES = 48


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """Unigram model storing ``log10(count + 1)`` for common words and the ``count`` of every other ``word``.

    Each training row also contributes one end token.
    """

    common_words: pa.Array
    common_logs: np.ndarray
    rare_counts: DataFrame
    end_count: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Count words after ASCII lowercasing. Duplicate rows are each counted, and null text is treated as empty."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SLICE_MEGABYTES):
                yield pa.record_batch(
                    lowered_words(batch[0])[0].value_counts().flatten(),
                    ["word", "count"],
                )

        partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
            count_words, "word string, count long"
        )
        counts = stored(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )

        # Use a log-scale histogram of counts (a few hundred buckets) to find how many words fit in the broadcast.
        by_bucket = counts.groupBy(floor(8 * log2("count")))
        buckets = by_bucket.agg(
            F.min("count").alias("least"),
            count("*").alias("words"),
            F.sum("count").alias("tokens"),
        )
        buckets = sorted(buckets.collect(), reverse=True)
        max_words = BROADCAST_WORDS.of(docs.sparkSession)
        cumulative_words = accumulate(b.words for b in buckets)
        min_count = min(
            (
                b.least
                for b, total in zip(buckets, cumulative_words)
                if total <= max_words
            ),
            default=math.inf,
        )
        is_common = (col("count") >= min_count) & (
            octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        )
        words, log_counts = (
            counts.filter(is_common)
            .select("word", log10(col("count") + 1))
            .toArrow()
            .columns
        )

        num_rows = docs.count()
        frequency_order = np.argsort(-log_counts.to_numpy())
        num_tokens = num_rows + sum(b.tokens for b in buckets)
        vocab_size = (num_rows > 0) + sum(b.words for b in buckets)
        words = words.combine_chunks().take(frequency_order)
        log_counts = log_counts.to_numpy()[frequency_order]
        return cls(
            words,
            log_counts,
            counts.filter(~is_common),
            num_rows,
            num_tokens,
            vocab_size,
        )

    def columns(self) -> WordColumns:
        """Return the per-text columns that ``score`` requires, computed from word indices into ``common_words``."""
        log_counts_bc = self.rare_counts.sparkSession.sparkContext.broadcast(
            np.append(self.common_logs, 0.0)
        )

        def compute_columns(words: NumberedWords) -> list[pa.Array]:
            log_sums = sums_between(
                log_counts_bc.value.take(words.numbers, mode="clip"), words.offsets
            )
            return [
                pa.array(np.diff(words.offsets), pa.int64()),
                pa.array(log_sums),
                words.rare,
            ]

        return WordColumns(
            "n_words long, common_logs double, rare_words array<string>",
            compute_columns,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add token counts and ``base_score`` to a stored DataFrame that has ``columns`` and a unique ``row_no``."""
        rare_words = df.select("row_no", explode("rare_words").alias("word")).join(
            self.rare_counts, "word"
        )
        rare_sums = rare_words.groupBy("row_no").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        joined = (
            df.withColumn("n_rare", size("rare_words"))
            .drop("rare_words")
            .join(rare_sums, "row_no", "left")
        )
        num_tokens = col("n_words") + 1
        num_known = (
            col("n_words")
            - col("n_rare")
            + zeroifnull("rare_known")
            + int(self.end_count > 0)
        )
        log_sum = (
            col("common_logs")
            + zeroifnull("rare_logs")
            + math.log10(self.end_count + 1)
        )
        score = log_sum - num_tokens * math.log10(
            self.tokens + self.distinct_tokens + 1
        )
        train_tokens = lit(self.tokens).cast("long")
        return joined.withColumns(
            {
                "n_tokens": num_tokens,
                "n_known": num_known,
                "train_tokens": train_tokens,
                "base_score": score,
            }
        )
