"""Resample a corpus to target weights with iterative proportional fitting (raking), using only DataFrame operations.

Token counts are aggregated into cells, one per combination of source, language and topic, each with a sampling rate.
The rates are scaled to match expected token counts to the targets, one dimension at a time, until they converge.
Each document is then sampled at its cell's rate. Only cell totals are shuffled, so a skewed source adds no cost.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hazeline import settings
from hazeline.llm.corpus import ID_ONLY, WORD_PATTERN, KeepColumns, let, text_or_empty
from hazeline.operators.joins import join_lookup
from hazeline.workspace import materialize

log = logging.getLogger(__name__)

# Keywords for topic classification.
TOPIC_WORDS = {
    "commerce": ("price", "order", "shipping", "customer", "sale", "market"),
    "law": ("copyright", "license", "licensed", "rights", "court", "contract"),
    "science": (
        "experiment",
        "hypothesis",
        "theorem",
        "species",
        "molecule",
        "research",
    ),
    "software": ("password", "token", "server", "function", "compiler", "database"),
}
DEFAULT_TOPIC = "general"

# Each raking step holds a sort buffer until the cells are next materialized, so materialize frequently.
_SWEEPS_PER_CHECK = 2


@dataclass(frozen=True)
class FixedWeights:
    """Explicit weights for a dimension's values, including null. Unlisted values default to ``other``."""

    named: Mapping[str | None, float]
    other: float = 0.0

    def __post_init__(self) -> None:
        if min([self.other, *self.named.values()]) < 0:
            raise ValueError("target weights cannot be negative")

    def of(self, value: Column, available_tokens: Column) -> Column:
        cases = [
            when(value.eqNullSafe(name), float(weight))
            for name, weight in self.named.items()
        ]
        return coalesce(*cases, lit(float(self.other)))


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights proportional to token count raised to ``exponent``: 1 preserves the distribution, 0 makes it uniform."""

    exponent: float

    def of(self, value: Column, available_tokens: Column) -> Column:
        return F.pow(available_tokens, self.exponent)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights per column and the fraction of total tokens to sample. Rates above 1 oversample documents.

    Weights are normalized over the values that have tokens. Rates are capped at ``most_rate``, so a value with too
    few tokens stays below its target. If targets conflict, the first column takes precedence.
    """

    targets: Mapping[str, FixedWeights | TemperatureWeights]
    token_share: float
    most_rate: float = 1.0
    tolerance: float = 1e-4
    most_sweeps: int = 120
    seed: int = settings.SEED

    def __post_init__(self) -> None:
        if not (self.targets and 0 < self.token_share <= self.most_rate):
            raise ValueError(
                "a recipe needs a target, and a token share above 0 and at most its highest rate"
            )


BALANCED_MIXTURE = MixtureConfig(
    {
        "source": TemperatureWeights(0.5),
        "lang": TemperatureWeights(0.7),
        "topic": TemperatureWeights(0.9),
    },
    token_share=0.6,
)


def classify_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, breaking ties by topic name."""

    def select_top_topic(matched_words: Column) -> Column:
        match_counts = {
            topic: size(array_intersect(matched_words, lit(list(words))))
            for topic, words in topic_keywords.items()
        }
        candidates = [
            when(count > 0, struct(-count, lit(topic).alias("topic")))
            for topic, count in match_counts.items()
        ]
        return coalesce(array_min(array(*candidates))["topic"], lit(DEFAULT_TOPIC))

    all_keywords = lit([word for words in topic_keywords.values() for word in words])
    return let(
        array_intersect(split(lower(text), r"\P{L}+"), all_keywords), select_top_topic
    )


def profile_documents(docs: DataFrame, keep: KeepColumns = ID_ONLY) -> DataFrame:
    """Return each document's mixing features: ``source``, ``lang``, ``topic`` and word count as ``n_tokens``."""
    token_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return docs.select(
        *keep,
        "source",
        "lang",
        classify_topic(text_or_empty()).alias("topic"),
        token_count.alias("n_tokens"),
    )


def assign_sampling_rates(
    profiles: DataFrame, config: MixtureConfig = BALANCED_MIXTURE
) -> DataFrame:
    """Add or replace ``rate`` and ``copies``. Requires ``doc_id``, ``n_tokens`` and the configured target columns.

    ``copies`` is the rate stochastically rounded using a seeded hash of the id, so sampling is deterministic across
    runs and duplicate rows. Null is treated as a regular value in each dimension. Null or empty texts have no tokens
    and are sampled at their cell's rate. Empty input returns an empty result.
    """
    with_rates = join_lookup(
        profiles.drop("rate", "copies"),
        rake(profiles, config).drop("tokens"),
        list(config.targets),
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 11) / float(
        1 << 53
    )
    return with_rates.withColumn("copies", ceil(col("rate") - uniform_draw).cast("int"))


def explode_samples(mixture_df: DataFrame) -> DataFrame:
    """Repeat each row returned by ``assign_sampling_rates`` according to its ``copies`` value."""
    return mixture_df.withColumn(
        "copies", explode(array_repeat("copies", col("copies")))
    )


def rake(profiles: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per cell with its dimension values, total ``tokens`` and calibrated sampling ``rate``."""
    token_sum = coalesce(F.sum("n_tokens"), lit(0)).cast("double").alias("tokens")
    cells = materialize(profiles.groupBy(*config.targets).agg(token_sum))
    cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    single_partition = cell_count <= settings.SLICE_ROWS.of(cells.sparkSession)

    target_cols = {
        dimension: f"_goal{index}" for index, dimension in enumerate(config.targets)
    }
    for dimension, weights in config.targets.items():
        cells = _with_token_target(
            cells,
            dimension,
            weights,
            target_cols[dimension],
            config.token_share * (total_tokens or 0.0),
            single_partition,
        )
    cells = materialize(cells.withColumn("rate", lit(float(config.token_share))))

    for sweep in range(1, config.most_sweeps + 1):
        cells = cells.withColumn("_before", col("rate"))
        for dimension in reversed(target_cols):
            cells = _scale_to_target(
                cells,
                dimension,
                target_cols[dimension],
                float(config.most_rate),
                single_partition,
            )
        if sweep % _SWEEPS_PER_CHECK == 0 or sweep == config.most_sweeps:
            cells = materialize(cells)
            if cells.filter(
                F.abs(col("rate") - col("_before"))
                > config.tolerance * config.token_share
            ).isEmpty():
                break
    else:
        log.warning(
            "the sampling rates had not settled after %d sweeps", config.most_sweeps
        )
    return cells.select(*config.targets, "tokens", "rate")


def _with_token_target(
    cells: DataFrame,
    dimension: str,
    weights: FixedWeights | TemperatureWeights,
    target_col: str,
    token_budget: float,
    single_partition: bool,
) -> DataFrame:
    """Add ``target_col``, the portion of the token budget allocated to the cell's value of ``dimension``."""
    available_tokens = col("_total")
    weighted_df = _with_totals(
        cells, [dimension], {"_total": col("tokens")}, single_partition
    ).withColumns(
        {
            target_col: when(
                available_tokens > 0, weights.of(col(dimension), available_tokens)
            ),
            "_part": try_divide("tokens", available_tokens),
        }
    )
    totals_df = _with_totals(
        weighted_df, [], {"_total": col(target_col) * col("_part")}, single_partition
    )
    return totals_df.withColumn(
        target_col, coalesce(try_divide(target_col, "_total") * token_budget, lit(0.0))
    ).drop("_part")


def _scale_to_target(
    cells: DataFrame,
    dimension: str,
    target_col: str,
    max_rate: float,
    single_partition: bool,
) -> DataFrame:
    """Run one raking step. A dimension value's token shortfall is spread over its cells still below ``max_rate``."""
    rate = col("rate")
    expected_tokens = col("tokens") * col("rate")
    totals_df = _with_totals(
        cells,
        [dimension],
        {"_total": expected_tokens, "_open": when(rate < max_rate, expected_tokens)},
        single_partition,
    )
    shortfall = col(target_col) - col("_total")
    adjustment = try_divide(
        shortfall, when(shortfall > 0, col("_open")).otherwise(col("_total"))
    )
    return totals_df.withColumn(
        "rate", least(rate * (1 + zeroifnull(adjustment)), lit(max_rate))
    )


def _with_totals(
    cells: DataFrame,
    keys: Sequence[str],
    exprs: Mapping[str, Column],
    single_partition: bool,
) -> DataFrame:
    """Set each named column to its expression's sum per key. ``single_partition`` avoids a shuffle for small inputs."""
    if single_partition:
        window = Window.partitionBy(*keys)
        return cells.coalesce(1).withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )
    cells = materialize(cells.drop(*exprs))
    return join_lookup(
        cells,
        cells.groupBy(*keys).agg(
            *[F.sum(expr).alias(name) for name, expr in exprs.items()]
        ),
        keys,
    )


def mixture_report(mixture_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Report the available, expected and sampled token counts for each value of each dimension."""
    token_count = col("n_tokens")
    reports = [
        mixture_df.groupBy(
            lit(dimension).alias("dimension"),
            col(dimension).cast("string").alias("value"),
        ).agg(
            F.sum(token_count).alias("tokens"),
            F.sum(token_count * col("rate")).alias("expected_tokens"),
            F.sum(token_count * col("copies")).alias("drawn_tokens"),
        )
        for dimension in dimensions
    ]
    return reduce(DataFrame.unionByName, reports)
