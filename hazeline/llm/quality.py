"""Document quality scoring with weak supervision, using only DataFrame operations.

Text metrics are computed map-side. Rules vote on the metrics or abstain, a label model estimates each rule's reliability
from the whole corpus, and its posterior determines the label. A document can therefore fail a rule and still be kept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hazeline.llm.corpus import (
    ID_ONLY,
    WORD_PATTERN,
    KeepColumns,
    let,
    text_or_empty,
    extract_words,
)
from hazeline.llm.label_model import LabelModel
from hazeline.workspace import stored

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """Labeling function using SQL predicates on text metrics. Votes false if ``bad``, else true if ``good``, or abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), False).when(expr(self.good), True)


QUALITY_RULES = (
    QualityRule("long_enough", good="n_words >= 50", bad="n_words < 10"),
    QualityRule(
        "usual_word_length",
        good="n_words > 0 and word_chars between 3.5 * n_words and 7 * n_words",
        bad="word_chars not between 3 * n_words and 10 * n_words",
    ),
    QualityRule(
        "few_symbols",
        good="n_symbols < 0.02 * n_words",
        bad="n_symbols > 0.1 * n_words",
    ),
    QualityRule(
        "mostly_letters",
        good="n_non_letters < 0.1 * word_chars",
        bad="n_non_letters > 0.25 * word_chars",
    ),
    QualityRule(
        "plain_words",
        good="n_odd_words < 0.1 * n_words",
        bad="n_odd_words > 0.2 * n_words + 4",
    ),
    QualityRule(
        "no_shouting",
        good="n_capitals < 0.1 * word_chars",
        bad="n_capitals > 0.4 * word_chars",
    ),
    QualityRule(
        "function_words",
        good="n_short_words > 0.15 * n_words",
        bad="n_words >= 30 and n_short_words < 0.06 * n_words",
    ),
    QualityRule(
        "whole_sentences",
        good="n_closed_lines > 0.9 * n_lines",
        bad="n_closed_lines < 0.3 * n_lines",
    ),
    QualityRule(
        "distinct_lines",
        good="n_lines >= 3 and n_dup_lines = 0",
        bad="n_dup_lines > 0.4 * n_lines",
    ),
    QualityRule(
        "distinct_phrases",
        good="n_repeat_words < 0.05 * n_words",
        bad="n_repeat_words > 0.2 * n_words",
    ),
    QualityRule(
        "no_stutter",
        good="n_stutters < 0.05 * n_words",
        bad="n_stutters > 0.25 * n_words",
    ),
    # Heaps' law: the vocabulary of natural text grows roughly as a power of its length.
    QualityRule(
        "rich_vocabulary",
        good="n_distinct > pow(n_words, 0.85)",
        bad="n_distinct < pow(n_words, 0.7)",
    ),
)


def compute_text_metrics(docs: DataFrame, keep: KeepColumns = ID_ONLY) -> DataFrame:
    """Compute count metrics over each full text. All counts are zero for null or empty text.

    * ``n_words``, ``n_distinct``: total and distinct words.
    * ``word_chars``, ``n_non_letters``: total and non-letter code points within words.
    * ``n_short_words``: words of up to three letters.
    * ``n_stutters``: words identical to the previous word.
    * ``n_odd_words``: words with no letter in their last two characters.
    * ``n_symbols``, ``n_capitals``: characters from ``#*$%&|<>`` and uppercase letters.
    * ``n_lines``: lines containing a word.
    * ``n_dup_lines``: lines that duplicate an earlier line.
    * ``n_closed_lines``: lines that end with terminal punctuation.
    * ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_word_metrics(words: Column) -> Column:
        return _counts_struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_distinct=size(array_distinct(words)),
            n_short_words=size(
                F.filter(
                    words, lambda word: (length(word) <= 3) & word.rlike(r"^\p{L}+$")
                )
            ),
            n_stutters=size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            n_odd_words=size(
                F.filter(
                    words, lambda word: ~right(word, lit(2)).rlike(r"[\p{L}\p{M}]")
                )
            ),
            n_repeat_words=_count_repeated_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        return _counts_struct(
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            n_closed_lines=size(
                F.filter(
                    lines, lambda line: right(rtrim(line), lit(2)).rlike("[.!?。]")
                )
            ),
        )

    char_metrics = _counts_struct(
        n_symbols=count_matches("[#*$%&|<>]"),
        n_capitals=count_matches(r"\p{Lu}"),
        n_non_letters=count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    nested_df = docs.select(
        struct(*keep).alias("kept"),
        let(extract_words(text), compute_word_metrics).alias("words"),
        char_metrics.alias("characters"),
        let(lines, compute_line_metrics).alias("lines"),
    )
    return nested_df.select("kept.*", "words.*", "characters.*", "lines.*")


def _counts_struct(**counts: Column) -> Column:
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting the windows and comparing adjacent entries."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), window_size),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_duplicate_words(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        covered_count = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            covered_count
        )

    window_size = lit(REPEAT_WINDOW)
    starts = sequence(lit(1), size(words) - window_size + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, window_size), " ")
    )
    return when(
        size(words) > window_size, let(windows, count_duplicate_words)
    ).otherwise(0)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Return each row's text metrics, one vote column per rule, the posterior ``quality`` and a ``good`` flag.

    Texts without words have quality 0 and are never flagged as good. Duplicate rows each contribute to the fit and get
    the same label. Empty input returns an empty result. Texts are read once and never shuffled.
    """
    votes_df = stored(compute_text_metrics(docs, keep)).withColumns(
        {rule.name: rule.vote() for rule in rules}
    )
    has_words = col("n_words") > 0
    model = LabelModel.fit(votes_df.filter(has_words), [rule.name for rule in rules])
    scored_df = votes_df.withColumn(
        "quality", when(has_words, model.probability()).otherwise(0.0)
    )
    return scored_df.withColumn("good", has_words & (col("quality") >= min_probability))
