"""Cross-document substring deduplication using suffix automata over sharded reference passages.

Matching the whole corpus against automata of the whole corpus would be quadratic, so window hashes first identify
candidate duplicates and their sources (``repeated_windows``). The source passages, called references, are partitioned
into shards. Each candidate passage is streamed through the automaton of the shard that holds its source. Its matching
statistics give the spans to remove, so removal requires an exact word match and never results from a hash collision.

A size-bounded set of automata for the hottest references is broadcast, so boilerplate and large groups of duplicates
are matched without a shuffle. Every other shard is shuffled to the one task that needs it.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    inline_outer,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from hazeline import settings
from hazeline.llm.batches import split_batches, limit_arrow_batch_size
from hazeline.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    let,
    text_hash,
    text_or_empty,
    extract_words,
)
from hazeline.llm.repeated_windows import find_candidate_sources
from hazeline.llm.suffix_automaton import SuffixAutomaton
from hazeline.operators.joins import (
    null_safe_join,
    join_lookup,
    materialize_with_join_hint,
)
from hazeline.workspace import materialize, stored

WINDOW_WORDS = 13

# Number of references to broadcast, if they fit the byte limit. Each is at most one tile plus one window long.
BROADCAST_REFERENCES = settings.PositiveIntSetting(
    "spark.hazeline.broadcastReferences", 512
)

_AUTOMATON_BYTES_PER_BYTE = 8
_REFERENCES_PER_SHARD = 128
_SHARDS_PER_PARTITION = 16
_SPANS_PER_BATCH = 10_000
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, keep: KeepColumns = ID_ONLY
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Each row gets ``n_words``, the maximal ``spans`` of removed words (zero-based, end exclusive), ``n_removed``, and
    the remaining words joined by spaces as ``kept_text``. Windows are matched against the original input, not the
    cleaned text, and repeats within a document are kept. A null text has no words. Rows with the same id do not affect
    each other, and rows with a null id are excluded from matching. Empty input returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    with limit_arrow_batch_size(docs.sparkSession):
        spans = materialize_with_join_hint(
            _merge_spans(_find_matching_spans(docs, window_words))
        )
    joined = null_safe_join(
        _select_keyed_text(docs, struct(*keep).alias("kept")),
        spans,
        ["doc_id", "text_hash"],
    )
    joined = joined.withColumn("spans", coalesce("spans", array()))
    cleaned = joined.select(
        "kept", "spans", let(extract_words(col("text")), _remove_spans).alias("cleaned")
    )
    return cleaned.select(
        "kept.*", "cleaned.n_words", "spans", "cleaned.n_removed", "cleaned.kept_text"
    )


def _find_matching_spans(docs: DataFrame, window_words: int) -> DataFrame:
    """Return the spans that also occur in an earlier document. Spans may overlap."""
    passages = stored(
        _extract_passages(
            docs, materialize(find_candidate_sources(docs, window_words)), window_words
        )
    )
    hot_reference_bytes = (
        passages.filter("is_reference and shard < 0")
        .agg(F.sum(length("passage")))
        .first()[0]
    )
    can_broadcast = _AUTOMATON_BYTES_PER_BYTE * (
        hot_reference_bytes or 0
    ) <= settings.BROADCAST_BYTES.of(docs.sparkSession)
    is_broadcast = (col("shard") < 0) & can_broadcast
    broadcast_matches = _match_by_broadcast(passages.filter(is_broadcast), window_words)
    return broadcast_matches.unionByName(
        _match_by_shuffle(passages.filter(~is_broadcast), window_words)
    )


def _select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        text_hash(),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def _extract_passages(
    docs: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Extract the reference and candidate passages from their texts, each with its ``shard`` id."""
    references = materialize(_assign_shards(candidates))
    sharded = join_lookup(
        candidates,
        references.select("source_id", "source_tile", "shard"),
        ["source_id", "source_tile"],
    )
    ranges = references.selectExpr(
        "source_id as doc_id", "shard", "true as is_reference", "first", "last"
    ).unionByName(
        sharded.groupBy("doc_id", "tile", "shard")
        .agg(
            lit(False).alias("is_reference"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("tile")
    )
    ranges_agg = collect_list(struct("shard", "is_reference", "first", "last")).alias(
        "cuts"
    )

    def slice_passages(words: Column) -> Column:
        def build_passage(bounds: Column) -> Column:
            text = array_join(
                F.slice(
                    words,
                    bounds["first"] + 1,
                    bounds["last"] - bounds["first"] + window_words,
                ),
                " ",
            )
            return bounds.dropFields("last").withField("passage", text.cast("binary"))

        return transform("cuts", build_passage)

    joined = join_lookup(
        _select_keyed_text(docs),
        ranges.groupBy("doc_id").agg(ranges_agg),
        ["doc_id"],
        "inner",
    )
    return joined.select(
        "doc_id",
        "text_hash",
        inline_outer(let(extract_words(col("text")), slice_passages)),
    )


def _assign_shards(candidates: DataFrame) -> DataFrame:
    """Return one row per reference, with its window range and shard id. Broadcast shards have negative ids."""
    spark = candidates.sparkSession
    key_cols = ["source_id", "source_tile"]
    references = materialize(
        candidates.groupBy(*key_cols).agg(
            F.min("source_first").alias("first"),
            F.max("source_last").alias("last"),
            count("*").alias("wanted"),
        )
    )
    broadcast_limit = BROADCAST_REFERENCES.of(spark)
    num_broadcast_shards = math.ceil(broadcast_limit / _REFERENCES_PER_SHARD)
    num_shuffle_shards = max(
        math.ceil(references.count() / _REFERENCES_PER_SHARD),
        _SHARDS_PER_PARTITION * settings.shuffle_partitions(spark),
    )
    hot_refs = references.orderBy(desc("wanted"), *key_cols).limit(broadcast_limit)
    hot_shards = hot_refs.select(
        *key_cols,
        (-1 - pmod(xxhash64(*key_cols), lit(num_broadcast_shards))).alias("shard"),
    )
    shuffle_shard = pmod(xxhash64(*key_cols), lit(num_shuffle_shards))
    return references.join(broadcast(hot_shards), key_cols, "left").withColumn(
        "shard", coalesce("shard", shuffle_shard)
    )


def _match_by_broadcast(passages: DataFrame, window_words: int) -> DataFrame:
    references = (
        passages.filter("is_reference").select("shard", "doc_id", "passage").distinct()
    )
    automata = {
        shard: tuple(
            SuffixAutomaton.of((row.doc_id, bytes(row.passage)) for row in rows)
        )
        for shard, rows in groupby(sorted(references.collect()), lambda row: row.shard)
    }
    automata_bc = passages.sparkSession.sparkContext.broadcast(automata)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            candidates = (
                (SuffixAutomaton(*automata_bc.value[row["shard"]]), row)
                for row in batch.to_pylist()
            )
            yield from _iter_span_batches(candidates, window_words)

    return passages.filter("not is_reference").mapInArrow(
        match_partition, _SPANS_SCHEMA
    )


def _match_by_shuffle(passages: DataFrame, window_words: int) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for (_, is_reference), group in groupby(
            rows, lambda row: (row["shard"], row["is_reference"])
        ):
            if is_reference:
                automaton = SuffixAutomaton.of(
                    {(row["doc_id"], row["passage"]) for row in group}
                )
            else:
                yield from _iter_span_batches(
                    ((automaton, row) for row in group), window_words
                )

    partitioned = passages.repartition(
        settings.shuffle_partitions(passages.sparkSession), "shard"
    )
    return partitioned.sortWithinPartitions("shard", desc("is_reference")).mapInArrow(
        match_partition, _SPANS_SCHEMA
    )


def _iter_span_batches(
    candidates: Iterable[tuple[SuffixAutomaton, dict]], window_words: int
) -> Iterator[pa.RecordBatch]:
    spans = (
        {
            "doc_id": row["doc_id"],
            "text_hash": row["text_hash"],
            "start": row["first"] + start,
            "end": row["first"] + end,
        }
        for automaton, row in candidates
        for start, end in automaton.earlier_spans(
            row["doc_id"], row["passage"], window_words
        )
    )
    while batch := list(islice(spans, _SPANS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one sorted array per text."""
    window = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    islands = flagged.withColumn("island", count_if("opens").over(window)).groupBy(
        "doc_id", "text_hash", "island"
    )
    merged = islands.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _remove_spans(words: Column) -> Column:
    gap_starts = array_prepend(col("spans.end"), 0)
    gap_ends = array_append(col("spans.start"), size(words))
    kept_words = flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(words, start + 1, end - start),
        )
    )
    num_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        num_removed.alias("n_removed"),
        array_join(kept_words, " ").alias("kept_text"),
    )
