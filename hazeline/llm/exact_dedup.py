"""Sort-based exact deduplication using only DataFrame operations.

The normalised bytes are range-partitioned using sampled splitters. Each range is sorted, spilling to disk if needed, so
that equal texts are adjacent, and each text is compared in full with the previous one.

A splitter consists of a text's prefix, hash and id. This keeps splitters small, distributes texts with a common prefix,
and spreads large duplicate groups across several ranges. Each range emits one text for every group that may cross a
range boundary, and these are compared in full in a second pass. Equality is never determined by a hash.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    get,
    inline,
    lag,
    lit,
    lower,
    ntile,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hazeline import settings
from hazeline.llm.corpus import row_as_struct, text_or_empty, extract_words
from hazeline.operators.joins import join_lookup
from hazeline.workspace import materialize, stored

Normaliser = Callable[[Column], Column]
Survivor = Literal["smallest", "largest"]

_SPLITTER_BYTES = 24
_SAMPLED_PER_RANGE = 40


def identity(text: Column) -> Column:
    return text


def normalise_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, and trim and collapse its whitespace."""
    return array_join(extract_words(lower(text)), " ")


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = identity, survivor: Survivor = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Exactly one row per duplicate group is kept: the one with the smallest or largest id, as set by ``survivor``. Null
    text is treated as empty. Repeated rows all count towards ``group_size``, and at most one of them is kept. Null ids
    sort last, so ``keep_id`` is null only if every id in the group is null. Empty input produces empty output.
    """
    groups = _group_duplicates(docs, normalise, survivor, lit(False))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = identity, survivor: Survivor = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps. All columns pass through the sort to avoid a join back."""
    # Without normalisation, the text is already the sort key, so omit it from the payload to avoid shuffling it twice.
    text_is_key = normalise is identity
    document = (
        row_as_struct().withField("text", substring("text", 1, 0))
        if text_is_key
        else row_as_struct()
    )
    groups = _group_duplicates(
        docs, normalise, survivor, document, restore_text=text_is_key
    )
    return groups.filter("kept").select("payload.*")


def _group_duplicates(
    docs: DataFrame,
    normalise: Normaliser,
    survivor: Survivor,
    payload: Column,
    restore_text: bool = False,
) -> DataFrame:
    if survivor not in ("smallest", "largest"):
        raise ValueError(
            f"the survivor is the 'smallest' or the 'largest' id, not {survivor!r}"
        )
    normalised = docs.select(
        "doc_id",
        normalise(text_or_empty()).cast("binary").alias("content"),
        payload.alias("payload"),
    )
    runs = stored(_number_runs(_partition_by_range(normalised), survivor, restore_text))
    survivor_agg = F.min if survivor == "smallest" else F.max
    boundary_runs = (
        runs.filter(col("cut_content").isNotNull())
        .groupBy("cut_content")
        .agg(
            survivor_agg("keep_id").alias("joint_id"),
            F.sum("group_size").alias("joint_size"),
            collect_list(struct("range_no", "run_no")).alias("parts"),
        )
        .select(inline("parts"), "joint_id", "joint_size")
    )
    merged_cols = {
        "keep_id": coalesce("joint_id", "keep_id"),
        "group_size": coalesce("joint_size", "group_size"),
    }
    merged = join_lookup(runs, boundary_runs, ["range_no", "run_no"]).withColumns(
        merged_cols
    )
    return merged.withColumn(
        "kept", col("opens_run") & col("doc_id").eqNullSafe(col("keep_id"))
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Range-partition the rows and flag those whose duplicate group may extend into an adjacent range."""
    num_ranges = settings.shuffle_partitions(df.sparkSession)
    key = struct(
        substring("content", 1, _SPLITTER_BYTES).alias("opening"),
        xxhash64("content").alias("hash"),
        "doc_id",
    )
    keyed = df.withColumn("key", key)
    splitters = _sample_splitters(keyed, num_ranges)
    range_no = col("range_no")

    # Binary search for the number of splitters at or below the key.
    assigned = keyed.withColumn("range_no", lit(0))
    for step in (1 << bit for bit in reversed(range(num_ranges.bit_length()))):
        should_advance = get(splitters, range_no + step - 1) <= col("key")
        assigned = assigned.withColumn(
            "range_no", when(should_advance, range_no + step).otherwise(range_no)
        )
    lower_hash, upper_hash = (
        get(splitters, range_no + offset)["hash"] for offset in (-1, 0)
    )
    may_span_ranges = lower_hash.eqNullSafe(col("key.hash")) | upper_hash.eqNullSafe(
        col("key.hash")
    )
    return (
        assigned.withColumn("may_be_cut", may_span_ranges)
        .drop("key")
        .repartitionById(num_ranges, "range_no")
    )


def _sample_splitters(keyed: DataFrame, num_ranges: int) -> Column:
    """Return up to ``num_ranges - 1`` sorted keys, evenly spaced in a sample sized only by ``num_ranges``."""
    sample_hash = xxhash64("key").alias("draw")
    fraction = min(1.0, _SAMPLED_PER_RANGE * num_ranges / max(keyed.count(), 1))
    sample = (
        keyed.select("key", sample_hash)
        .filter(pmod("draw", lit(1 << 52)) < fraction * (1 << 52))
        .distinct()
    )
    bucketed = sample.withColumn(
        "range_no", ntile(num_ranges).over(Window.orderBy("key"))
    )
    lower_bounds = (
        bucketed.filter("range_no > 1")
        .groupBy("range_no")
        .agg(F.min("key").alias("key"))
    )
    return materialize(lower_bounds.agg(sort_array(collect_list("key")))).scalar()


def _number_runs(
    partitioned: DataFrame, survivor: Survivor, restore_text: bool
) -> DataFrame:
    """Sort each range and number its runs of consecutive equal texts. Only the first row of a run keeps its payload."""
    id_order = (
        asc_nulls_last("doc_id")
        if survivor == "smallest"
        else desc_nulls_last("doc_id")
    )
    range_window = Window.partitionBy("range_no").orderBy("content", id_order)
    content = col("content")
    is_run_start = col("opens_run")
    payload = col("payload")
    if restore_text:
        payload = payload.withField(
            "text", concat(payload["text"], content.cast("string"))
        )
    flagged = partitioned.withColumn(
        "opens_run", ~content.eqNullSafe(lag(content).over(range_window))
    )
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = flagged.withColumn(
        "run_no", count_if(is_run_start).over(cumulative_window)
    )
    pruned = numbered.withColumns(
        {
            "text_sha256": sha2(content, 256),
            "cut_content": when(is_run_start & col("may_be_cut"), content),
            "payload": when(is_run_start, payload),
        }
    ).drop("content", "may_be_cut")
    run_window = Window.partitionBy("range_no", "run_no")
    keep_id = F.max(when(is_run_start, col("doc_id"))).over(run_window)
    return pruned.withColumns(
        {"keep_id": keep_id, "group_size": count("*").over(run_window)}
    )
