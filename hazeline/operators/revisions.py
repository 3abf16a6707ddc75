"""Deduplication, upsert detection and incremental interpolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, max_by, struct, xxhash64

from hazeline.functions.sql_text import quote_identifier
from hazeline.operators.columns import aggregate, nan_to_null, with_expressions
from hazeline.operators.interpolation import interpolate
from hazeline.operators.joins import (
    null_safe_join,
    join_lookup,
    semi_join,
    with_join_hint,
)
from hazeline.operators.panel import PanelSpec
from hazeline.workspace import materialize

_FLAG_BITS = 63

# Number of 64-bit words in the duplicate-key bitmap. A table of this size is small enough to broadcast.
_BITMAP_WORDS = 1 << 20


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` per key (nulls rank lowest). Each task emits one row per key."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*non_key_cols), struct(*precedence)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def drop_superseded_rows(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, optimized for wide rows with few duplicates. ``df`` is read three times.

    Only hashes are shuffled to find duplicate keys, which are recorded in a bitmap of bounded size. A row whose bit is
    unset is unique and skips the shuffle. The rest are deduplicated by full key, so collisions never affect the result.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    bitmap_position = {
        "_word": expr(f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})"),
        "_bit": expr("int(_hash & 63)"),
    }
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").withColumns(bitmap_position)
    )
    bitmap = aggregate(
        duplicate_hashes, ["_word"], {"_bits": "bit_or(shiftleft(1L, _bit))"}
    )
    joined = join_lookup(hashed.withColumns(bitmap_position), bitmap, ["_word"])
    unique_rows, possible_duplicates = (
        joined.filter(f"getbit(coalesce(_bits, 0L), _bit) = {bit}").select(*df.columns)
        for bit in (0, 1)
    )
    return unique_rows.unionByName(
        latest_per_key(possible_duplicates, keys, precedence)
    )


def find_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or supersede an existing row; ``is_update`` flags the latter.

    Both inputs must have one row per key. The existing table is first filtered to the incoming keys, so it is not
    shuffled for a small batch. ``incoming_df`` is read several times.
    """
    rank = struct(*precedence)
    candidates = semi_join(existing_df, incoming_df, keys[0]).select(
        *keys, rank.alias("_stored_rank")
    )
    matched = null_safe_join(
        candidates, with_join_hint(incoming_df.select(*keys)), keys, "semi"
    )
    joined = null_safe_join(incoming_df, matched, keys).withColumn(
        "is_update", col("_stored_rank").isNotNull()
    )
    return joined.filter(~col("is_update") | (rank > col("_stored_rank"))).drop(
        "_stored_rank"
    )


def interpolate_with_flags(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Interpolate, flagging observed values in the ``observed_flags`` bitmask so the interpolation can be undone."""
    if len(panel.values) > _FLAG_BITS:
        raise ValueError(f"at most {_FLAG_BITS} value columns can be flagged")
    flags = " + ".join(
        f"if({quote_identifier(name)} is null, 0L, {1 << bit}L)"
        for bit, name in enumerate(panel.values)
    )
    return interpolate(
        with_expressions(nan_to_null(df), {"observed_flags": flags}), panel
    )


def undo_interpolation(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Reset values filled by ``interpolate_with_flags`` to null, so they are never mistaken for observations."""
    observed_exprs = {
        name: f"if(getbit(observed_flags, {bit}) = 1, {quote_identifier(name)}, null)"
        for bit, name in enumerate(panel.values)
    }
    return with_expressions(df, observed_exprs).drop("observed_flags")


def compute_interpolation_changes(
    existing_df: DataFrame, incoming_df: DataFrame, panel: PanelSpec
) -> DataFrame:
    """Return the interpolated new rows and the rows they change in a table built by ``interpolate_with_flags``.

    A new observation affects its column only up to the nearest existing observations before and after the incoming
    rows, so only that range is shuffled and recomputed, not the full history of the series.
    """
    incoming_df = nan_to_null(incoming_df)
    affected_df = _find_affected_rows(
        existing_df, incoming_df.filter(panel.placed), panel
    ).withColumn("_stored", array(*panel.values))
    combined = materialize(
        undo_interpolation(affected_df, panel).unionByName(
            incoming_df, allowMissingColumns=True
        )
    )
    # Outside a column's affected range its anchor points may not be loaded, but the existing value is still valid.
    merge_exprs = {
        name: f"if(not _reached[{position}], _stored[{position}], {quote_identifier(name)})"
        for position, name in enumerate(panel.values)
    }
    recomputed = with_expressions(interpolate_with_flags(combined, panel), merge_exprs)
    return recomputed.filter(~col("_stored").eqNullSafe(array(*panel.values))).drop(
        "_reached", "_stored"
    )


def _find_affected_rows(
    existing_df: DataFrame, incoming_df: DataFrame, panel: PanelSpec
) -> DataFrame:
    """Return existing rows that may change or are needed as anchor points. ``_reached`` flags the affected columns.

    In each series the incoming rows span ``_start`` to ``_end``. A column's affected range runs from its last existing
    observation before that span to its first one after it, and is unbounded on a side with no such observation.
    """
    time_col = quote_identifier(panel.time)
    entity_keys = [panel.entity]
    span_aggs = {"_start": f"min({time_col})", "_end": f"max({time_col})"}
    bound_aggs = {}
    range_conditions = []
    anchor_conditions = []
    for name, alias in panel.aliases.items():
        is_observed = f"{quote_identifier(name)} is not null"
        lower_col = f"{alias}_from"
        upper_col = f"{alias}_until"
        span_aggs[f"{alias}_arrived"] = f"bool_or({is_observed})"
        bound_aggs[lower_col] = (
            f"max(if({is_observed} and {time_col} < _start, {time_col}, null))"
        )
        bound_aggs[upper_col] = (
            f"min(if({is_observed} and {time_col} > _end, {time_col}, null))"
        )
        range_conditions.append(
            f"({alias}_arrived and {time_col} between coalesce({lower_col}, {time_col}) and coalesce({upper_col}, {time_col}))"
        )
        anchor_conditions.append(f"{time_col} in ({lower_col}, {upper_col})")

    history = semi_join(existing_df, incoming_df, panel.entity).filter(panel.placed)
    with_spans = join_lookup(
        undo_interpolation(history, panel),
        aggregate(incoming_df, entity_keys, span_aggs),
        entity_keys,
    )
    # Join spans and bounds as one lookup table: Spark would not split a skewed key across two consecutive joins.
    with_bounds = join_lookup(
        history,
        aggregate(with_spans, [*entity_keys, *span_aggs], bound_aggs),
        entity_keys,
    )
    affected_df = with_bounds.filter(
        " or ".join(
            [
                f"{time_col} between _start and _end",
                *range_conditions,
                *anchor_conditions,
            ]
        )
    )
    return affected_df.selectExpr(
        *map(quote_identifier, existing_df.columns),
        f"array({', '.join(range_conditions)}) as _reached",
    )
