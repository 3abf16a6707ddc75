"""Skew-resistant joins between a large DataFrame and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct

from hazeline import settings
from hazeline.functions.sql_text import quote_identifier
from hazeline.operators.columns import columns_of_kind
from hazeline.workspace import materialize

_SLOT_BYTES = 8
_MAX_IN_LIST_VALUES = 1_000


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, else sort-merge. Scans ``df``, so it should be cheap to read."""
    row_size_exprs = [str(_SLOT_BYTES * (len(df.columns) + 1))] + [
        f"coalesce(octet_length(cast({quote_identifier(name)} as string)), 0)"
        for name in columns_of_kind(df, "non_numeric")
    ]
    size_bytes = df.selectExpr(
        f"coalesce(sum({' + '.join(row_size_exprs)}), 0)"
    ).first()[0]
    return df.hint(
        "broadcast"
        if size_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession)
        else "merge"
    )


def materialize_with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and apply ``with_join_hint``.

    Materializing forces the join to reshuffle a large lookup table, which adaptive query execution (AQE) needs to
    split skewed partitions on the other side. AQE would not split them if the lookup had just been grouped by the
    join keys.
    """
    return with_join_hint(materialize(lookup_df))


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using null-safe equality. With no keys, ``lookup_df`` must have a single row, which is added to every row."""
    if not keys:
        scalar_subquery = lookup_df.select(struct("*")).scalar()
        return (
            df.withColumn("_only_row", scalar_subquery)
            .select("*", "_only_row.*")
            .drop("_only_row")
        )
    aliases = {key: f"_join_key{i}" for i, key in enumerate(keys)}
    condition = " and ".join(
        f"{quote_identifier(key)} {'<=>' if df.schema[key].nullable else '='} {alias}"
        for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast if it is small and a skew-aware shuffle otherwise."""
    return null_safe_join(df, materialize_with_join_hint(lookup_df), keys, how)


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``other_df``, using null-safe equality.

    A small key set becomes an IN filter that can be pushed down to Parquet scans; a large one uses a join.
    """
    keys_df = other_df.select(key).distinct()
    key_values = [value for (value,) in keys_df.take(_MAX_IN_LIST_VALUES + 1)]
    if len(key_values) > _MAX_IN_LIST_VALUES:
        return join_lookup(df, keys_df, [key], "semi")
    in_filter = col(key).isin([value for value in key_values if value is not None])
    return df.filter(in_filter | isnull(key) if None in key_values else in_filter)
