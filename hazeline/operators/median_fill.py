"""Median imputation by group, by a hierarchy of groups, or over the whole DataFrame."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from hazeline.functions.sql_text import (
    double_literal,
    quote_identifier,
    quote_identifiers,
)
from hazeline.functions.times import calendar_parts
from hazeline.operators.columns import nan_to_null, with_expressions
from hazeline.operators.joins import join_lookup
from hazeline.operators.medians import (
    column_medians,
    middle_values_by_histogram,
    split_by_group_size,
    estimate_medians,
)
from hazeline.operators.panel import PanelSpec
from hazeline.session import run_concurrently
from hazeline.workspace import stored


def fill_with_values(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null and NaN in each given column with a constant. Stateless, so it also supports streaming."""
    fill_exprs = {
        name: f"coalesce(nanvl({quote_identifier(name)}, null), {double_literal(value)})"
        for name, value in fill_values.items()
    }
    return with_expressions(df, fill_exprs)


def fill_with_table_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's exact global median. Scans ``df`` more than once."""
    return fill_with_values(nan_to_null(df), column_medians(df, columns))


def fill_with_group_medians(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Impute missing values with exact group medians, level by level. Each median includes earlier levels' imputations.

    ``levels`` lists the grouping keys from finest to coarsest, each a subset of the previous level. Rows with a null
    key are skipped at that level. Where the coarsest group is small, all levels share one shuffle.
    """
    if (
        not levels
        or not all(levels)
        or any(not set(coarse) <= set(fine) for fine, coarse in pairwise(levels))
    ):
        raise ValueError(
            "levels must be non-empty lists of keys, each a subset of the one before"
        )
    *finer_levels, coarsest_keys = levels
    small_groups_df, large_groups_df = split_by_group_size(
        nan_to_null(df), coarsest_keys
    )
    filled_dfs = []
    if small_groups_df is not None:
        filled_dfs.append(_fill_small_groups(small_groups_df, columns, levels))
    if large_groups_df is not None:
        if finer_levels:
            large_groups_df = stored(
                fill_with_group_medians(large_groups_df, columns, finer_levels)
            )
        median_stats_df = middle_values_by_histogram(
            large_groups_df.filter(_keys_not_null_sql(coarsest_keys)),
            coarsest_keys,
            columns,
        )
        filled_dfs.append(
            _fill_from_middle_values(
                median_stats_df, large_groups_df, columns, coarsest_keys
            )
        )
    return reduce(DataFrame.unionByName, filled_dfs)


def fill_with_median_cascade(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Impute missing values with the entity's monthly, yearly and all-time medians in turn, then the global median."""
    calendar_cols = {
        f"_{name}": part for name, part in calendar_parts(panel.time).items()
    }
    month_keys = [panel.entity, *calendar_cols]
    filled_df = fill_with_group_medians(
        df.withColumns(calendar_cols),
        panel.values,
        [month_keys, month_keys[:2], month_keys[:1]],
    )
    return fill_with_table_medians(stored(filled_df.drop(*calendar_cols)), panel.values)


def fill_with_estimated_medians(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Impute with the approximate group median, falling back to the global one. Both use observed values only."""
    group_medians_df = estimate_medians(
        df.filter(_keys_not_null_sql(keys)), keys, columns
    )
    filled_df, global_medians = run_concurrently(
        df.sparkSession,
        lambda: _fill_from_middle_values(
            group_medians_df, nan_to_null(df), columns, keys
        ),
        estimate_medians(df, [], columns).first,
    )
    return fill_with_values(
        filled_df, {name: global_medians[name]["median"] for name in columns}
    )


def _keys_not_null_sql(keys: Sequence[str]) -> str:
    return (
        "(" + " and ".join(f"{quote_identifier(key)} is not null" for key in keys) + ")"
    )


def _fill_small_groups(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    df = df.repartition(*levels[-1])
    for keys in levels:
        median_exprs = {
            name: f"median({quote_identifier(name)}) over (partition by {quote_identifiers(keys)})"
            for name in columns
        }
        df = with_expressions(
            df,
            {
                name: f"coalesce({quote_identifier(name)}, if({_keys_not_null_sql(keys)}, {median_exprs[name]}, null))"
                for name in columns
            },
        )
    return df


def _fill_from_middle_values(
    median_stats_df: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    aliases = {name: f"_median{i}" for i, name in enumerate(columns)}
    medians_df = median_stats_df.selectExpr(
        *map(quote_identifier, keys),
        *[
            f"{quote_identifier(name)}.median as {alias}"
            for name, alias in aliases.items()
        ],
    )
    fill_exprs = {
        name: f"coalesce({quote_identifier(name)}, {alias})"
        for name, alias in aliases.items()
    }
    return with_expressions(join_lookup(df, medians_df, keys), fill_exprs).drop(
        *aliases.values()
    )
