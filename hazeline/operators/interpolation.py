"""Linear interpolation and forward/backward fill of missing values within each time series."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hazeline.functions.sql_text import quote_identifier
from hazeline.functions.times import epoch_seconds
from hazeline.operators.columns import nan_to_null, with_expressions
from hazeline.operators.ordered import with_neighbours
from hazeline.operators.panel import PanelSpec


class Anchors(NamedTuple):
    """Names of the columns holding a row's previous observation (t0, v0) and next observation (t1, v1)."""

    t0: str
    v0: str
    t1: str
    v1: str

    def estimate(self) -> str:
        """Return SQL that interpolates linearly between the anchors, or uses the available value if only one exists."""
        t0, v0, t1, v1 = self
        linear_expr = f"{v0} + ({v1} - {v0}) * (_t - {t0}) / ({t1} - {t0})"
        estimate_expr = f"case when _t = {t0} then {v0} when _t = {t1} then {v1} else {linear_expr} end"
        # The lambda makes Spark generate a small method per column instead of one method too large for the JVM's JIT.
        return f"coalesce(transform(array(_seconds), _t -> {estimate_expr})[0], {v0}, {v1})"


def with_anchors(
    df: DataFrame, panel: PanelSpec
) -> tuple[DataFrame, dict[str, Anchors]]:
    """Add each value column's previous and next observations, returning the DataFrame and the anchor column names."""
    df = nan_to_null(df).withColumn(
        "_seconds", epoch_seconds(panel.time, df.schema[panel.time].dataType)
    )
    observation_exprs, anchors_by_col = {}, {}
    for name, value_alias in panel.aliases.items():
        time_alias = f"{value_alias}_time"
        observation_exprs[time_alias] = (
            f"if({quote_identifier(name)} is null, null, _seconds)"
        )
        observation_exprs[value_alias] = (
            f"if(_seconds is null, null, double({quote_identifier(name)}))"
        )
        anchors_by_col[name] = Anchors(
            f"{time_alias}_before",
            f"{value_alias}_before",
            f"{time_alias}_after",
            f"{value_alias}_after",
        )
    return (
        with_neighbours(df, [panel.entity], panel.order, observation_exprs),
        anchors_by_col,
    )


def interpolate(df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Interpolate each value column linearly over time, filling leading and trailing gaps with the nearest observation.

    No rows are added and observed values are unchanged. A series with no observations stays null. Rows with a null
    entity or timestamp are neither filled nor used to fill other rows.
    """
    anchored_df, anchors_by_col = with_anchors(df, panel)
    fill_exprs = {
        name: f"if({quote_identifier(name)} is null and {panel.placed}, {anchors.estimate()}, {quote_identifier(name)})"
        for name, anchors in anchors_by_col.items()
    }
    return with_expressions(anchored_df, fill_exprs).selectExpr(
        *map(quote_identifier, df.columns)
    )


def forward_backward_fill(
    df: DataFrame, panel: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill columns of any type within each series, then backward-fill the remaining nulls.

    ``<column>_from`` records the source of each filled value: ``earlier`` or ``later``.
    """
    source_exprs = {
        f"_v{i}": f"if({panel.placed}, {quote_identifier(name)}, null)"
        for i, name in enumerate(columns)
    }
    fill_exprs = {}
    for alias, name in zip(source_exprs, columns):
        needs_fill = f"{quote_identifier(name)} is null and {panel.placed}"
        fill_exprs[name] = (
            f"if({needs_fill}, coalesce({alias}_before, {alias}_after), {quote_identifier(name)})"
        )
        fill_exprs[f"{name}_from"] = f"""case
            when {needs_fill} and {alias}_before is not null then 'earlier'
            when {needs_fill} and {alias}_after is not null then 'later'
        end"""
    filled_df = with_expressions(
        with_neighbours(df, [panel.entity], panel.order, source_exprs), fill_exprs
    )
    return filled_df.drop(
        *[
            f"{alias}_{suffix}"
            for alias in source_exprs
            for suffix in ("before", "after")
        ]
    )
