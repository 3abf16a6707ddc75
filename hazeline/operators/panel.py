"""Column roles and preprocessing for panel data (multiple time series in one table)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hazeline.functions.sql_text import quote_identifier
from hazeline.functions.times import ISO_FORMATS, parse_time
from hazeline.operators.columns import nan_to_null
from hazeline.schema import NUMERIC_COLUMNS


@dataclass(frozen=True)
class PanelSpec:
    """The entity, timestamp and value columns of a panel.

    ``row_id`` breaks ties between equal timestamps; it may be None if timestamps are unique per entity.
    """

    entity: str
    time: str
    values: tuple[str, ...]
    row_id: str | None = None

    @property
    def order(self) -> list[str]:
        """The sort columns within a series."""
        return [self.time] if self.row_id is None else [self.time, self.row_id]

    @property
    def placed(self) -> str:
        """A SQL predicate that is true when both the entity and the timestamp are non-null."""
        return f"({quote_identifier(self.entity)} is not null and {quote_identifier(self.time)} is not null)"

    @property
    def aliases(self) -> dict[str, str]:
        """A SQL-safe alias for each value column, which operators use to name temporary columns."""
        return {name: f"_v{position}" for position, name in enumerate(self.values)}

    def select(self, df: DataFrame) -> DataFrame:
        """Select the panel's columns and replace NaN with null."""
        return nan_to_null(df.select(self.entity, *self.order, *self.values))


READINGS_PANEL = PanelSpec(
    entity="city", time="observed_at", values=NUMERIC_COLUMNS, row_id="reading_id"
)


def parse_readings(
    records: DataFrame, date_formats: Sequence[str] = ISO_FORMATS
) -> DataFrame:
    """Parse ``observed_at`` from each air-quality record's ``date_text`` and replace NaN with null."""
    return nan_to_null(records).withColumn(
        "observed_at", parse_time("date_text", *date_formats)
    )


def resolve_null_entities(
    df: DataFrame, entity_col: str, policy: str = "greatest"
) -> DataFrame:
    """Handle null entities by ``policy``: fill with the ``greatest`` entity, ``drop`` the rows, or ``keep`` them.

    Filling with the greatest entity is equivalent to a forward fill over a table sorted by entity with nulls last.
    """
    if policy == "keep":
        return df
    if policy == "drop":
        return df.filter(col(entity_col).isNotNull())
    if policy != "greatest":
        raise ValueError(f"policy must be 'greatest', 'drop' or 'keep', not {policy!r}")
    max_entity = df.agg(F.max(entity_col)).first()[0]
    return df.withColumn(entity_col, coalesce(entity_col, lit(max_entity)))
