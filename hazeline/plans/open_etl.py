"""Ingest, clean and split uploads with arbitrary columns, inferring the schema from the data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_filter,
    map_keys,
    struct,
)

from hazeline.functions.csv_fields import is_decimal
from hazeline.operators.cleaning import clean_readings
from hazeline.plans.etl import split_and_save
from hazeline.plans.ingest import run_ingest
from hazeline.plans.stages import stage
from hazeline.schema import RECORD_NAMES, RECORD_SCHEMA
from hazeline.sources.collection import RECORD_ID, Collection
from hazeline.sources.csv_tables import SplitFolders

# Columns that are keys, are derived from the date, or would leak the label.
EXCLUDED_COLUMNS = ("City", "Date", "AQI_Bucket", "_id", "Year", "Month", "YearMonth")

# Each distinct name adds a column to the query plan and the saved splits, so the count is limited.
MAX_COLUMNS = 1_000


class DynamicSchemaSplits(NamedTuple):
    """The saved splits and their long-format ``cells``: one row per record and column, with a numeric or text value."""

    cells: DataFrame
    folders: SplitFolders


def run_dynamic_schema_etl(
    source_dir: str,
    collection: Collection,
    date_formats: Sequence[str],
    artifact_dir: str,
) -> DynamicSchemaSplits:
    """Append the uploads with all their columns, then clean the whole collection and save it as 80/20 splits.

    Columns containing only decimal numbers are interpolated. All others are treated as strings and filled from
    neighbouring rows of the same city. Column names are matched exactly and preserved in the saved splits.
    """
    run_ingest(source_dir, collection, keep_extras=True)
    with stage("clean"):
        lineage_schema = f"{RECORD_ID} string, file string, line_no bigint"
        records = collection.read(
            f"{lineage_schema}, {RECORD_SCHEMA}, names array<string>, extras map<string, string>"
        )
        column_types = _infer_column_types(records)
        # Use generated aliases because Spark treats column names that differ only by case as ambiguous.
        names_by_alias = {
            f"column{position}": name for position, name in enumerate(column_types)
        }
        value_cols = [
            _stored_value(name).cast(column_types[name]).alias(alias)
            for alias, name in names_by_alias.items()
        ]
        key_cols = [
            col(RECORD_ID).alias("reading_id"),
            struct("file", "line_no").alias("line"),
            "city",
            "date_text",
        ]
        cleaned = clean_readings(
            records.select(*key_cols, *value_cols), date_layouts=date_formats
        )
    split_df, folders = split_and_save(
        cleaned.rows, artifact_dir, saved_as=names_by_alias
    )

    cell_structs = [
        struct(
            lit(name).alias("column_name"),
            expr(alias if column_types[name] == "double" else "double(null)").alias(
                "number_value"
            ),
            expr(alias if column_types[name] == "string" else "string(null)").alias(
                "text_value"
            ),
        )
        for alias, name in names_by_alias.items()
    ]
    return DynamicSchemaSplits(
        split_df.select(
            "line.*", "city", "observed_at", "split_name", inline(array(*cell_structs))
        ),
        folders,
    )


def _stored_value(name: str) -> Column:
    return col(RECORD_NAMES[name]) if name in RECORD_NAMES else col("extras")[name]


def _infer_column_types(records: DataFrame) -> dict[str, str]:
    """Infer the type of each column to clean. Standard columns come first in schema order, then extras by name."""
    column_names = coalesce("names", lit(list(RECORD_NAMES)))
    text_column_names = map_keys(
        map_filter("extras", lambda name, value: ~is_decimal(value))
    )
    distinct_schemas = records.select(
        column_names.alias("names"), text_column_names.alias("texts")
    ).distinct()
    columns_df = distinct_schemas.select(
        explode("names").alias("name"), "texts"
    ).filter(~col("name").isin(*EXCLUDED_COLUMNS))
    is_text = dict(
        columns_df.groupBy("name")
        .agg(expr("any(array_contains(texts, name))"))
        .take(MAX_COLUMNS + 1)
    )
    if not 0 < len(is_text) <= MAX_COLUMNS:
        raise ValueError(
            f"the collection must have records with from 1 to {MAX_COLUMNS} columns to clean"
        )
    ordered_names = [name for name in RECORD_NAMES if name in is_text] + sorted(
        is_text.keys() - RECORD_NAMES.keys()
    )
    return {name: "string" if is_text[name] else "double" for name in ordered_names}
