"""Read and write flat JSON documents with no fixed schema, as used in document store exports and imports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count,
    count_if,
    is_variant_null,
    lit,
    map_keys,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from hazeline.functions.sql_text import quote_identifier
from hazeline.operators.columns import nan_to_null
from hazeline.schema import NUMERIC_COLUMNS, SOURCE_NAMES
from hazeline.workspace import materialize

log = logging.getLogger(__name__)

DOCUMENT_ID = "_id"

# Matches from the end of the previous match through the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def parse_document(json_column: str) -> Column:
    """Parse JSON into a map of variants, or null unless it is exactly one valid object. Unquoted NaN becomes null."""
    line = col(json_column)
    strict_json = when(
        line.contains("NaN"), regexp_replace(line, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(line)
    # The parser ignores anything after the first value. Wrap it in an array and require one element to reject trailing content.
    elements = try_parse_json(concat(lit("["), strict_json, lit("]"))).try_cast(
        "array<map<string, variant>>"
    )
    document = transform(
        array(elements), lambda values: when(size(values) == 1, values[0])
    )[0]
    return when(rtrim(line, lit(" \t\r\n")).endswith("}"), document)


def _is_number(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, len("DECIMAL")).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _extract_typed_values(
    keys: Sequence[str], has_type: Callable[[Column], Column], data_type: str
) -> Column:
    """Return an array of the document's values for ``keys``, with null for missing keys and type mismatches."""
    values = transform(lit(list(keys)), lambda key: col("document")[key])
    return transform(
        values, lambda value: when(has_type(value), value.try_cast(data_type))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into ``file`` and ``json_text`` columns, one row per line."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path as file", "value as json_text"
    )


class ScannedDocuments(NamedTuple):
    """Scan result: ``documents`` holds typed records, and ``broken`` holds lines that are not valid JSON objects."""

    documents: DataFrame
    broken: DataFrame


def scan_documents(
    lines_df: DataFrame, json_column: str = "json_text"
) -> ScannedDocuments:
    """Parse each document into ``doc_id``, the record columns and ``other_keys``, preserving other input columns.

    Values of the wrong JSON type become null: for example, the string ``"12.5"`` is not coerced to a number.
    """
    passthrough_columns = [
        quote_identifier(name) for name in lines_df.columns if name != json_column
    ]
    json_keys = {"doc_id": DOCUMENT_ID} | SOURCE_NAMES
    string_columns = [name for name in json_keys if name not in NUMERIC_COLUMNS]
    parsed_df = lines_df.withColumn(
        "document", parse_document(json_column)
    ).withColumns(
        {
            "_numbers": _extract_typed_values(
                [json_keys[name] for name in NUMERIC_COLUMNS], _is_number, "double"
            ),
            "_texts": _extract_typed_values(
                [json_keys[name] for name in string_columns], _is_string, "string"
            ),
            "_others": array_except(
                map_keys("document"), lit(list(json_keys.values()))
            ),
        }
    )
    field_exprs = {
        name: (
            f"_texts[{string_columns.index(name)}]"
            if name in string_columns
            else f"_numbers[{NUMERIC_COLUMNS.index(name)}]"
        )
        for name in json_keys
    }
    scanned_df = materialize(
        parsed_df.selectExpr(
            *passthrough_columns,
            *[f"{expr} as {name}" for name, expr in field_exprs.items()],
            "array_join(sort_array(_others), ',') as other_keys",
            "document is not null as _complete",
            f"if(document is null, {quote_identifier(json_column)}, null) as {quote_identifier(json_column)}",
        )
    )
    documents_df = scanned_df.filter("_complete").drop("_complete", json_column)
    document_count = documents_df.count()
    log.info("%d documents loaded", document_count)
    if not document_count:
        log.warning("the export holds no complete document")
    return ScannedDocuments(
        documents_df,
        scanned_df.filter("not _complete").select(*passthrough_columns, json_column),
    )


def profile_keys(lines_df: DataFrame, json_column: str = "json_text") -> DataFrame:
    """Count missing, null, numeric and other values per key across valid documents, and infer each key's ``kind``."""
    # Count each document at its first exploded entry (or its single null row if empty) to avoid parsing twice.
    documents_df = lines_df.select(parse_document(json_column).alias("document"))
    entries_df = documents_df.selectExpr(
        "document is not null as complete", "document"
    ).selectExpr(
        "complete", "posexplode_outer(document) as (position, key_name, value)"
    )
    key_counts_df = materialize(
        entries_df.groupBy("key_name").agg(
            F.expr("count_if(complete and coalesce(position, 0) = 0) as documents"),
            count("*").alias("present"),
            count_if(is_variant_null("value")).alias("null_count"),
            count_if(_is_number(col("value"))).alias("number_count"),
        )
    )
    profile_df = key_counts_df.withColumn(
        "document_count", key_counts_df.agg(F.sum("documents")).scalar()
    )
    return profile_df.dropna(subset=["key_name"]).selectExpr(
        "key_name",
        "document_count",
        "document_count - present as absent_count",
        "null_count",
        "number_count",
        "present - null_count - number_count as other_count",
        "case when other_count > 0 then 'other' when number_count > 0 then 'numeric' else 'empty' end as kind",
    )


def to_documents(
    df: DataFrame, json_keys: Mapping[str, str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Serialize each row to strict JSON in ``json_text``, renaming columns via ``json_keys``; ``null_keys`` counts its nulls."""
    document = struct(*[col(name).alias(key) for name, key in json_keys.items()])
    return nan_to_null(df).select(
        *passthrough_columns,
        to_json(document, {"ignoreNullFields": "false"}).alias("json_text"),
        F.expr(
            " + ".join(f"int({quote_identifier(name)} is null)" for name in json_keys)
        ).alias("null_keys"),
    )


def write_documents(documents_df: DataFrame, output_dir: str) -> None:
    """Write the ``json_text`` column from ``to_documents`` to a new directory of UTF-8 JSON Lines files."""
    documents_df.select("json_text").write.text(output_dir)
