"""Profile uploads before ingestion: run data quality checks and infer column names and types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    get,
    is_valid_utf8,
    nullif,
    octet_length,
    posexplode,
    sha2,
    transform,
)

from hazeline.functions.csv_fields import (
    narrowest_type,
    split_fields,
    store_safe,
    unless_missing,
)
from hazeline.operators.columns import aggregate
from hazeline.operators.joins import join_lookup
from hazeline.sources.uploads import non_empty_lines
from hazeline.workspace import materialize


def _split_csv_fields(files_df: DataFrame, content_col: str) -> DataFrame:
    """Add each file's header as ``raw_names`` and sanitised ``names``, and the fields of its other lines as ``data``."""
    # Exploding keeps Spark from splitting a file again for each filter on its fields.
    split_df = files_df.withColumn(
        "lines", explode(array(transform(non_empty_lines(content_col), split_fields)))
    )
    parsed_df = split_df.selectExpr(
        "*",
        "coalesce(get(lines, 0), array()) raw_names",
        "slice(lines, 2, size(lines)) data",
    )
    return parsed_df.withColumn("names", transform("raw_names", store_safe))


def audit_files(files_df: DataFrame, file_key: str, content_col: str) -> DataFrame:
    """Check each file for invalid UTF-8, ragged lines, column name collisions and duplication of an earlier file."""
    # Detect duplicates by digest so that file contents are never shuffled.
    stats_df = _split_csv_fields(files_df, content_col).select(
        file_key,
        octet_length(content_col).cast("bigint").alias("size_bytes"),
        is_valid_utf8(col(content_col).cast("string")).alias("valid_utf8"),
        expr("size(names) as header_fields"),
        expr("bigint(size(data)) as data_lines"),
        expr(
            "bigint(size(filter(data, fields -> size(fields) < size(names)))) as short_lines"
        ),
        expr(
            "bigint(size(filter(data, fields -> size(fields) > size(names)))) as long_lines"
        ),
        expr("size(array_distinct(names)) < size(names) as name_clash"),
        sha2(content_col, 256).alias("digest"),
    )
    stats_df = materialize(stats_df)
    audit_df = join_lookup(
        stats_df,
        stats_df.groupBy("digest").agg(F.min(file_key).alias("original")),
        ["digest"],
    )
    return audit_df.withColumn("copy_of", nullif("original", file_key)).drop(
        "digest", "original"
    )


def infer_column_types(
    files_df: DataFrame, file_key: str, content_col: str
) -> DataFrame:
    """Return the sanitised name, missing value count and narrowest compatible type of each column in each file.

    Files with no data lines, or with a line that has more fields than the header, are skipped.
    """
    valid_df = _split_csv_fields(files_df, content_col).filter(
        "forall(data, fields -> size(fields) <= size(raw_names))"
    )
    lines_df = valid_df.select(file_key, "raw_names", explode("data").alias("fields"))
    cells_df = lines_df.select(
        "*", posexplode("raw_names").alias("place", "raw_name")
    ).select(
        file_key,
        expr("place + 1 as column_no"),
        "raw_name",
        store_safe(col("raw_name")).alias("column_name"),
        unless_missing(get("fields", "place")).alias("cell"),
    )
    return cells_df.groupBy(cells_df.columns[:-1]).agg(
        expr("count_if(cell is null) as missing_count"),
        narrowest_type(col("cell")).alias("inferred_type"),
    )


def count_header_names(files_df: DataFrame, content_col: str) -> DataFrame:
    """Return each distinct header name with its sanitised name and the number of files that use it."""
    headers_df = files_df.select(
        explode(F.slice(non_empty_lines(content_col), 1, 1)).alias("header")
    )
    raw_names_df = headers_df.select(
        explode(array_distinct(split_fields(col("header")))).alias("raw_name")
    )
    sanitised_df = raw_names_df.withColumn("column_name", store_safe(col("raw_name")))
    return aggregate(
        sanitised_df, ["raw_name", "column_name"], {"file_count": "count(*)"}
    )
