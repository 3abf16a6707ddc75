"""Ingest uploaded files from a folder in batch or streaming mode.

Files within the size limit are read whole as binary, then parsed and validated by a single task. Larger files are
read line by line across many tasks. Their headers, validation results and line offsets are computed in a table
with one row per split. Lines are joined to it by split, so even a very large file does not become a hot key.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    decode,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    when,
)

from hazeline import settings
from hazeline.operators.columns import aggregate
from hazeline.operators.joins import null_safe_join, join_lookup, with_join_hint
from hazeline.session import temporary_conf
from hazeline.sources.uploads import (
    ENCODING,
    judged,
    parse_files,
    parse_lines,
    without_return,
)
from hazeline.workspace import escape_glob, glob_paths, materialize, stored

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_SPLIT_KEYS = ["file", "start"]
_PARTITION_BYTES = 128 * 1024 * 1024

# Spark's default file open cost of 4 MB would create one task and one checkpoint file for every 32 uploads.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 64 * 1024

# The UTF-8 byte order mark (BOM), decoded as Latin-1.
_BYTE_ORDER_MARK = "ï»¿"


def scan_uploads(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``folder`` recursively, as a stream if ``files_per_batch`` is given.

    ``content`` holds a whole file, or a single line if the split offset ``start`` is not null.
    """
    max_bytes = settings.WHOLE_FILE_BYTES.of(spark)
    options = {"recursiveFileLookup": True}
    if files_per_batch is None:
        file_reader = spark.read.options(**options)
        line_reader = spark.read.options(**options)
    else:
        file_reader, line_reader = (
            spark.readStream.options(**options, maxFilesPerTrigger=files_per_batch)
            for _ in range(2)
        )
        file_reader = file_reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        )

    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    is_large = (size > max_bytes) | path.rlike(_COMPRESSED_SUFFIX_PATTERN)
    metadata_cols = [path.alias("file"), size.alias("size")]
    files_df = (
        file_reader.format("binaryFile")
        .load(escape_glob(folder))
        .filter(~is_large)
        .select(*metadata_cols, "content")
    )
    lines_df = line_reader.text(escape_glob(folder), lineSep="\n").filter(is_large)
    line = col("value").cast("binary").alias("content")
    start = col("_metadata.file_block_start").alias("start")
    return files_df.unionByName(
        lines_df.select(*metadata_cols, line, start), allowMissingColumns=True
    )


def parse_scan(scan_df: DataFrame) -> DataFrame:
    """Parse the output of ``scan_uploads`` like ``parse_files``, opening each file only once."""
    is_line = col("start").isNotNull() & (
        without_return(decode("content", ENCODING)) != ""
    )
    # ``row`` increments only when it is evaluated, so it numbers the non-empty lines of a split without gaps.
    id_cols = {
        "scan_order": monotonically_increasing_id(),
        "row": when(is_line, monotonically_increasing_id()),
    }
    spark = scan_df.sparkSession
    with temporary_conf(
        spark, {_OPEN_COST: spark.conf.get(_OPEN_COST, None) or _OPEN_COST_BYTES}
    ):
        numbered_df = materialize(scan_df.withColumns(id_cols))
    total_bytes, line_count = numbered_df.selectExpr(
        "coalesce(sum(length(content)), 0)", "count(row)"
    ).first()

    # The scan puts the largest files first, and half its partitions belong to the line reader. Coalescing adjacent
    # partitions would skew parsing onto a few tasks, while leaving them as they are would produce many small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _PARTITION_BYTES
    )
    parsed_df = parse_files(
        numbered_df.filter("start is null").repartition(num_partitions, "file"),
        "file",
        "content",
    )
    return stored(
        parsed_df.unionByName(_parse_splits(numbered_df.filter("start is not null")))
        if line_count
        else parsed_df
    )


def _parse_splits(scan_df: DataFrame) -> DataFrame:
    lines_df = scan_df.withColumn("line", without_return(decode("content", ENCODING)))
    splits_df = materialize(_describe_splits(lines_df))

    def parse_with_metadata(metadata_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(
            lines_df.filter("row is not null").select(*_SPLIT_KEYS, "row", "line"),
            with_join_hint(metadata_df),
            _SPLIT_KEYS,
        )
        numbered_df = joined_df.withColumn(
            "first_line_no", col("row") + col("offset")
        ).filter("first_line_no > 0")
        return parse_lines(numbered_df.withColumn("lines", array("line")))

    errors_df = parse_with_metadata(splits_df).select(
        "file", explode("faults").alias("fault")
    )
    validation_df = judged(
        errors_df.groupBy("file").agg(collect_set("fault").alias("faults"))
    )
    parsed_df = parse_with_metadata(
        materialize(join_lookup(splits_df, validation_df, ["file"]))
    )
    result_df = parsed_df.filter(
        "reason is null or first_line_no = 1"
    )  # Keep one row per rejected file.
    return result_df.select("file", "names", "first_line_no", "cells", "reason")


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return each split's file ``header`` and the ``offset`` from ``row`` to a line's index among non-empty lines."""
    aggregates = {
        "first": "min(struct(row, line)) filter (where row is not null)",
        "lines": "count(row)",
        "bytes": "sum(length(content) + 1)",
        "opening": "min_by(line, scan_order)",
    }
    splits_df = aggregate(lines, [*_SPLIT_KEYS, "size"], aggregates)
    window = Window.partitionBy("file").orderBy("start")

    # The line reader strips the BOM. Detect it as three missing bytes, or two if the file has no trailing newline.
    missing_bytes = col("size") - F.sum("bytes").over(Window.partitionBy("file"))
    has_bom = missing_bytes.isin(2, 3) & ~col("file").rlike(_COMPRESSED_SUFFIX_PATTERN)
    first_line = first("opening").over(window)
    first_non_empty_line = first("first.line", ignorenulls=True).over(window)
    lines_before = (
        F.sum("lines").over(window)
        - col("lines")
        + (has_bom & (first_line == "")).cast("int")
    )
    return splits_df.select(
        *_SPLIT_KEYS,
        when(has_bom, concat(lit(_BYTE_ORDER_MARK), first_line))
        .otherwise(first_non_empty_line)
        .alias("header"),
        (lines_before - col("first.row")).alias("offset"),
    )


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the files and subfolders that Spark skips because of a leading ``_`` or ``.``, excluding ``_SUCCESS``."""
    hidden_paths = []
    for depth in count():
        parent_glob = escape_glob(folder) + "/[^_.]*" * depth
        if not glob_paths(spark, f"{parent_glob}/*"):
            return [path for path in hidden_paths if not path.endswith("/_SUCCESS")]
        hidden_paths += glob_paths(spark, f"{parent_glob}/[_.]*")
