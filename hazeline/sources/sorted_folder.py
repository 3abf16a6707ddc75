"""Read and write globally sorted Parquet folders, where file name order matches row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, expr

from hazeline.operators.joins import join_lookup
from hazeline.operators.ordered import with_preceding_sums
from hazeline.settings import shuffle_partitions
from hazeline.workspace import escape_glob, materialize

# Spark pads the task number in a file name to five digits; beyond that, name order no longer matches task order.
_MAX_FILES = 100_000


def write_sorted(df: DataFrame, order_by: Sequence[str], folder: str) -> None:
    """Write ``df`` to a new folder, sorted ascending with nulls last.

    Range partitioning uses all of ``order_by``, so ending it with a row id spreads a hot leading key over many files.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    exceeds_max_files = shuffle_partitions(df.sparkSession) > _MAX_FILES
    partitioned_df = (
        df.repartitionByRange(_MAX_FILES, *sort_cols)
        if exceeds_max_files
        else df.repartitionByRange(*sort_cols)
    )
    partitioned_df.sortWithinPartitions(*sort_cols).write.option(
        "maxRecordsPerFile", 0
    ).parquet(folder)


def read_with_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Read a sorted folder with a 1-based ``row_no``: the position in the file plus the row count of earlier files."""
    df = spark.read.parquet(escape_glob(folder))
    df = df.selectExpr(
        "*", "_metadata.file_name as _file", "_metadata.row_index as _index"
    )
    row_counts_df = materialize(df.groupBy("_file").agg(count("*").alias("_rows")))
    offsets_df = with_preceding_sums(
        row_counts_df, [], ["_file"], {"_offset": "_rows"}
    ).drop("_rows")
    numbered_df = join_lookup(df, offsets_df, ["_file"]).withColumn(
        "row_no", expr("_offset + _index + 1")
    )
    return numbered_df.drop("_file", "_index", "_offset")
