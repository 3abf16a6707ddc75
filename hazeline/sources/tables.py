"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from hazeline.schema import POLLUTANT_COLUMNS, SOURCE_NAMES, TABLE_SCHEMAS

DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it has fewer partitions than cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_folder(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of the table ``name``.

    A backlog is processed in micro-batches of about ``batch_bytes`` to limit reprocessing after a restart.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", name)


def stream_requests(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream form requests like ``stream_folder``, accepting canonical or source column names in each file."""
    # Parquet column matching is case-insensitive, which already covers most source names.
    aliases = {
        name: SOURCE_NAMES[name]
        for name in POLLUTANT_COLUMNS
        if SOURCE_NAMES[name].lower() != name
    }
    schema = ", ".join(
        [
            TABLE_SCHEMAS["form_requests"],
            *(f"`{alias}` string" for alias in aliases.values()),
        ]
    )
    df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )
    return df.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())
