"""Persist intermediate results in shared storage that all executors can access and that survives executor loss."""

import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/hazeline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, so that all downstream readers see the same rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def delete_checkpoint(materialized_df: DataFrame) -> None:
    """Delete the checkpoint that ``materialize`` wrote for a DataFrame. The DataFrame cannot be read afterwards.

    At best, Spark cleans it up after a garbage collection, which a loop that allocates little may never trigger.
    """
    checkpoint = materialized_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    file_system, path = resolve_hadoop_path(materialized_df.sparkSession, checkpoint)
    file_system.delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that is deleted when the application exits.

    Slower to write than ``materialize`` but much faster to count or partially scan, so it suits large, reused tables.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, because Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    if not matches:
        return []
    # Fetch the paths as one string, because one JVM call per path would be slow for thousands of paths.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
