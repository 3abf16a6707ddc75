"""Size thresholds that control how work is distributed across the cluster, read from the Spark session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Row count above which a series may be split into slices sorted by separate tasks.
SLICE_ROWS = PositiveIntSetting("spark.hazeline.sliceRows", 50_000)

# Maximum number of values per group and column that a task sorts to compute an exact median.
MEDIAN_ROWS = PositiveIntSetting("spark.hazeline.medianRows", 250_000)

# A lookup table whose measured size exceeds this is shuffled instead of broadcast.
BROADCAST_BYTES = PositiveIntSetting("spark.hazeline.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of packed training rows per booster task. Each task processes its rows in small chunks.
BLOCK_ROWS = PositiveIntSetting("spark.hazeline.blockRows", 8_000_000)

# Maximum input size (rows x features) for training trees with MLlib. Larger tables are packed first.
MLLIB_CELLS = PositiveIntSetting("spark.hazeline.mllibCells", 20_000_000)

# Maximum size of an upload parsed by a single task. Larger files are read in input splits.
WHOLE_FILE_BYTES = PositiveIntSetting("spark.hazeline.wholeFileBytes", 4 * 1024 * 1024)

# Number of hash buckets for a new keyed table. Existing tables keep their original bucket count.
TABLE_BUCKETS = PositiveIntSetting("spark.hazeline.tableBuckets", 4)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
