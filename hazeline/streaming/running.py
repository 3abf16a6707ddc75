"""Start streaming queries. A query restarted with the same checkpoint folder resumes where it stopped."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.session import temporary_conf

# Streams accept arbitrarily late rows, so the state store must be able to grow beyond the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, a micro-batch runs one task per file just to look up its size. The file source re-reads this setting
# for every batch, from the session that defined the stream.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def run_available_now(writer: DataStreamWriter, checkpoint_folder: str) -> None:
    """Process all available data, then stop."""
    # Use the writer's session, because the active one may be a clone left by an earlier streaming query.
    spark = writer._spark
    parallelism = (
        spark.conf.get(_LISTING_PARALLELISM_SETTING, None)
        or 2 * spark.sparkContext.defaultParallelism
    )
    with temporary_conf(spark, {_LISTING_PARALLELISM_SETTING: parallelism}):
        _start_query(
            writer.trigger(availableNow=True), checkpoint_folder
        ).awaitTermination()


def start_with_interval(
    writer: DataStreamWriter, checkpoint_folder: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start a background query that processes one micro-batch per trigger interval."""
    return _start_query(writer.trigger(processingTime=every), checkpoint_folder)


def _start_query(writer: DataStreamWriter, checkpoint_folder: str) -> StreamingQuery:
    """Start the query, defaulting to the RocksDB state store. The session config is restored afterwards."""
    spark = SparkSession.active()
    default_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_conf(spark, default_conf):
        return writer.option("checkpointLocation", checkpoint_folder).start()
