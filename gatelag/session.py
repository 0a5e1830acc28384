"""Spark session configuration required by the library."""

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key. By default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 timestamps have no usable statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled JSON compresses so well that the default of 1 MB leaves most cores idle on a small batch.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables are partitioned by day. By default, partition discovery runs one listing task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Late data is never dropped, so streaming state is never evicted and must be stored on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Static settings that cannot be changed on a running session. The library also works without them.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A batch uses several hundred generated classes. With a 100-entry cache, every batch recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SESSION_CONFIG`. The library's readers all do this; call it directly when building your own DataFrames."""
    for name, value in SESSION_CONFIG.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """A configured session. Master, memory and `spark.checkpoint.dir` come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("gatelag").config(
        map=STARTUP_CONFIG | (settings or {})
    )
    return configure(builder.getOrCreate())
