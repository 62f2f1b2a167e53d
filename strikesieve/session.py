"""Spark session setup with the recommended configuration for these jobs. Results don't depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join partitions. Above 2,000 partitions it needs accurate shuffle block sizes to detect skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Duplicate rows compress so well that partition sizes understate the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep streaming state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoint files in the shared directory once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The three reports run the same plans, as do streaming micro-batches, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # All jobs share one session. An isolated class loader would make network lookups for classes in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregation starts by zeroing a full memory page (64 MB by default), however small its input.
    "spark.buffer.pageSize": "4m",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "strikesieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(settings or {})})
        .getOrCreate()
    )
