"""Spark session configuration for the CLI.

The library returns the same results in any session; these settings only tune performance and resource usage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep streaming state for customers and events on disk instead of on the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task that writes only a few partitions keeps a file open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run exceeds the default 100 codegen cache entries, and backfills and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, so all sessions can share one class loader and its compiled plans.
    "spark.sql.artifact.isolation.enabled": "false",
    **ROCKSDB_STATE_STORE_CONF,
    # Spark regenerates the plan description after every stage, which is noticeably slow in the verbose format.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, listing files on the driver is cheaper than launching a job, and GC pauses are acceptable.
LOCAL_SPARK_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    app_name: str = "adoptgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resource sizing and checkpoint directory come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    num_cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism_conf = {
        "spark.master": f"local[{num_cores}]",
        "spark.sql.shuffle.partitions": str(num_cores),
    }
    return build_session(
        settings={**parallelism_conf, **LOCAL_SPARK_CONF, **(settings or {})}
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
