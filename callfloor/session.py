"""Spark session builders and recommended configuration for these jobs.

Results do not depend on any of these settings, so the library also works with an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Both thresholds use runtime statistics. They avoid sorting the call log when the other join side is small.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default provider keeps state on the heap, which a stream without a watermark eventually exhausts.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The JVM does not JIT-compile methods above this bytecode size. The limit makes Spark generate smaller ones instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def session_builder(app_name: str = "callfloor") -> SparkSession.Builder:
    """Return a builder that leaves the master, memory and checkpoint directory to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def local_session_builder(cores: int, memory: str = "8g") -> SparkSession.Builder:
    """Return a local-mode builder, tuned so that small inputs still use every core."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return session_builder().master(f"local[{cores}]").config(map=local_settings)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings within a ``with`` block, without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def balanced_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return :func:`default_settings` tuned for scans with expensive per-row processing.

    By default a medium-sized table has just over one split per core, so the last few tasks become stragglers.
    """
    return default_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": str(
                6 * spark.sparkContext.defaultParallelism
            )
        },
    )


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return :func:`default_settings` tuned for jobs that scan many small files."""
    settings = {
        **CODEGEN_SETTINGS,
        # Otherwise the shuffle files of all completed steps stay on disk until the next garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # The defaults would launch a task for every few files read, and one for every file listed.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return default_settings(spark, settings)
