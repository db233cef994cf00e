"""Spark session setup for the CLI and the tests.

These settings only affect performance; the library returns the same results on any session.
"""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# The exports' short, repetitive strings are about 40 times smaller in Parquet than in memory.
# A split of this size holds about a million rows, which a task can sort without spilling.
SPLIT_BYTES = 8 * 2**20
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has a hundred or so codegen stages, many of them alike. Caching them under one class
    # loader avoids recompilation and preserves the JVM's JIT optimisations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    **TASK_DEFAULTS,
    # Highly compressed files make the planner underestimate table sizes for broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "10",
    # The JVM interprets longer methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def tune_task_sizes(spark: SparkSession, parquet_bytes: int) -> None:
    """Configure the session so that a large table produces more tasks rather than larger ones.

    Changes last for the rest of the session and preserve explicitly configured task sizes. Shuffles
    start with at least one partition per input split, and AQE coalesces the small ones.
    """
    num_splits = math.ceil(parquet_bytes / SPLIT_BYTES)
    if num_splits > 1:
        set_defaults(spark, TASK_DEFAULTS)
    ensure_min_shuffle_partitions(spark, num_splits)


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the session's initial shuffle partition count to at least `min_partitions`."""
    if min_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        spark.conf.set(INITIAL_PARTITIONS, min_partitions)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to `spark-submit`."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("holdfast").config(map=settings).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark
