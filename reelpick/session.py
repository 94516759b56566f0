"""Spark session defaults for the jobs, and helpers for concurrency, caching and tuning."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages explode each row into hundreds, so even a small partition is enough work for a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch replans the same queries, so minimize planning overhead and keep generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Delete shuffle files as soon as a table is written instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Number of narrow rows (a few numeric columns) that a task can aggregate or sort in about 150 MB.
ROWS_PER_TASK = 1_000_000


def build_session(
    name: str = "reelpick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `SESSION_SETTINGS`; the master and resources are left to `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work, regardless of input size.

    Uses one partition per core, or the session's configured shuffle partition count if that is higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a `with` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block. If blocks overlap, the one that changed a value restores it."""
    originals = {
        key: old_value
        for key, value in settings.items()
        if (old_value := spark.conf.get(key)) != value
    }
    try:
        for key in originals:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_for(rows: DataFrame) -> Iterator[None]:
    """Use enough scan and shuffle partitions within a `with` block to aggregate or sort the narrow `rows` in memory.

    Spark sizes tasks by compressed bytes. Narrow rows take over 10x that space in a hash table and would spill.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    num_partitions = str(max(min_partitions, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # High-cardinality IDs overflow Parquet's dictionaries, and Snappy compresses the fallback encoding poorly.
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with configured(spark, settings if min_partitions > 1 else {}):
        yield
