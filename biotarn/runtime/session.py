"""Spark session helpers and the default configuration for jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = (
        SparkSession.builder.appName("biotarn")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for SQL settings that are not already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Splitting skewed join partitions is worth the extra shuffle that it may cause.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The JVM does not JIT-compile larger methods, which makes parsing a wide row two to three times slower.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Jobs materialize each step, so shuffle files from completed steps only waste disk space.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Python workers use memory outside the JVM heap, so batches of long strings must stay small.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # Documents with duplicate keys are still valid JSON.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # A lake has one folder per dataset; a listing task per folder would mostly be overhead.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(cores)
        # Local files are cheap to open and JSON compresses about 10x, so even small inputs are worth splitting.
        defaults["spark.sql.files.openCostInBytes"] = "256k"
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "128k"
    else:
        # The streaming queries never evict state, so it must be able to grow beyond the heap.
        defaults["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them for its lifetime."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose cost is not proportional to its shuffle size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition rows across all tasks by their unique ``key``, before work that costs far more than the shuffle."""
    return rows.repartition(get_task_count(rows.sparkSession), *key)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a small number of independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def shared(action: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches the result."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> T:
        with lock:
            return cached_action()

    return get_result
