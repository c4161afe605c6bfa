"""SparkSession setup, and the size thresholds that operators use to choose between a broadcast and a shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # 1 MB of Parquet holds over 100,000 ratings, enough to justify a task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    # A rating takes about 12 bytes in a file or a shuffle, and over ten times that in a sort or a hash table. With
    # Spark's default partition sizes, one task would hold five to ten million ratings.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # A row can hold an entire link block, so a row limit alone would send all of a task's blocks to Python at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # The JVM does not JIT-compile larger methods, which stages with two dot products or a high rank would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One sketch per genre and month exceeds the default group limit for falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Deduplication keys never expire, so the state store must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression dominates the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same plans and generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden by setting ``key`` in the Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows in a table that the library explicitly broadcasts. Larger tables are shuffled.
BROADCAST_ROWS = ConfigurableLimit("spark.reelrank.broadcastRows", 100_000)
# Maximum vectors on either side of a tile in a shuffle-based vector search.
TILE_VECTORS = ConfigurableLimit("spark.reelrank.tileVectors", 50_000)
# Query vectors per cell in an approximate vector search. Larger cells are split further.
CELL_VECTORS = ConfigurableLimit("spark.reelrank.cellVectors", 4096)
# Number of rows that a task holds or sorts as one block.
BLOCK_ROWS = ConfigurableLimit("spark.reelrank.blockRows", 1_000_000)
# Maximum rows in a table exported as uncompressed text when no codec is specified.
PLAIN_TEXT_ROWS = ConfigurableLimit("spark.reelrank.plainTextRows", 1_000_000)

MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 20_000_000


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> None:
    """Apply the SQL settings that the jobs rely on, without overriding any already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`apply_defaults`, but unset the applied defaults when the context exits."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int, n_jobs: int = 1) -> int:
    """Return the task count for work with per-task overhead, such as output files or partial aggregates.

    ``n_jobs`` is the number of similar concurrent jobs sharing the cores.
    """
    target_parallelism = math.ceil(
        min(n_rows / MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism / n_jobs)
    )
    return max(1, target_parallelism, n_rows // MAX_ROWS_PER_TASK)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""

    def run_in_session(action: Callable[[], T]) -> T:
        # Spark resolves some settings and data sources through the thread's active session, which new threads lack.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]
