"""Utilities for files on shared cluster storage.

Intermediate results are written as Parquet tables under ``spark.checkpoint.dir``. They survive executor loss, and
reading them back gives the optimizer accurate size statistics, so it broadcasts only the small ones.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.session import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    MIN_ROWS_PER_TASK,
    PLAIN_TEXT_ROWS,
    run_concurrently,
    get_shuffle_partitions,
    compute_task_count,
)

_PARTITIONS_PER_FILE = 16
# A task aggregating data already partitioned by key holds each key twice, in the partial and final hash tables.
_TASKS_PER_BLOCK = 2

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def reads_from(rows: DataFrame, directory: str) -> bool:
    """Return whether any of the DataFrame's input files are under ``directory``."""
    filesystem, hadoop_path = _resolve_hadoop_path(rows.sparkSession, directory)
    prefix = f"{filesystem.makeQualified(hadoop_path).toUri().getRawPath()}/"
    return filesystem.exists(hadoop_path) and any(
        urlsplit(file).path.startswith(prefix) for file in rows.inputFiles()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small text file, such as a model's settings."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If it is unset, create a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application or the enclosing :func:`scratch_scope` exits."""
    parent = _scratch_parent.get()
    path = f"{parent or get_checkpoint_dir(spark)}/reelrank-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    if parent is None:
        filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running streams do not accumulate them."""
    path = create_scratch_dir(spark)
    token = _scratch_parent.set(path)
    try:
        yield
    finally:
        _scratch_parent.reset(token)
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


class DirectoryManager:
    """Creates and cleans up directories. Only directories created by this instance are deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> str:
        if not exists(self._spark, path):
            make_directory(self._spark, path)
            self._made.add(path)
        return path

    def keep_only(self, paths_to_keep: Iterable[str]) -> None:
        for path in self._made - set(paths_to_keep):
            filesystem, hadoop_path = _resolve_hadoop_path(self._spark, path)
            filesystem.delete(hadoop_path, True)
            self._made.remove(path)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def choose_text_compression(spark: SparkSession, n_rows: int) -> str:
    """Choose the text export codec by row count. Large tables use gzip, as plain text would multiply their size."""
    return "gzip" if n_rows > PLAIN_TEXT_ROWS.of(spark) else "none"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage to compute it once and truncate its lineage."""
    return store(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def compact_partitions(rows: DataFrame, max_rows: int) -> DataFrame:
    """Compact a DataFrame known to be small, such as in late iterations, to avoid writing many small files."""
    n_files = compute_task_count(rows.sparkSession, max_rows)
    return (
        rows.repartition(n_files)
        if _PARTITIONS_PER_FILE * n_files < get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def repartition_if_large(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition a DataFrame larger than one block by the keys of an upcoming sort, join or aggregation.

    By default, a task holds a whole file split before the shuffle and a fixed fraction of the table after it. This
    scales the task count with the row count instead. Rows with the same key share a partition, so avoid hot keys when
    sorting. A DataFrame too small to justify a second task is returned unchanged, regardless of the block size.
    """
    spark = rows.sparkSession
    block_rows = BLOCK_ROWS.of(spark)
    if max_rows <= max(block_rows, MIN_ROWS_PER_TASK):
        return rows
    return rows.repartition(
        max(
            compute_task_count(spark, max_rows),
            max_rows * _TASKS_PER_BLOCK // block_rows,
        ),
        *keys,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, which only requires Parquet metadata."""
    stored_df = materialize(rows)
    return stored_df, stored_df.count()


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits, preserving its partitioning and sort order."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it exceeds the broadcast row limit."""
    limit = BROADCAST_ROWS.of(rows.sparkSession)
    arrow_table = rows.limit(limit + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= limit else None


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame that can be read without starting Python workers. ``columns`` is a DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), tables)
