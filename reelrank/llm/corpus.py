"""Helpers for reading documents, assigning unique row keys and materializing scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.types import IntegralType

from reelrank.session import SQL_DEFAULTS, apply_defaults, temporary_defaults
from reelrank.sources import storage
from reelrank.sources.tables import table_path

# Cap Arrow batches by bytes: a Python worker needs many times the batch size in memory, and 10,000 documents can be
# arbitrarily large.
_TEXT_SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_SCRATCH_SPARK_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Apply session defaults tuned for long texts."""
    apply_defaults(spark, SQL_DEFAULTS | _TEXT_SPARK_DEFAULTS)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def get_new_table_save_mode(spark: SparkSession, path: str) -> str:
    """Return a save mode that creates a table without overwriting data. Reuses a failed write's empty directory."""
    if not storage.exists(spark, path):
        return "errorifexists"
    if storage.size_in_bytes(spark, path):
        raise FileExistsError(
            f"{path} already exists and holds data; remove it, or write to another folder"
        )
    return "append"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def materialize_to_scratch(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    with temporary_defaults(spark, _SCRATCH_SPARK_DEFAULTS):
        return storage.store(
            df, f"{scratch_dir or storage.create_scratch_dir(spark)}/rows"
        )


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch tables it created."""
    scratch_dir = storage.create_scratch_dir(spark)
    with storage.scratch_scope(spark):
        return materialize_to_scratch(build_df(), scratch_dir)


def assign_document_keys(docs: DataFrame) -> DataFrame:
    """Return each document as ``key``, ``doc_id``, non-null ``text`` and a ``row`` struct of the original columns.

    Keys are unique 64-bit integers that increase in document order. Unique, non-null integer ids are used directly.
    Otherwise the table is sorted and materialized to generate surrogate keys.
    """
    df = docs.select("doc_id", text_or_empty().alias("text"), struct("*").alias("row"))
    if isinstance(df.schema[0].dataType, IntegralType):
        n_rows, n_distinct_ids = df.agg(count("*"), count_distinct("doc_id")).first()
        if n_rows == n_distinct_ids:
            return df.withColumn("key", col("doc_id").cast("long"))

    def add_surrogate_keys() -> DataFrame:
        # A temporary unique key lets the sort spread identical rows across range partitions, avoiding skew.
        keyed_df = materialize_to_scratch(
            df.withColumn("key", monotonically_increasing_id())
        )
        sorted_df = keyed_df.orderBy(asc_nulls_last("doc_id"), sha2("text", 256), "key")
        return sorted_df.withColumn("key", monotonically_increasing_id())

    return materialize_and_clean_up(docs.sparkSession, add_surrogate_keys)


def join_by_key(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-document results to their documents on ``key`` with a sort-merge join.

    Results are never broadcast: they grow with the corpus and compress so well that their on-disk size is misleading.
    """
    return docs.join(results.hint("merge"), "key", how)


def with_struct_fields(df: DataFrame, struct_col: Column, keep: str = "*") -> DataFrame:
    """Select the ``keep`` columns and add the fields of ``struct_col``, overwriting columns of the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    # A generator evaluates the struct once, whereas a projection would be inlined into downstream filters.
    # Select the ``keep`` columns afterwards so their names cannot shadow the struct's input columns.
    df_with_struct = df.withColumn(temp_name, explode(array(struct_col))).select(
        keep, temp_name
    )
    fields = {
        field: col(temp_name)[field]
        for field in df_with_struct.schema[temp_name].dataType.names
    }
    return df_with_struct.withColumns(fields).drop(temp_name)
