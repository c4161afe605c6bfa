"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from a Parquet table, so a failure loses at most one stage of work.
Every stage except the last preserves its input columns and updates ``n_chars`` when the text changes.

Null, empty and very short texts fail the quality rules; later stages pass them through. Long texts are never truncated.
Duplicate rows are treated like any other duplicates, and null ids sort last. Extra columns pass through regardless of
their names and values, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, struct

from reelrank.llm.corpus import (
    get_new_table_save_mode,
    configure_session,
    read_table,
    text_or_empty,
)
from reelrank.llm.expressions import has_word
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.near_dedup import find_near_duplicates
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import apply_quality_rules
from reelrank.llm.substring_dedup import remove_repeated_substrings
from reelrank.llm.tokenizer import Tokenizer
from reelrank.sources.storage import exists, scratch_scope
from reelrank.sources.tables import Output, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule."""
    return _restore_columns(
        apply_quality_rules(_nest_other_columns(docs)).filter("kept"), docs
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result."""
    cleaned = remove_repeated_lines(_nest_other_columns(docs))
    return _update_char_count(
        _restore_columns(
            cleaned.filter((col("n_removed_lines") == 0) | has_word(text_or_empty())),
            docs,
        )
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return _restore_columns(
        find_near_duplicates(_nest_other_columns(docs)).filter("kept"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining long duplicate substrings and drop documents left blank as a result."""
    cleaned = remove_repeated_substrings(_nest_other_columns(docs))
    return _update_char_count(
        _restore_columns(
            cleaned.filter((size("spans") == 0) | has_word(text_or_empty())), docs
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token ids and a checksum, into 4096-token sequences."""
    return pack_documents(_nest_other_columns(docs), Tokenizer(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``<stage>.parquet``.

    Tables in ``output_dir`` are never overwritten. With ``resume``, completed stages are skipped and a failed stage is
    rerun. Manual cleanup is only needed for partial files left by a killed application.
    """
    output_root = Output(spark, output_dir).folder
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = table_path(output_root, name)
        if not (resume and exists(spark, f"{path}/_SUCCESS")):
            mode = get_new_table_save_mode(spark, path)
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path, mode)
        docs = read_table(spark, output_root, name)
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the non-text columns in a struct so operators cannot overwrite them."""
    configure_session(docs.sparkSession)
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select("others.*", "text").select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
