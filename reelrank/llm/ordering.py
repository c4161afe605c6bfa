"""Running totals, span merging and key range partitioning that avoid windows over an entire table or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from reelrank.functions.constants import array_literal
from reelrank.llm.expressions import count_below

MAX_RANGES = 1 << 18


def exclusive_running_sum(
    weight: Column | str, partition_by: Sequence[Column | str], order_by: Column | str
) -> Column:
    """Sum ``weight`` over the preceding rows of the window partition, which must be of bounded size."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_window), lit(0))


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    block: Column,
    order_by: Column,
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` per ``group_col``, ordered by ``block`` and then ``order_by``.

    Sums are computed within each block and offset by the total of the preceding blocks, so groups can be of any size as
    long as their blocks are bounded. The input is scanned twice, and all keys must be non-null.
    """
    with_blocks = df.withColumn("block", block)
    block_totals = with_blocks.groupBy(group_col, "block").agg(
        F.sum(weight).alias("total")
    )
    block_offsets = block_totals.select(
        group_col,
        "block",
        exclusive_running_sum("total", [group_col], "block").alias("carried"),
    )
    partial_sums = with_blocks.withColumn(
        output_col, exclusive_running_sum(weight, [group_col, "block"], order_by)
    )
    return partial_sums.join(block_offsets, [group_col, "block"]).select(
        *df.columns, (col(output_col) + col("carried")).alias(output_col)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into one ``spans`` array per document ``key``.

    Boundaries are detected in a sorted pass, so only the merged spans are collected. No input span may be strictly
    contained in another.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    is_span_start = ~(lag("end").over(doc_window) >= col("start")).eqNullSafe(True)
    is_span_end = ~(lead("start").over(doc_window) <= col("end")).eqNullSafe(True)
    boundaries = spans.withColumns(
        {
            "start": when(is_span_start, col("start")),
            "end": when(is_span_end, col("end")),
        }
    )
    boundary_aggs = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    by_document = (
        boundaries.filter("start IS NOT NULL OR end IS NOT NULL")
        .groupBy("key")
        .agg(*boundary_aggs)
    )
    return by_document.select("key", arrays_zip("start", "end").alias("spans"))


def key_range_index(df: DataFrame, n_ranges: int) -> Column:
    """Return each row's range index among ``n_ranges`` ascending ``key`` ranges with roughly equal row counts."""
    if not 1 <= n_ranges <= MAX_RANGES:
        raise ValueError(f"n_ranges must be between 1 and {MAX_RANGES}, got {n_ranges}")
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    bounds = (
        df.approxQuantile("key", probabilities, 0.1 / n_ranges) if probabilities else []
    )
    return count_below(
        array_literal(bounds, "array<double>"), col("key").cast("double")
    )
