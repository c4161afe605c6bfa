"""Suffix array construction over the line ids of all documents, using distributed prefix doubling.

A unique line terminates any match, as does the end of a document. Only repeated lines therefore need to be sorted, and
each suffix extends to the end of its segment of consecutive repeated lines (the ``stretch`` column).

A suffix's ``rank`` is the start index of its bucket in the suffix array, and ``size`` is the number of suffixes in that
bucket. Each iteration splits the buckets by the rank of the lines following the prefix compared so far. A suffix is
resolved once it is unique or fully compared, and fully resolved segments are excluded from later iterations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelrank.llm.corpus import materialize_to_scratch
from reelrank.llm.ordering import with_running_total
from reelrank.session import get_shuffle_partitions
from reelrank.sources.storage import compact_partitions, union_all

# Maximum bucket size, in rows, to process in a single window partition.
BLOCK = 256
# LCP lengths are computed one base-16 digit at a time, using the ranks from every fourth doubling iteration.
_DIGIT_BITS = 4


class SuffixArray(NamedTuple):
    """Ranked suffixes and their longest common prefix (LCP) lengths.

    ``suffixes`` has one row per repeated line, with its ``line_id``, suffix ``length``, ``rank`` and ``size``.

    ``buckets`` has one row per set of identical suffixes. It has the same four columns, the ``key`` and ``position`` of
    the earliest suffix, the ``lcp`` (in lines) with the previous bucket, and ``previous_key``, the document key of that
    bucket's earliest suffix.
    """

    suffixes: DataFrame
    buckets: DataFrame


def sort_suffixes(lines: DataFrame) -> SuffixArray:
    """Build a suffix array from lines with a document ``key``, a contiguous ``position`` and a ``digest``."""
    ranked, prefix_length = materialize_to_scratch(_rank_lines(lines)), 1
    ranks_by_length = {}
    resolved_dfs = []
    n_suffixes = ranked.count()
    while True:
        ranks_by_length[prefix_length] = ranked
        unresolved_aggs = (
            F.max(when(_is_unresolved(prefix_length), col(name)))
            for name in ("size", "length")
        )
        n_remaining, max_bucket_size, max_suffix_length = ranked.agg(
            count("*"), *unresolved_aggs
        ).first()
        if (max_suffix_length or 0) <= prefix_length:
            break
        ranked = materialize_to_scratch(
            compact_partitions(
                _double_prefix_ranks(ranked, prefix_length, max_bucket_size),
                n_remaining,
            )
        )
        resolved_dfs.append(ranked.filter("NOT is_needed").drop("is_needed"))
        ranked, prefix_length = (
            ranked.filter("is_needed").drop("is_needed"),
            2 * prefix_length,
        )
    suffixes = materialize_to_scratch(union_all([*resolved_dfs, ranked]))
    return SuffixArray(
        suffixes,
        materialize_to_scratch(
            compact_partitions(_build_buckets(suffixes, ranks_by_length), n_suffixes)
        ),
    )


def _is_unresolved(prefix_length: int) -> Column:
    """Return whether a suffix shares its first ``prefix_length`` lines with another suffix."""
    return (col("size") > 1) & (col("length") >= prefix_length)


def _rank_lines(lines: DataFrame) -> DataFrame:
    """Bucket the suffixes of repeated lines by their first line, using the bucket's rank as the ``line_id``."""
    counts = (
        lines.groupBy("digest")
        .agg(count("*").alias("size"))
        .filter("size > 1")
        .withColumn("whole", lit(0))
    )
    block = pmod(xxhash64("digest"), lit(get_shuffle_partitions(lines.sparkSession)))
    line_ids = with_running_total(
        counts, "line_id", col("size"), "whole", block, col("digest")
    ).drop("whole")
    segment_id = col("position") - row_number().over(
        Window.partitionBy("key").orderBy("position")
    )
    suffix_length = (
        F.max("position").over(Window.partitionBy("key", "stretch"))
        + 1
        - col("position")
    )
    repeated_lines = lines.join(line_ids, "digest").withColumn("stretch", segment_id)
    return repeated_lines.withColumns(
        {"length": suffix_length, "rank": col("line_id")}
    ).drop("digest")


def _double_prefix_ranks(
    ranked: DataFrame, prefix_length: int, max_bucket_size: int
) -> DataFrame:
    """Re-rank suffixes by their first ``2 * prefix_length`` lines.

    ``is_needed`` flags the segments that contained an unresolved suffix before this iteration.
    """
    segment_window = Window.partitionBy("key", "stretch").orderBy("position")
    is_unresolved = _is_unresolved(prefix_length)
    rank_pairs = ranked.withColumns(
        {
            "next": lead("rank", prefix_length, -1).over(segment_window),
            "is_needed": F.max(is_unresolved).over(
                segment_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    parts = [
        rank_pairs.filter(~is_unresolved),
        _split_small_buckets(rank_pairs.filter(is_unresolved & (col("size") <= BLOCK))),
    ]
    if max_bucket_size > BLOCK:
        parts.append(
            _split_large_buckets(
                rank_pairs.filter(is_unresolved & (col("size") > BLOCK))
            )
        )
    return union_all(parts).drop("next")


def _split_small_buckets(rank_pairs: DataFrame) -> DataFrame:
    bucket_window = Window.partitionBy("rank").orderBy("next")
    n_ties = count("*").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return rank_pairs.withColumns(
        {"rank": col("rank") + rank().over(bucket_window) - 1, "size": n_ties}
    )


def _split_large_buckets(rank_pairs: DataFrame) -> DataFrame:
    """Split buckets of any size by counting each rank pair, then taking a blockwise running total of the counts."""
    counts = rank_pairs.groupBy("rank", "next").agg(count("*").alias("size"))
    block = expr(f"next div {BLOCK * BLOCK}")
    offsets = with_running_total(
        counts, "offset", col("size"), "rank", block, col("next")
    )
    with_offsets = rank_pairs.drop("size").join(offsets, ["rank", "next"])
    return with_offsets.withColumn("rank", col("rank") + col("offset")).drop("offset")


def _build_buckets(
    suffixes: DataFrame, ranks_by_length: dict[int, DataFrame]
) -> DataFrame:
    bucket_cols = ["line_id", "length", "rank", "size"]
    buckets = (
        suffixes.groupBy(bucket_cols)
        .agg(F.min(struct("key", "position")).alias("first"))
        .select(*bucket_cols, "first.*")
    )
    previous_buckets = buckets.selectExpr(
        "line_id",
        "rank + size AS rank",
        "key AS previous_key",
        "position AS previous_position",
        "length AS most",
    )
    adjacent_pairs = buckets.join(previous_buckets, ["line_id", "rank"]).withColumn(
        "most", least("most", "length")
    )
    with_lcp = adjacent_pairs.withColumn("lcp", lit(0))
    for prefix_length in sorted(ranks_by_length)[::_DIGIT_BITS][::-1]:
        with_lcp = _extend_prefixes(
            with_lcp, ranks_by_length[prefix_length], prefix_length
        )
    first_buckets = buckets.filter("rank = line_id").selectExpr(
        "*", "bigint(NULL) AS previous_key", "0 AS lcp"
    )
    return first_buckets.unionByName(with_lcp.select(first_buckets.columns))


def _extend_prefixes(
    pairs: DataFrame, ranked: DataFrame, prefix_length: int
) -> DataFrame:
    """Extend each pair's ``lcp`` in steps of ``prefix_length`` lines while the ranks on both sides match."""
    prefix_ranks = ranked.filter(_is_unresolved(prefix_length)).select(
        "key", "position", "rank"
    )
    max_offset = least(col("lcp") + (prefix_length << _DIGIT_BITS), col("most"))
    probes = pairs.withColumn(
        "ahead", explode(sequence("lcp", max_offset, lit(prefix_length)))
    )
    for side in ("", "previous_"):
        probes = probes.withColumn("at", col(f"{side}position") + col("ahead"))
        probes = probes.join(
            prefix_ranks.toDF(f"{side}key", "at", f"{side}name"),
            [f"{side}key", "at"],
            "left",
        )
    mismatches = probes.filter("(name = previous_name) IS NOT TRUE")
    return mismatches.groupBy(pairs.drop("lcp").columns).agg(
        F.min("ahead").alias("lcp")
    )
