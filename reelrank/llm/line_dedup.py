"""Line-level deduplication that keeps the first occurrence of each repeated run of lines.

In the suffix array of line ids, the occurrences of a run form an interval in which adjacent suffixes have a longest
common prefix (LCP) at least as long as the run. The earliest occurrence in each interval is kept and the others are
removed. Overlapping runs are merged into a maximal repeated run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from reelrank.llm.corpus import (
    join_by_key,
    assign_document_keys,
    materialize_to_scratch,
    materialize_and_clean_up,
    text_or_empty,
    with_struct_fields,
)
from reelrank.llm.expressions import has_word, evaluate_once
from reelrank.llm.line_suffixes import BLOCK, SuffixArray, sort_suffixes
from reelrank.llm.ordering import merge_spans, with_running_total
from reelrank.operators.hot_keys import prepare_for_skew_join


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int | None = 50,
    min_copies: int | None = 3,
) -> DataFrame:
    """Remove from ``text`` each run of at least ``min_lines`` lines that also starts earlier in the corpus.

    A shorter duplicate run, even a single line, is also removed if it totals at least ``long_line_chars`` characters
    or occurs at least ``min_copies`` times in the corpus (boilerplate). Lines are split on line feeds and must match
    exactly. Blank lines are ignored when matching and are removed with the preceding line. Occurrences are ordered by
    document, then by line position, and are always matched against the original input.

    Adds ``n_lines``, ``n_removed_lines``, ``removed_runs`` (maximal runs, with ``start`` and ``end`` indexing the
    non-blank lines) and ``longest_repeat`` (the line count of the longest run that also occurs elsewhere, earlier or
    later). Existing columns with these names are overwritten.

    Null or blank text is left unchanged, and no rows are dropped. Among duplicate rows, one is treated as the first
    occurrence. Null ids sort last. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be positive, got {min_lines}")
    keyed_docs = assign_document_keys(docs)
    repeats = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_repeats(keyed_docs, min_lines, long_line_chars, min_copies),
    )
    runs = coalesce("runs", array())
    lines = split(text_or_empty("row.text"), "\n")
    result = struct(
        when(size(runs) > 0, evaluate_once(lines, _remove_line_runs))
        .otherwise(col("row.text"))
        .alias("text"),
        size(F.filter(lines, has_word)).cast("long").alias("n_lines"),
        aggregate(
            runs, lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
        ).alias("n_removed_lines"),
        runs.alias("removed_runs"),
        coalesce("longest", lit(0)).cast("long").alias("longest_repeat"),
    )
    return with_struct_fields(
        join_by_key(keyed_docs, repeats, "left"), result, keep="row.*"
    )


def _find_repeats(
    keyed_docs: DataFrame,
    min_lines: int,
    long_line_chars: int | None,
    min_copies: int | None,
) -> DataFrame:
    """Return the ``runs`` to remove and the ``longest`` repeat length for each document with a repeated line."""
    line_metadata = evaluate_once(
        F.filter(split("text", "\n"), has_word),
        lambda lines: _build_line_metadata(lines, min_lines, long_line_chars),
    )
    lines = keyed_docs.select(
        "key", posexplode(line_metadata).alias("position", "line")
    ).select("key", "position", "line.*")
    suffix_array = sort_suffixes(materialize_to_scratch(lines))

    full_matches = suffix_array.suffixes.filter("size > 1").selectExpr(
        "key", "length AS longest"
    )
    prefix_matches = suffix_array.buckets.filter("lcp > 0").selectExpr(
        "explode(array(key, previous_key)) AS key", "lcp AS longest"
    )
    longest_repeats = (
        full_matches.unionByName(prefix_matches)
        .groupBy("key")
        .agg(F.max("longest").alias("longest"))
    )
    duplicates = _find_duplicate_suffixes(suffix_array, min_lines, min_copies)
    removed_lines = duplicates.selectExpr(
        "key", "explode(sequence(position, position + depth - 1)) AS at"
    )
    runs = merge_spans(
        removed_lines.selectExpr("key", "at AS start", "at + 1 AS end")
    ).withColumnRenamed("spans", "runs")
    return longest_repeats.join(runs, "key", "left")


def _build_line_metadata(
    lines: Column, min_lines: int, long_line_chars: int | None
) -> Column:
    """Compute each line's ``digest`` and removal threshold.

    The threshold, ``enough``, is the minimum number of lines a duplicate run starting at that line needs in order to
    be removed regardless of its frequency.
    """

    def make_run_stats(n_lines: Column, n_chars: Column) -> Column:
        return struct(n_lines.alias("n_lines"), n_chars.alias("n_chars"))

    def extend_run(run: Column, index: Column) -> Column:
        extended = make_run_stats(
            run["n_lines"] + 1,
            run["n_chars"] + coalesce(length(get(lines, index)), lit(0)),
        )
        return when(run["n_chars"] < long_line_chars, extended).otherwise(run)

    def get_min_run_length(index: Column) -> Column:
        if long_line_chars is None:
            return lit(min_lines)
        return aggregate(
            sequence(index, index + min_lines - 1),
            make_run_stats(lit(0), lit(0)),
            extend_run,
        )["n_lines"]

    def build_metadata(line: Column, index: Column) -> Column:
        return struct(
            unhex(md5(line)).alias("digest"), get_min_run_length(index).alias("enough")
        )

    return transform(lines, build_metadata)


def _find_duplicate_suffixes(
    suffix_array: SuffixArray, min_lines: int, min_copies: int | None
) -> DataFrame:
    """Return suffixes whose first ``depth`` lines match an earlier suffix and qualify for removal."""
    prefixes = suffix_array.buckets.withColumn(
        "depth", explode(sequence(lit(1), least("length", lit(min_lines))))
    )
    # A bucket with lcp < depth starts a new interval, so a running count of these buckets gives the interval id.
    is_interval_start = (col("lcp") < col("depth")).cast("int")
    scoped = prefixes.withColumn("scope", struct("line_id", "depth"))
    with_interval_ids = with_running_total(
        scoped,
        "interval",
        is_interval_start,
        "scope",
        expr(f"rank div {BLOCK * BLOCK}"),
        col("rank"),
    )
    with_interval_ids = materialize_to_scratch(
        with_interval_ids.withColumn("interval", col("interval") + is_interval_start)
    )
    is_common = lit(False) if min_copies is None else F.sum("size") >= min_copies
    corpus_position = struct("key", "position")
    intervals = with_interval_ids.groupBy("scope", "interval").agg(
        F.min(corpus_position).alias("earliest"), is_common.alias("is_common")
    )
    bucket_intervals = with_interval_ids.join(
        prepare_for_skew_join(intervals), ["scope", "interval"]
    )
    candidates = suffix_array.suffixes.join(
        bucket_intervals.select("rank", "depth", "earliest", "is_common"), "rank"
    )
    return candidates.filter("is_common OR depth >= enough").filter(
        corpus_position > col("earliest")
    )


def _remove_line_runs(lines: Column) -> Column:
    """Rebuild the text from ``lines``, excluding the ranges in the ``runs`` column."""

    def join_retained_lines(line_indices: Column) -> Column:
        def index_range(start: Column, end: Column) -> Column:
            return when(start < end, sequence(start, end - 1)).otherwise(array())

        starts = concat(
            array(lit(0)), transform("runs", lambda run: line_indices[run["end"]])
        )
        ends = concat(
            transform("runs", lambda run: line_indices[run["start"]]),
            array(size(lines)),
        )
        return array_join(
            transform(
                flatten(zip_with(starts, ends, index_range)), lambda index: lines[index]
            ),
            "\n",
        )

    # Keep the indices of non-blank lines, plus an end-of-text sentinel.
    all_indices = sequence(lit(0), size(lines))
    return evaluate_once(
        F.filter(
            all_indices, lambda index: coalesce(has_word(get(lines, index)), lit(True))
        ),
        join_retained_lines,
    )
