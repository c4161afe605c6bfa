"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

Suffixes are partitioned by content, so any two that share their first ``min_bytes`` bytes (their *window*) are sorted
by the same task:

1. Each window selects an *anchor*, a substring half its length, using a hash minimizer over its own content.
   Consecutive windows with the same anchor are grouped into one *segment* of the text.
2. Windows with a unique anchor cannot repeat and are filtered out. The remaining segments are deduplicated and counted.
3. Segments are shuffled by anchor. Each task builds suffix arrays with the difference-cover algorithm and compares the
   prefixes of adjacent suffixes.
4. Segments with a skewed anchor are recursively repartitioned by longer anchors, up to the full window, so suffix
   array size stays bounded however common a passage is.

Hashes are used only for partitioning, with one exception: two segments are assumed equal if the 64-bit hashes of both
their anchors and their contents match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    inline,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_digest

from reelrank.arrays import runs, register_pickle_by_value
from reelrank.llm.corpus import (
    join_by_key,
    assign_document_keys,
    materialize_to_scratch,
    materialize_and_clean_up,
    text_or_empty,
    with_struct_fields,
)
from reelrank.llm.difference_cover import find_repeated_windows
from reelrank.llm.expressions import evaluate_once
from reelrank.llm.ordering import merge_spans
from reelrank.llm.workers import (
    make_struct_array,
    to_list,
    unpack_binary_column,
    rebatch_by_key,
)
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]
_GRAM_BYTES = 8
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 16
_MAX_WINDOW_BYTES = 100_000
_MAX_SHARD_BYTES = 1 << 19


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, *, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeated substring of at least ``min_bytes`` bytes.

    Matching uses the original UTF-8 bytes, before any removal. A repeat may occur within one document and may overlap
    itself, but never crosses a document boundary. Adds ``n_bytes`` (the original size), ``spans`` (the ``start`` and
    ``end`` of each maximal removed range) and ``kept_bytes`` (the remaining bytes). ``text`` is replaced with the
    remaining bytes, dropping any partially removed characters. ``shard_bytes`` controls suffix array size and does not
    affect the result.

    Null and short texts are unchanged. Duplicate rows count as repeats regardless of their ids, including null ids.
    Existing output columns are overwritten, and empty input produces empty output.
    """
    if (
        not _GRAM_BYTES <= min_bytes <= _MAX_WINDOW_BYTES
        or not 1 <= shard_bytes <= _MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"min_bytes must be {_GRAM_BYTES} to {_MAX_WINDOW_BYTES}, and shard_bytes 1 to {_MAX_SHARD_BYTES}"
        )
    keyed_docs = assign_document_keys(docs)
    texts = keyed_docs.selectExpr("key", "binary(text) AS data", "1L AS copies")
    repeated_spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes, shard_bytes)
    )

    text = text_or_empty("row.text")
    deduplicated = arrow_udf(_remove_spans, "data binary, text string")(
        when(isnotnull("spans"), text), "spans"
    )
    result = struct(
        coalesce("cut.text", "row.text").alias("text"),
        octet_length(text).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce("cut.data", text.cast("binary")).alias("kept_bytes"),
    )
    return with_struct_fields(
        join_by_key(keyed_docs, repeated_spans, "left").withColumn("cut", deduplicated),
        result,
        keep="row.*",
    )


def _find_repeated_spans(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    window_runs = _find_repeated_window_runs(
        texts, width, min(width // 2, width - _GRAM_BYTES), shard_bytes
    )
    return merge_spans(
        window_runs.selectExpr("key", "first AS start", f"last + {width} AS end")
    )


def _find_repeated_window_runs(
    texts: DataFrame, width: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return non-overlapping runs of repeated windows as a text ``key`` and the ``first`` and ``last`` start offsets.

    Anchors are ``width - slack`` bytes long. The ``copies`` column gives each text's number of occurrences.
    """
    spark = texts.sparkSession
    positions = materialize_and_clean_up(
        spark, lambda: _find_shared_anchor_positions(texts, width, slack)
    )
    segments = materialize_to_scratch(
        _deduplicate_segments(positions, texts, shard_bytes)
    )

    partitioned = segments.filter("NOT is_crowded").repartition(
        get_shuffle_partitions(spark), "anchor"
    )
    repeats = partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_find_repeats_by_shard, width, shard_bytes),
        "anchor long, digest long, first int, last int",
    )
    if not (skewed_segments := segments.filter("is_crowded")).isEmpty():
        skewed_segments = materialize_to_scratch(
            skewed_segments.withColumn("key", monotonically_increasing_id())
        )
        skewed_repeats = _find_repeated_window_runs(
            skewed_segments, width, slack // 16, shard_bytes
        )
        repeats = repeats.unionByName(
            skewed_repeats.join(skewed_segments, "key").select(repeats.columns)
        )
    return positions.join(repeats, _SEGMENT_KEY_COLUMNS).selectExpr(
        "key", "start + first AS first", "start + last AS last"
    )


def _find_shared_anchor_positions(
    texts: DataFrame, width: int, slack: int
) -> DataFrame:
    schema = "key long, copies long, start int, length int, anchor long, digest long"
    positions = materialize_to_scratch(
        texts.select("key", "copies", "data").mapInArrow(
            partial(_find_segments, width, slack), schema
        )
    )
    shared_anchors = (
        positions.groupBy("anchor").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    return positions.join(prepare_for_skew_join(shared_anchors), "anchor", "left_semi")


def _deduplicate_segments(
    positions: DataFrame, texts: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return distinct segments with their ``data``, total ``copies`` and an ``is_crowded`` flag for skewed anchors."""
    # These first() aggregates all take their values from the same row.
    position_aggs = (first(name).alias(name) for name in ("key", "start", "length"))
    distinct = materialize_to_scratch(
        positions.groupBy(_SEGMENT_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), *position_aggs
        )
    )
    anchor_skew = distinct.groupBy("anchor").agg(
        expr(f"count(*) > 1 AND sum(length) > {shard_bytes} AS is_crowded")
    )
    flagged = distinct.join(
        prepare_for_skew_join(anchor_skew.filter("is_crowded")), "anchor", "left"
    ).fillna({"is_crowded": False})
    segments_by_key = flagged.groupBy("key").agg(
        collect_list(struct(*flagged.drop("key").columns)).alias("wanted")
    )

    def add_segment_data(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "data", substring(data, segment["start"] + 1, segment["length"])
            ),
        )

    # Spark copies a binary column on every access, so evaluate it only once.
    segments = join_by_key(texts.select("key", "data"), segments_by_key).select(
        inline(evaluate_once(col("data"), add_segment_data))
    )
    return segments.drop("start", "length")


def _find_segments(
    width: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, starts, lengths, anchors, digests = [], [], [], [], []
        for row_index, data in enumerate(to_list(batch["data"])):
            for offset in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
                chunk = data[offset : offset + _WINDOW_BATCH_SIZE + width - 1]
                anchor_starts = _find_anchor_starts(chunk, width, slack)
                segment_starts, n_windows = runs(anchor_starts)
                segment_ends = segment_starts + n_windows + width - 1
                row_indices.append(np.full(len(segment_starts), row_index))
                starts.append(segment_starts + offset)
                lengths.append(segment_ends - segment_starts)
                anchors.append(
                    _hash_slices(
                        chunk,
                        anchor_starts[segment_starts],
                        anchor_starts[segment_starts] + (width - slack),
                    )
                )
                digests.append(_hash_slices(chunk, segment_starts, segment_ends))
        if row_indices:
            source_rows = batch.select(["key", "copies"]).take(
                np.concatenate(row_indices)
            )
            extents = (
                np.concatenate(values).astype(np.int32) for values in (starts, lengths)
            )
            hashes = (
                np.frombuffer(b"".join(values), np.int64)
                for values in (anchors, digests)
            )
            names = ["key", "copies", "start", "length", "anchor", "digest"]
            yield pa.record_batch([*source_rows.columns, *extents, *hashes], names)


def _find_anchor_starts(data: bytes, width: int, slack: int) -> np.ndarray:
    """Return the offset of the lowest n-gram hash in each window's first ``slack + 1`` positions, leftmost on ties."""
    n_grams = len(data) - width + 1 + slack
    hashes = np.ndarray(n_grams, "<u8", data, strides=(1,)) * _GRAM_HASH_MULTIPLIER
    minimizers = hashes >> 32 << 32 | np.arange(n_grams, dtype=np.uint64)
    lookahead = 0
    while lookahead < slack:
        step = min(lookahead + 1, slack - lookahead)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        lookahead += step
    return minimizers.astype(np.uint32)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(
        [
            xxh3_64_digest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )


def _find_repeats_by_shard(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows using one suffix array per shard of anchors. Segments must be sorted by anchor."""
    for batch in rebatch_by_key(batches, "anchor"):
        group_starts, _ = runs(batch["anchor"].to_numpy())
        shard_starts, _ = runs(
            unpack_binary_column(batch["data"])[1][group_starts] // shard_bytes
        )
        for low, high in pairwise([*group_starts[shard_starts].tolist(), len(batch)]):
            shard = batch[low:high]
            data, offsets = unpack_binary_column(shard["data"])
            window_starts = find_repeated_windows(
                data, offsets, shard["copies"].to_numpy(), width
            )
            run_starts, n_windows = runs(window_starts - np.arange(len(window_starts)))
            segment_indices = (
                np.searchsorted(offsets, window_starts[run_starts], side="right") - 1
            )
            relative_starts = (
                window_starts[run_starts] - offsets[segment_indices]
            ).astype(np.int32)
            repeats = (
                shard.select(_SEGMENT_KEY_COLUMNS)
                .take(segment_indices)
                .append_column("first", pa.array(relative_starts))
            )
            yield repeats.append_column(
                "last", pa.array(relative_starts + n_windows.astype(np.int32) - 1)
            )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_data = [None] * len(texts)
    cleaned_texts = [None] * len(texts)
    for row_index, (data, row_spans) in enumerate(
        zip(to_list(texts.cast(pa.binary())), spans.to_pylist())
    ):
        if row_spans:
            boundaries = [
                0,
                *(span[field] for span in row_spans for field in ("start", "end")),
                len(data),
            ]
            fragments = [
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            cleaned_data[row_index] = b"".join(fragments)
            cleaned_texts[row_index] = "".join(
                fragment.decode(errors="ignore") for fragment in fragments
            )
    return make_struct_array(
        data=pa.array(cleaned_data, pa.binary()),
        text=pa.array(cleaned_texts, pa.string()),
    )
