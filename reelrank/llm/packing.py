"""Pack documents into fixed-length training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021). The packing plan uses only
the histogram of chunk lengths, so its cost is independent of corpus size. Chunks are then assigned to slots in the plan
by their rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from reelrank.llm.corpus import assign_document_keys, materialize_to_scratch
from reelrank.llm.expressions import evaluate_once
from reelrank.llm.ordering import with_running_total
from reelrank.llm.tokenizer import Tokenizer
from reelrank.session import BROADCAST_ROWS, get_shuffle_partitions
from reelrank.sources.storage import create_small_df

_ID_BYTES = 4


class SlotRange(NamedTuple):
    """Slots at ``offset`` in ``n`` consecutive sequences, for ``n`` consecutively ranked chunks of the same length."""

    slot_length: int
    first_rank: int
    n: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, sequence_length: int = 4096, eos_id: int = 2
) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and assigned ``sequence_id`` and ``offset``.

    Every token belongs to exactly one chunk. Null or empty text yields only the EOS token, and long text is split into
    multiple chunks. Duplicate rows or document ids are packed once per row. Other input columns are dropped.
    """
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, sequence_length, eos_id), sequence_length
    )


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, sequence_length: int = 4096, eos_id: int = 2
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``sequence_length``.

    Each chunk holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``. They are stored in
    ``ids`` as 32-bit little-endian integers.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be positive, got {sequence_length}")

    def split_into_chunks(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / _ID_BYTES).cast("long")

        def build_chunk(start: Column) -> Column:
            token_ids = substring(
                ids, (start * _ID_BYTES + 1).cast("int"), sequence_length * _ID_BYTES
            )
            length = least(n_tokens - start, lit(sequence_length))
            return struct(
                start.alias("start"),
                length.alias("length"),
                token_ids.alias("ids"),
                n_tokens.alias("doc_tokens"),
            )

        return transform(
            sequence(lit(0), n_tokens - 1, lit(sequence_length)), build_chunk
        )

    tokenized = assign_document_keys(docs).select(
        "key", "doc_id", tokenizer.ids(col("text"), eos_id).alias("all_ids")
    )
    return tokenized.select(
        "key", "doc_id", inline(evaluate_once(col("all_ids"), split_into_chunks))
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int = 4096
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and ``offset``, both zero-based with no gaps.

    The assignment depends only on ``key``, ``start`` and ``length``, so it is independent of input partitioning.
    """
    spark = chunks.sparkSession
    chunks = materialize_to_scratch(chunks)
    plan = list(
        plan_slots(dict(chunks.groupBy("length").count().collect()), sequence_length)
    )
    slots = create_small_df(
        spark, plan, ", ".join(f"`{name}` long" for name in SlotRange._fields)
    )
    if len(plan) <= BROADCAST_ROWS.of(spark):
        slots = broadcast(slots)

    # Salt to handle skew: most chunks may share one length, especially the full sequence length.
    salt = pmod(xxhash64("key", "start"), lit(get_shuffle_partitions(spark)))
    ranked = with_running_total(
        chunks, "rank", lit(1), "length", salt, struct("key", "start")
    )
    slot_index = col("rank") - col("first_rank")
    assigned_chunks = ranked.join(
        slots,
        (col("length") == col("slot_length"))
        & (slot_index >= 0)
        & (slot_index < col("n")),
    )
    return assigned_chunks.select(
        *chunks.drop("key").columns,
        (col("first_sequence") + slot_index).alias("sequence_id"),
        "offset",
    )


def plan_slots(
    histogram: Mapping[int, int], sequence_length: int
) -> Iterator[SlotRange]:
    """Assign chunk lengths, longest first, to the shortest existing packs, creating new packs when none fit.

    Packs with the same pattern of lengths are tracked as one group with consecutive sequence ids. If there are too few
    chunks of a length for every pack in a group, the group is split in two.
    """
    if any(not 0 < length <= sequence_length for length in histogram):
        raise ValueError(
            f"Every piece must have between 1 and {sequence_length} tokens"
        )
    pack_heap: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            if pack_heap and pack_heap[0][0] + length <= sequence_length:
                pack_length, first_sequence, n_packs = heapq.heappop(pack_heap)
            else:
                pack_length = 0
                first_sequence = n_sequences
                n_packs = -((rank - n_chunks) // (sequence_length // length))
                n_sequences += n_packs
            n_assigned = min(n_packs, n_chunks - rank)
            yield SlotRange(length, rank, n_assigned, first_sequence, pack_length)
            rank += n_assigned
            heapq.heappush(
                pack_heap, (pack_length + length, first_sequence, n_assigned)
            )
            if n_assigned < n_packs:
                heapq.heappush(
                    pack_heap,
                    (pack_length, first_sequence + n_assigned, n_packs - n_assigned),
                )


def assemble_sequences(
    assigned_chunks: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and the ``doc_ids`` and ``offsets`` for an attention mask."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        sequence_length * _ID_BYTES,
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
