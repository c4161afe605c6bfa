"""Read and write Huffman-coded token id files.

A dataset is a directory with two entries:

``shards``
    Files that hold the documents in order when sorted by file name. Each record has ``doc_id``, ``start`` (its global
    token offset), ``n_tokens``, the encoded ``bits`` and per-block ``checkpoints``. Shards are stored as Parquet so
    that Spark can commit them safely on any file system and skip them when filtering on ``start``.
``code.json``
    The code length of each token id and the block size. It is written last, so it also serves as the success marker.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    substr,
)

from reelrank.arrays import flatten_list_column, register_pickle_by_value
from reelrank.functions.constants import array_literal
from reelrank.llm.corpus import (
    assign_document_keys,
    get_new_table_save_mode,
    materialize_to_scratch,
)
from reelrank.llm.huffman import HuffmanCode, compute_code_lengths
from reelrank.llm.ordering import MAX_RANGES, key_range_index, exclusive_running_sum
from reelrank.llm.tokenizer import Tokenizer
from reelrank.llm.workers import (
    lengths_to_offsets,
    pack_binary_column,
    make_struct_array,
    unpack_binary_column,
)
from reelrank.session import get_shuffle_partitions
from reelrank.sources import storage

register_pickle_by_value(__name__)

_SHARD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)
_MIN_SHARD_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    end_id: int = 2,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each row's token ids, terminated by ``end_id``, to a folder that must not already contain a dataset.

    A single Huffman code is built from corpus-wide token frequencies. Each row becomes one record regardless of text
    length, and null or empty text is encoded as just ``end_id``. Duplicate rows and document ids are preserved, and
    null document ids sort last. Empty input produces an empty dataset. Only the integer ``doc_id`` and ``text``
    columns are used.
    """
    spark = docs.sparkSession
    if min(block_tokens, shard_tokens) < 1:
        raise ValueError(
            f"block_tokens and shard_tokens must be positive, got {block_tokens} and {shard_tokens}"
        )
    mode = get_new_table_save_mode(spark, f"{folder}/shards")
    vocab_size = max(tokenizer.n_ids, end_id + 1)
    bytes_per_id = 2 if vocab_size <= 1 << 16 else 4

    with storage.scratch_scope(spark):
        tokenized = assign_document_keys(docs).select(
            "key",
            "doc_id",
            tokenizer.ids(col("text"), end_id, bytes_per_id).alias("ids"),
        )
        tokenized = materialize_to_scratch(
            tokenized.withColumn(
                "n_tokens", expr(f"octet_length(ids) div {bytes_per_id}")
            )
        )
        counts = _count_ids(tokenized, vocab_size, bytes_per_id)
        code_lengths = compute_code_lengths(counts, max_bits)

        target_parallelism = min(
            get_shuffle_partitions(spark), counts.sum() / _MIN_SHARD_TOKENS
        )
        n_shards = min(
            math.ceil(max(1, counts.sum() / shard_tokens, target_parallelism)),
            MAX_RANGES,
        )
        sharded = tokenized.withColumn("shard", key_range_index(tokenized, n_shards))
        shard_sizes = dict(sharded.groupBy("shard").sum("n_tokens").collect())
        shard_offsets = array_literal(
            [0, *accumulate(shard_sizes.get(shard, 0) for shard in range(n_shards))],
            "array<long>",
        )

        encoded = sharded.withColumn(
            "coded", _encode_ids(HuffmanCode(code_lengths, block_tokens), bytes_per_id)
        )
        start = shard_offsets[col("shard")] + exclusive_running_sum(
            "n_tokens", ["shard"], "key"
        )
        records = encoded.repartitionById(n_shards, "shard").select(
            col("doc_id").cast("long").alias("doc_id"),
            start.alias("start"),
            "n_tokens",
            "coded.*",
        )
        records.write.parquet(f"{folder}/shards", mode, compression="zstd")
    metadata = {"block_tokens": block_tokens, "lengths": code_lengths.tolist()}
    storage.write_text(spark, f"{folder}/code.json", json.dumps(metadata))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
    records, code_lengths, block_tokens = _open_token_dataset(spark, folder)
    ids = _decode_ids(
        HuffmanCode(code_lengths, block_tokens), col("checkpoints"), col("n_tokens")
    )
    return records.select("doc_id", "start", "n_tokens", ids.alias("ids"))


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Like :func:`read_token_files`, but read only the tokens at global offsets ``[start, stop)``.

    Documents are trimmed to the range, and only the blocks that overlap it are decoded.
    """
    records, code_lengths, block_tokens = _open_token_dataset(spark, folder)
    first_doc_start = (
        records.filter(col("start") <= start).agg(F.max("start")).first()[0] or 0
    )
    low = greatest(start - col("start"), lit(0))
    high = least(stop - col("start"), col("n_tokens"))
    first_block = floor(low / block_tokens)
    n_blocks = ceil(high / block_tokens) - first_block
    checkpoints = F.slice(
        "checkpoints", (first_block + 1).cast("int"), n_blocks.cast("int")
    )
    ids = _decode_ids(
        HuffmanCode(code_lengths, block_tokens),
        checkpoints,
        high - first_block * block_tokens,
    )
    return records.filter(
        col("start").between(first_doc_start, stop - 1) & (low < high)
    ).select(
        "doc_id",
        (col("start") + low).alias("start"),
        (high - low).alias("n_tokens"),
        substr(ids, (low % block_tokens * 4 + 1).cast("int")).alias("ids"),
    )


def _open_token_dataset(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, np.ndarray, int]:
    metadata = json.loads(storage.read_text(spark, f"{folder}/code.json"))
    records = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return records, np.array(metadata["lengths"], np.uint8), metadata["block_tokens"]


def _count_ids(tokenized: DataFrame, vocab_size: int, bytes_per_id: int) -> np.ndarray:
    """Count token frequencies. Each task emits one row per id, and the driver collects at most ``vocab_size`` rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            partial_counts += np.bincount(
                unpack_binary_column(batch["ids"], f"<u{bytes_per_id}")[0],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_ids(code: HuffmanCode, bytes_per_id: int) -> Column:
    @arrow_udf("checkpoints array<long>, bits binary")
    def encode_udf(packed_ids: pa.Array) -> pa.Array:
        data, byte_offsets, checkpoints, block_offsets = code.encode(
            *unpack_binary_column(packed_ids, f"<u{bytes_per_id}")
        )
        checkpoint_lists = pa.ListArray.from_arrays(
            block_offsets.astype(np.int32), checkpoints
        )
        return make_struct_array(
            checkpoints=checkpoint_lists, bits=pack_binary_column(data, byte_offsets)
        )

    return encode_udf("ids")


def _decode_ids(code: HuffmanCode, checkpoints: Column, n_tokens: Column) -> Column:
    @arrow_udf("binary")
    def decode_udf(
        bitstreams: pa.Array, checkpoint_lists: pa.Array, token_counts: pa.Array
    ) -> pa.Array:
        ids = code.decode(
            *unpack_binary_column(bitstreams),
            flatten_list_column(checkpoint_lists)[0],
            token_counts.to_numpy(),
        )
        return pack_binary_column(ids, lengths_to_offsets(token_counts.to_numpy()))

    return decode_udf("bits", checkpoints, n_tokens)
