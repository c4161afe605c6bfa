"""Byte-level BPE using dynamic programming over prefixes. Produces the same token ids as ``tiktoken``.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
So among the tokens that are suffixes of a given prefix, exactly one is compatible with the last token of the preceding
bytes. Storing that token for every prefix lets us encode any prefix by backtracking, and appending a byte adds only
one table entry.

Token ids are stored in binary columns as little-endian uint32 values, which Spark copies in bulk. All operations are
row-wise with no shuffle, so document ids and duplicate rows have no effect. Existing output columns are overwritten.
"""

from __future__ import annotations

import base64
import struct
import sys
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit
from tokenizers import Regex, normalizers

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.corpus import text_or_empty, with_struct_fields
from reelrank.llm.vocabularies import read_vocabulary
from reelrank.llm.workers import (
    BoundedCache,
    WorkerSingleton,
    CachedWordMapper,
    concat_binary_rows,
    pack_binary_column,
    make_struct_array,
    unpack_binary_column,
)

register_pickle_by_value(__name__)

# Pre-tokenizer regex of the public 50k byte-level vocabularies: contractions, words, numbers, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_START = -1


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a rank file with one Base64-encoded token and its rank per line."""

    def __init__(self, spark: SparkSession, file: str = "byte_bpe_50k.tiktoken"):
        self._coder = WorkerSingleton(spark, BatchCodec, read_vocabulary(spark, file))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each full text and add ``ids`` and ``n_tokens`` columns. Null or empty text yields no tokens.

        Special tokens are not recognized and are encoded as ordinary text.
        """
        codec = self._coder

        @arrow_udf("binary")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return codec.get().encode(texts)

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference to the ids.
        with_ids = docs.withColumn(
            "ids", encode_udf.asNondeterministic()(text_or_empty())
        )
        return with_ids.withColumn("n_tokens", _token_count())

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Null is treated as empty; unknown ids raise an error."""
        codec = self._coder

        @arrow_udf("binary")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return codec.get().decode(ids)

        return df.withColumn("decoded", decode_udf("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Equivalent to :meth:`encode` then :meth:`decode`, but uses one Python worker per task instead of two."""
        codec = self._coder

        @arrow_udf("ids binary, decoded binary")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = codec.get().encode(texts)
            return make_struct_array(ids=ids, decoded=codec.get().decode(ids))

        return with_struct_fields(docs, round_trip_udf(text_or_empty())).withColumn(
            "n_tokens", _token_count()
        )

    def edit(
        self, df: DataFrame, start: Column, n_deleted: Column, inserted: Column
    ) -> DataFrame:
        """Update ``ids`` and ``n_tokens`` to reflect replacing ``n_deleted`` bytes at ``start`` with ``inserted``.

        Only the words around the edit are re-encoded, but the result matches a full re-encode. Both ends of the edit
        must fall on character boundaries. A ``start`` that is null or past the end means the end of the text; other
        nulls are treated as zero or empty.
        """
        codec = self._coder

        @arrow_udf("binary")
        def edit_udf(
            ids: pa.Array,
            starts: pa.Array,
            delete_counts: pa.Array,
            insertions: pa.Array,
        ) -> pa.Array:
            edits = zip(
                *(
                    column.to_pylist()
                    for column in (ids, starts, delete_counts, insertions)
                )
            )
            return pa.array([codec.get().edit(*edit) for edit in edits], pa.binary())

        ids = edit_udf(
            col("ids"),
            start.cast("long"),
            n_deleted.cast("long"),
            inserted.cast("binary"),
        )
        return df.withColumn("ids", ids).withColumn("n_tokens", _token_count())

    def append(self, df: DataFrame, suffix: Column) -> DataFrame:
        """Update ``ids`` and ``n_tokens`` to reflect appending ``suffix`` to the text."""
        return self.edit(df, lit(None), lit(0), suffix)


def _token_count() -> Column:
    return expr("octet_length(ids) div 4")


class PrefixTable:
    """Dynamic programming table that stores the last token of every prefix of the current pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()} | {_START: b""}
        # The automaton state is the longest suffix of the input that is also a prefix of some token.
        self._beginnings = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._state_of = {
            prefix: index << 8 for index, prefix in enumerate(self._beginnings)
        }
        self._steps, self._follows = BoundedCache(self._step), BoundedCache(
            self._can_follow
        )
        self._piece, self._states, self._last = b"", [self._state_of[b""]], [_START]

    def append(self, suffix: bytes) -> None:
        transitions = self._steps
        can_follow = self._follows
        states = self._states
        last_tokens = self._last
        state = states[-1]
        for byte in suffix:
            state, candidates = transitions[state | byte]
            for token, prev_index in candidates:
                if can_follow[last_tokens[prev_index] << 32 | token]:
                    last_tokens.append(token)
                    break
            states.append(state)
        self._piece += suffix

    def change_to(self, piece: bytes) -> None:
        """Switch to another pre-token, reusing the table entries for the common prefix."""
        min_length = min(len(piece), len(self._piece))
        diff_bits = int.from_bytes(piece[:min_length]) ^ int.from_bytes(
            self._piece[:min_length]
        )
        prefix_length = min_length - (diff_bits.bit_length() + 7) // 8
        del self._states[prefix_length + 1 :], self._last[prefix_length + 1 :]
        self._piece = piece[:prefix_length]
        self.append(piece[prefix_length:])

    def ids(self, end: int) -> list[int]:
        """Return the token ids that encode the first ``end`` bytes."""
        reversed_ids = []
        last_tokens = self._last
        tokens = self._tokens
        while end:
            reversed_ids.append(token := last_tokens[end])
            end -= len(tokens[token])
        return reversed_ids[::-1]

    def _step(self, state_and_byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Return the next state and a ``(rank, -length)`` pair for each token ending there, longest first."""
        context = self._beginnings[state_and_byte >> 8] + bytes([state_and_byte & 0xFF])
        suffixes = [context[start:] for start in range(len(context))]
        state = next(
            self._state_of[suffix] for suffix in suffixes if suffix in self._state_of
        )
        return state, tuple(
            (self._ranks[suffix], -len(suffix))
            for suffix in suffixes
            if suffix in self._ranks
        )

    def _can_follow(self, pair: int) -> bool:
        """Check whether merging two tokens' concatenated bytes, lowest rank first, reproduces the same tokens."""
        first = self._tokens[pair >> 32]
        second = self._tokens[pair & 0xFFFFFFFF]
        parts = [bytes([byte]) for byte in first + second]
        ranks = self._ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index] += parts.pop(index + 1)
        return parts == ([first, second] if first else [second])


class PreTokenizer:
    """Splits text into pre-tokens using the same Unicode tables as the tokenizer libraries.

    The ``regex`` module has newer tables, so letters and numbers that only it recognizes are treated as symbols.
    """

    def __init__(self):
        self._pattern = regex.compile(SPLIT_PATTERN)
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        alphanumeric = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
        self._too_new = frozenset(
            normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumeric)
        )
        self._as_symbols = dict.fromkeys(map(ord, self._too_new), "?")

    def split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._as_symbols))
        ]


class BatchCodec:
    """Worker-side encoder and decoder for batches of texts or token ids."""

    def __init__(self, definition: str):
        lines = (line.split() for line in definition.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._table = PrefixTable(self._ranks)
        self._split = PreTokenizer().split
        self._word_ids = CachedWordMapper(self._encode_words, pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = unpack_binary_column(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        return concat_binary_rows(
            self._word_ids.map(pack_binary_column(data, word_offsets)),
            np.searchsorted(word_offsets, text_offsets),
        )

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        ids, offsets = unpack_binary_column(packed_ids, "<u4")
        return concat_binary_rows(self._tokens.take(ids), offsets)

    def edit(
        self,
        packed_ids: bytes | None,
        start: int | None,
        n_deleted: int | None,
        inserted: bytes | None,
    ) -> bytes:
        ids = np.frombuffer(packed_ids or b"", "<u4")
        data, token_offsets = unpack_binary_column(self._tokens.take(ids))
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = min(start + max(n_deleted or 0, 0), len(data))
        # A word boundary depends on the next two bytes, so the left one must be at least two bytes before the edit.
        boundaries = _find_word_boundaries(data, np.array([0, len(data)]))[1:-1]
        low = boundaries[boundaries < start - 1].max(initial=0)
        high = boundaries[boundaries >= end].min(initial=len(data))
        (reencoded,) = self._encode_words(
            [data[low:start].tobytes() + (inserted or b"") + data[end:high].tobytes()]
        )
        token_start, token_end = np.searchsorted(token_offsets, [low, high])
        return ids[:token_start].tobytes() + reencoded + ids[token_end:].tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        pieces_per_word = [self._split(word.decode(errors="replace")) for word in words]
        # Sort so that consecutive pre-tokens share prefixes and can reuse prefix table entries.
        ids_by_piece = {
            piece: self._encode_piece(piece.encode())
            for piece in sorted(set(chain.from_iterable(pieces_per_word)))
        }
        return [
            b"".join(map(ids_by_piece.__getitem__, pieces))
            for pieces in pieces_per_word
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        # An in-vocabulary pre-token maps directly to its token, even if no merge sequence produces it.
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        self._table.change_to(piece)
        ids = self._table.ids(len(piece))
        return struct.pack(f"<{len(ids)}I", *ids)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no pre-token or regex lookahead crosses: text boundaries and spaces that start a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
