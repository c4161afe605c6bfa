"""Token ID column expressions for byte-level BPE tokenizers in the ``tokenizers`` library's JSON format.

The IDs match the library's output with ``add_special_tokens=False``. Passing whole texts to the library would
normalise, split and merge every occurrence of a word. This module instead deduplicates the words in each batch and
vectorizes the BPE merges across them.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.vocabularies import read_vocabulary
from reelrank.llm.workers import (
    WorkerSingleton,
    CachedWordMapper,
    lengths_to_offsets,
    pack_binary_column,
    to_list,
    unpack_binary_column,
)

register_pickle_by_value(__name__)

# Normaliser and pre-tokenizer configs that lowercase and drop whitespace, so words can be tokenized independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Code points below the combining marks are already in NFC, and their letters are stable across Unicode versions.
_NON_LATIN_PATTERN = "[^\x00-\u02ff]"
_MAX_VECTORIZED_LENGTH = 48


class Tokenizer:
    """A tokenizer loaded from a JSON file for use in column expressions."""

    def __init__(self, spark: SparkSession, file: str = "word_bpe_49k.json"):
        self.definition = read_vocabulary(spark, file)
        spec = _parse_and_validate_spec(self.definition)
        self.n_ids = 1 + max(
            [
                *spec["model"]["vocab"].values(),
                *(token["id"] for token in spec["added_tokens"]),
            ]
        )
        self._bpe = WorkerSingleton(spark, Bpe, self.definition)

    def ids(self, text: Column, end_id: int | None = None, width: int = 4) -> Column:
        """Encode text as little-endian unsigned token IDs of ``width`` bytes each, appending ``end_id`` if given."""
        if max(self.n_ids - 1, end_id or 0) >> 8 * width:
            raise ValueError(f"The ids do not fit into {width} bytes")
        bpe = self._bpe

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            ids, offsets = bpe.get().encode(texts)
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            return pack_binary_column(ids.astype(f"<u{width}", copy=False), offsets)

        return token_ids(text)


def _parse_and_validate_spec(definition: str) -> dict:
    spec = json.loads(definition)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if (
        model.get("type", "BPE") != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or (spec["normalizer"] and any(token["normalized"] for token in added_tokens))
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return spec


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


class Bpe:
    """BPE encoder that converts texts to words, pre-tokens and token IDs. Words and pre-tokens are UTF-8 bytes."""

    def __init__(self, definition: str):
        spec = _parse_and_validate_spec(definition)
        self._library = tokenizers.Tokenizer.from_str(definition)
        normalizer = spec["normalizer"] or {}
        pre_tokenizer = spec["pre_tokenizer"]
        self._by_word = (
            normalizer.get("normalizers"),
            pre_tokenizer.get("pretokenizers"),
        ) == (
            _WORD_NORMALIZERS,
            _WORD_PRE_TOKENIZERS,
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        special_re = "|".join(
            re.escape(token.decode())
            for token in sorted(self._specials, key=len, reverse=True)
        )
        self._around_specials = re.compile(f"({special_re or '(?!)'})").split
        self._is_unusual = re.compile(
            f"{_NON_LATIN_PATTERN}|{special_re or '(?!)'}" if self._by_word else ""
        ).search
        self._split_word = regex.compile(_WORD_PATTERN).findall

        self._ids = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._letters = _build_byte_alphabet()
        self._bytes = {ord(char): byte for byte, char in enumerate(self._letters)}
        self._inner = np.array([self._ids[char] for char in self._letters], np.int32)
        self._final = np.array(
            [self._ids[char + self._word_end] for char in self._letters], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [
                self._ids[left] * len(self._ids) + self._ids[right]
                for left, right in merges
            ]
        )
        self._merged = np.array(
            [self._ids[left + right] for left, right in merges], np.int32
        )
        self._word_ids = CachedWordMapper(self._encode_words, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flattened token IDs with per-text offsets."""
        words, word_offsets = self.words(texts)
        ids, offsets = unpack_binary_column(self._word_ids.map(words), np.int32)
        return ids, offsets[word_offsets]

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently tokenizable segments and return them with per-text offsets."""
        texts = texts.fill_null("")
        if not self._by_word:
            return texts, np.arange(len(texts) + 1)
        words = pc.ascii_split_whitespace(texts)
        return words.flatten(), lengths_to_offsets(words.value_lengths().to_numpy())

    def pre_tokens(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Return the flattened pre-tokens and special tokens with per-word offsets."""
        word_pieces = [self._split(word.decode(errors="replace")) for word in words]
        return list(chain.from_iterable(word_pieces)), lengths_to_offsets(
            list(map(len, word_pieces))
        )

    def word_final_tokens(self) -> list[bytes]:
        """Return the vocabulary tokens that can end a pre-token."""
        tokens = (
            token.removesuffix(self._word_end)
            for token in self._ids
            if token.endswith(self._word_end)
        )
        return [self._to_bytes(token) for token in tokens if token] + list(
            self._specials
        )

    def merge(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token IDs with the offsets of each pre-token."""
        column = pa.array(pre_tokens, pa.binary())
        data, offsets = unpack_binary_column(column)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        is_special = pc.is_in(
            column, pa.array(list(self._specials), pa.binary())
        ).to_numpy(zero_copy_only=False)
        needs_fallback = is_special | (lengths > _MAX_VECTORIZED_LENGTH)

        ids = self._merge_side_by_side(
            symbols, starts[~needs_fallback], lengths[~needs_fallback]
        )
        for index in np.flatnonzero(needs_fallback):
            fallback_ids = self._merge_one(pre_tokens[index])
            ids[starts[index] : starts[index] + len(fallback_ids)] = fallback_ids
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets]

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run vectorized BPE merges, returning each pre-token's IDs at its start offset and -1 elsewhere.

        Pre-tokens with the same number of remaining symbols are stacked into a matrix. Each row merges its
        lowest-ranked pair (leftmost on ties) and carries over to the next matrix, which is one column narrower.
        """
        ids = np.full(len(symbols), -1, np.int32)
        max_length = lengths.max(initial=0)
        row_starts = starts[:0]
        rows = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.concatenate(
                [rows, symbols[new_starts[:, None] + np.arange(width)]]
            )
            pairs = rows[:, :-1].astype(np.int64) * len(self._ids) + rows[:, 1:]
            ranks = np.full(rows.shape, -1, np.int32)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Compare as unsigned so that pairs with no merge rule (-1) rank last.
            merge_pos = ranks.view(np.uint32).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), merge_pos]
            done = rank < 0
            ids[row_starts[done, None] + np.arange(width)] = rows[done]
            row_starts = row_starts[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            rank = rank[~done]
            rows = np.where(
                np.arange(width - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged[rank]
        return ids

    def _merge_one(self, pre_token: bytes) -> list[int]:
        if pre_token in self._specials:
            return [self._specials[pre_token]]
        chars = pre_token.decode("latin-1").translate(self._letters)
        return [token.id for token in self._library.model.tokenize(chars)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        pre_tokens, word_offsets = self.pre_tokens(words)
        ids, offsets = self.merge(pre_tokens)
        return to_list(pack_binary_column(ids, offsets[word_offsets]))

    def _split(self, word: str) -> list[bytes]:
        if not self._is_unusual(word):
            word = word.lower()
            return (
                [word.encode()]
                if word.isalpha()
                else [piece.encode() for piece in self._split_word(word)]
            )
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pieces = []
        for index, part in enumerate(self._around_specials(word)):
            if index % 2:
                pieces.append(part.encode())
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pieces += [
                    self._to_bytes(chars)
                    for chars, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces

    def _to_bytes(self, chars: str) -> bytes:
        return chars.translate(self._bytes).encode("latin-1")
