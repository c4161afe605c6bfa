"""Pre-tokenization for SentencePiece BPE models, so that pre-tokens can be encoded independently.

SentencePiece has no pre-tokenizer: it replaces spaces with a word boundary marker and merges over the whole text. If no
piece contains the marker after another character, no merge can cross such a boundary, so splitting the text there does
not change the encoding.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.vocabularies import read_vocabulary_bytes
from reelrank.llm.workers import lengths_to_offsets, to_list

register_pickle_by_value(__name__)

_WORD_BOUNDARY_MARKER = "▁"
# Appending these protobuf bytes to a serialized model overrides its fields to disable normalization. They encode a
# normalizer_spec with an empty precompiled_charsmap and with add_dummy_prefix and remove_extra_whitespaces set to false.
_NO_NORMALIZER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class SentencePieceModel:
    """Loads a SentencePiece ``.model`` file, rejecting models whose pieces cross word boundaries."""

    def __init__(self, spark: SparkSession, file: str = "piece_bpe_32k.model"):
        self.definition = read_vocabulary_bytes(spark, file)
        pieces = SentencePieceBpe(self.definition).pieces()
        if _WORD_BOUNDARY_MARKER not in pieces or any(
            map(
                re.compile(
                    f" |[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}"
                ).search,
                pieces,
            )
        ):
            raise ValueError(
                f"{file} is not supported: its pieces must mark the start of a word and end with the word"
            )


class SentencePieceBpe:
    """Splits texts into pre-tokens and counts the tokens in each pre-token."""

    def __init__(self, definition: bytes):
        self._library = SentencePieceProcessor(model_proto=definition)
        self._merger = SentencePieceProcessor(model_proto=definition + _NO_NORMALIZER)

    def pieces(self) -> list[str]:
        return self._library.id_to_piece(list(range(len(self._library))))

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of normalized pre-tokens, some of them empty, and each text's offsets into it."""
        decoded = (
            data.decode(errors="replace")
            for data in to_list(texts.cast(pa.binary()).fill_null(b""))
        )
        normalized = map(self._library.normalize, decoded)
        # Normalized text contains no spaces, so a space is safe to use as the delimiter.
        delimited = [
            text.replace(_WORD_BOUNDARY_MARKER, f" {_WORD_BOUNDARY_MARKER}").replace(
                f"{_WORD_BOUNDARY_MARKER} ", _WORD_BOUNDARY_MARKER
            )
            for text in normalized
        ]
        pre_token_lists = pc.split_pattern(pa.array(delimited, pa.string()), " ")
        return pre_token_lists.flatten(), lengths_to_offsets(
            pre_token_lists.value_lengths().to_numpy()
        )

    def merged_lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each pre-token after BPE merging."""
        return [
            len(ids)
            for ids in self._merger.encode(
                [text.decode() for text in pre_tokens], num_threads=1
            )
        ]
