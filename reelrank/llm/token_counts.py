"""Count tokens without materializing token ids.

Most pre-tokens in natural text encode to a single token. Vocabulary membership alone does not guarantee this, because
the BPE merge order may never produce that token. Every vocabulary string is therefore encoded once before the job
starts. Pre-tokens known to encode to a single token are counted by lookup, and only the rest go through BPE merging.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.corpus import text_or_empty
from reelrank.llm.sentence_pieces import SentencePieceBpe, SentencePieceModel
from reelrank.llm.tokenizer import Bpe, Tokenizer
from reelrank.llm.workers import WorkerSingleton, CachedWordMapper, lengths_to_offsets

register_pickle_by_value(__name__)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer | SentencePieceModel
) -> DataFrame:
    """Add ``n_tokens`` (excluding BOS and EOS tokens) and ``n_bytes`` (UTF-8 length) for each text.

    Special token strings follow the underlying library: a JSON tokenizer treats them as special tokens, and a
    SentencePiece model as plain text. Null or empty text has no tokens. Counting is row-wise with no shuffle, so
    document ids and duplicate rows have no effect. Existing output columns are overwritten.
    """
    definition = tokenizer.definition
    if isinstance(tokenizer, SentencePieceModel):
        counter = WorkerSingleton(
            docs.sparkSession,
            SentencePieceCounter,
            definition,
            find_single_piece_strings(SentencePieceBpe(definition)),
        )
    else:
        counter = WorkerSingleton(
            docs.sparkSession,
            TokenCounter,
            definition,
            find_single_token_strings(Bpe(definition)),
        )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(counter.get().count(texts))

    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_tokens_udf(text_or_empty()),
        }
    )


def find_single_token_strings(bpe: Bpe) -> frozenset[bytes]:
    """Return the vocabulary strings that encode to exactly one token when they appear as a pre-token."""
    candidates = bpe.word_final_tokens()
    _, offsets = bpe.merge(candidates)
    return frozenset(compress(candidates, np.diff(offsets) == 1))


def find_single_piece_strings(bpe: SentencePieceBpe) -> frozenset[bytes]:
    """Like :func:`find_single_token_strings`, for SentencePiece. Control and byte piece names do not pass the check."""
    candidates = [piece.encode() for piece in bpe.pieces()]
    return frozenset(
        piece
        for piece, length in zip(candidates, bpe.merged_lengths(candidates))
        if length == 1
    )


class TokenCounter:
    def __init__(self, definition: str, single_token_strings: frozenset[bytes]):
        self._bpe = Bpe(definition)
        self._whole = single_token_strings
        self._word_counts = CachedWordMapper(self._count_words, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        words, text_offsets = self._bpe.words(texts)
        return _sum_segments(self._word_counts.map(words).to_numpy(), text_offsets)

    def _count_words(self, words: list[bytes]) -> list[int]:
        pre_tokens, word_offsets = self._bpe.pre_tokens(words)
        needs_merge = ~np.fromiter(
            map(self._whole.__contains__, pre_tokens), bool, len(pre_tokens)
        )
        _, offsets = self._bpe.merge(list(compress(pre_tokens, needs_merge.tolist())))
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_merge] = np.diff(offsets)
        return _sum_segments(counts, word_offsets).tolist()


class SentencePieceCounter:
    def __init__(self, definition: bytes, single_token_strings: frozenset[bytes]):
        self._bpe = SentencePieceBpe(definition)
        self._whole = single_token_strings
        self._pre_token_counts = CachedWordMapper(self._count_pre_tokens, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, text_offsets = self._bpe.pre_tokens(texts)
        return _sum_segments(
            self._pre_token_counts.map(pre_tokens).to_numpy(), text_offsets
        )

    def _count_pre_tokens(self, pre_tokens: list[bytes]) -> list[int]:
        merged_lengths = iter(
            self._bpe.merged_lengths(
                [text for text in pre_tokens if text not in self._whole]
            )
        )
        return [
            1 if text in self._whole else next(merged_lengths) for text in pre_tokens
        ]


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
