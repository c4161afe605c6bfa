"""A canonical, length-limited Huffman code for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from reelrank.arrays import positions_within_runs, register_pickle_by_value
from reelrank.llm.workers import lengths_to_offsets

register_pickle_by_value(__name__)

# A code must fit in the decoder's 32-bit window regardless of its starting bit offset within a byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths for ``counts``, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and enough for {len(used_ids)} ids, got {max_bits}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[:-1:2]] + weights[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Codes are ordered by length, then by token id.

    Each document is encoded as one MSB-first bitstream, padded to a byte boundary. Checkpoints record the bit offset of
    every ``block_tokens``-th token, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self._lengths = lengths
        self._block_tokens = block_tokens
        self._table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._table_bits - lengths[self._in_order].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in 64 bits."""
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._table_bits)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_table_bits`` bits to the token id whose code is their prefix."""
        return np.repeat(self._in_order.astype(np.uint32), self._spans)

    def encode(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode concatenated documents into bytes and checkpoints, each followed by its per-document offsets."""
        n_tokens = np.diff(doc_offsets)
        bit_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[doc_offsets]) + 7) // 8)
        doc_indices, block_starts = self._blocks(n_tokens)
        checkpoints = (
            bit_offsets[doc_offsets[doc_indices] + block_starts]
            - bit_offsets[doc_offsets[doc_indices]]
        )

        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[doc_offsets[:-1]], n_tokens
        )
        # Each buffer accumulates the codes that start in one 32-bit word. Overflow bits carry into the next word.
        bit_buffers = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            bit_buffers,
            bit_offsets >> 5,
            self._codes[ids] >> (bit_offsets.astype(np.uint8) & 31),
        )
        words = (bit_buffers >> 32).astype(np.uint32)
        words[1:] |= bit_buffers[:-1].astype(np.uint32)
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return (
            data,
            byte_offsets,
            checkpoints,
            np.searchsorted(doc_indices, np.arange(len(doc_offsets))),
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        n_tokens: np.ndarray,
    ) -> np.ndarray:
        """Decode concatenated documents into token ids, vectorized across blocks with one table lookup per token."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        doc_indices, block_starts = self._blocks(n_tokens)
        block_sizes = np.minimum(
            n_tokens[doc_indices] - block_starts, self._block_tokens
        )
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = (8 * byte_offsets[doc_indices] + checkpoints)[longest_first]
        output_offsets = (lengths_to_offsets(n_tokens)[doc_indices] + block_starts)[
            longest_first
        ]

        ids = np.empty(n_tokens.sum(), "<u4")
        for step, n_active in enumerate(
            len(block_sizes) - np.cumsum(np.bincount(block_sizes))[:-1]
        ):
            bit_offsets = bit_offsets[:n_active]
            decoded_ids = self._table[
                (lookahead[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32))
                >> (32 - self._table_bits)
            ]
            ids[output_offsets[:n_active] + step] = decoded_ids
            bit_offsets += self._lengths[decoded_ids]
        return ids

    def _blocks(self, n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and its starting token offset within that document."""
        n_blocks = -(-n_tokens // self._block_tokens)
        return (
            np.repeat(np.arange(len(n_tokens)), n_blocks),
            positions_within_runs(n_blocks) * self._block_tokens,
        )
