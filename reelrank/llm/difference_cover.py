"""DC3 suffix array construction with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.arrays import register_pickle_by_value

register_pickle_by_value(__name__)

# Three symbols or ranks are packed into one 64-bit sort key.
_SYMBOL_BITS = 21
_COMPARED_BYTES = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Symbols must be positive, and both their values and the input length must be below 2**21.
    """
    n = len(symbols)
    if max(n, int(symbols.max(initial=0))) >> _SYMBOL_BITS:
        raise ValueError(
            f"The symbols and their number must be below {1 << _SYMBOL_BITS}"
        )
    if n <= 1:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    n_mod0 = (n + 2) // 3

    # Sort and rank the triples at the sampled positions. Recurse if the ranks are not unique.
    sample = np.concatenate([np.arange(1, 3 * n_mod0, 3), np.arange(2, n, 3)])
    pairs = text[:-2] << 2 * _SYMBOL_BITS | text[1:-1] << _SYMBOL_BITS
    triples = (pairs | text[2:])[sample]
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge step: any two suffixes both reach sampled positions within two symbols, where ranks break the tie.
    one_symbol_keys = text[:-1] << _SYMBOL_BITS | ranks[1:]
    two_symbol_keys = pairs | ranks[2:]
    mod0_suffixes = 3 * np.argsort(one_symbol_keys[:n:3])
    in_bounds = sample < n
    merge_positions = np.arange(n_mod0)
    for keys, residue_mask in (
        (one_symbol_keys, order < n_mod0),
        (two_symbol_keys, order >= n_mod0),
    ):
        merge_positions += np.searchsorted(
            keys[sample[residue_mask & in_bounds]], keys[mod0_suffixes]
        )
    merged = np.full(n, -1)
    merged[merge_positions] = mod0_suffixes
    merged[merged < 0] = sample[in_bounds]
    return merged


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start offsets of ``width``-byte windows that occur at least twice in the concatenated texts.

    Each text is weighted by its entry in ``copy_counts``. Windows never cross text boundaries.
    """
    n_texts = len(copy_counts)
    symbols = np.insert(
        data.astype(np.int64) + 1, offsets[1:], 257 + np.arange(n_texts)
    )
    suffixes = build_suffix_array(symbols)
    text_indices = np.repeat(np.arange(n_texts, dtype=np.int32), np.diff(offsets) + 1)[
        suffixes
    ]
    has_full_window = suffixes - text_indices + width <= offsets[text_indices + 1]
    starts = (suffixes - text_indices)[has_full_window]
    text_indices = text_indices[has_full_window]

    # Suffixes with a common prefix are adjacent in the suffix array.
    is_group_start = np.ones(len(starts), bool)
    batch_size = _COMPARED_BYTES // width + 1
    for batch_start in range(1, len(starts), batch_size):
        prefixes = sliding_window_view(data, width)[
            starts[batch_start - 1 : batch_start + batch_size]
        ]
        is_group_start[batch_start : batch_start + batch_size] = (
            prefixes[1:] != prefixes[:-1]
        ).any(axis=1)
    group_ids = np.cumsum(is_group_start)
    return np.sort(
        starts[np.bincount(group_ids, copy_counts[text_indices])[group_ids] > 1]
    )
