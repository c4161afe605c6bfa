"""Bottom-k sketches of word shingle sets, and all-pairs similarity search over a bounded number of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.workers import lengths_to_offsets

register_pickle_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_LIMIT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.
    A sketch holds the ``sketch_size`` smallest hashes of a set. The false-negative probability is below ``miss_chance``
    for a pair at the threshold, and drops sharply as similarity increases.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and min(self.shingle_words, self.sketch_size) > 0
            and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"Settings out of range: {self}")

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair, from the Chernoff bound on the sketch's sampling error."""
        threshold = min(self.percent / 100, 0.999)

        def log_tail_bound(estimate: float) -> float:
            return self.sketch_size * (
                estimate * math.log(threshold / estimate)
                + (1 - estimate) * math.log((1 - threshold) / (1 - estimate))
            )

        cutoffs = (step / 1000 for step in range(1, 10 * self.percent))
        return max(
            (
                cutoff
                for cutoff in cutoffs
                if log_tail_bound(cutoff) <= math.log(self.miss_chance)
            ),
            default=0.0,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Fewer than ``shingle_words`` words form a single shingle."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, max(len(words), 1))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        sorted_hashes = np.sort(hashes.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def links(
        self, texts: list[bytes], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between component ``labels`` that connects all similar texts.

        Texts with the same label are already connected.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array(list(map(len, shingle_sets)))
        is_candidate = np.triu(self._estimates(shingle_sets) >= self.least_estimate, 1)
        is_candidate &= 100 * np.minimum.outer(
            sizes, sizes
        ) >= self.percent * np.maximum.outer(sizes, sizes)
        if not is_candidate.any():
            return

        unique_hashes, inverse = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_ids = np.split(inverse, lengths_to_offsets(sizes)[1:-1])
        in_current_set = np.zeros(len(unique_hashes), bool)
        labels = labels.copy()
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i] & (labels != labels[i]))
            in_current_set[shingle_ids[i]] = True
            intersection_sizes = np.array(
                [np.count_nonzero(in_current_set[shingle_ids[j]]) for j in candidates],
                np.int64,
            )
            in_current_set[shingle_ids[i]] = False
            matches = candidates[
                100 * intersection_sizes
                >= self.percent * (sizes[i] + sizes[candidates] - intersection_sizes)
            ]
            for label in set(labels[matches].tolist()):
                yield int(labels[i]), label
                labels[labels == label] = labels[i]

    def _estimates(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the fraction of the union's sketch present in both sets.

        The union's sketch contains the hashes from both sketches up to the lower of their truncation cutoffs.
        """
        sketches = [hashes[: self.sketch_size] for hashes in shingle_sets]
        set_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, sketches)))
        _, hash_ids, hash_counts = np.unique(
            np.concatenate(sketches), return_inverse=True, return_counts=True
        )
        is_shared = hash_counts > 1
        incidence = np.zeros((is_shared.sum(), len(shingle_sets)), np.float32)
        incidence[
            (np.cumsum(is_shared) - 1)[hash_ids[is_shared[hash_ids]]],
            set_indices[is_shared[hash_ids]],
        ] = 1
        intersection_sizes = incidence.T @ incidence

        cutoffs = np.array(
            [
                sketch[-1] if len(sketch) < len(hashes) else _NO_LIMIT
                for sketch, hashes in zip(sketches, shingle_sets)
            ]
        )
        n_within_cutoff = np.array(
            [sketch.searchsorted(cutoffs, side="right") for sketch in sketches]
        )
        return intersection_sizes / (
            n_within_cutoff + n_within_cutoff.T - intersection_sizes
        )
