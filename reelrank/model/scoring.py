"""Task-local step of a vector search: find the top-k targets in one block for each query in another."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.arrays import (
    positions_within_runs,
    runs,
    register_pickle_by_value,
    to_matrix,
)

register_pickle_by_value(__name__)

MATCHES = "query_id long, rank int, target_id long, score double"

_SCORES_AT_ONCE = 1 << 20
_SCREENING_GROUPS = 128
# Sized so that the scores for one chunk of queries against one strip of targets fit in the CPU cache.
_STRIP_QUERIES = 256
_STRIP_TARGETS = 512
_FEWEST_STRIPS = 16
# Pruning first probes 1 / _PRUNING_STEPS of the targets, then splits the queries into at most _PRUNING_STEPS groups
# of at least _FEWEST_PRUNED queries each.
_PRUNING_STEPS, _FEWEST_PRUNED = 16, 256
# Skip pruning if the first queries cannot eliminate this fraction of the targets.
_LEAST_PRUNED_SHARE = 0.15


class VectorBlock(NamedTuple):
    """In-memory vectors, with ``ids`` in ascending order and one row of ``matrix`` per id."""

    ids: np.ndarray
    matrix: np.ndarray


def to_block(rows: pa.Table | pa.RecordBatch) -> VectorBlock:
    """Convert rows of ``id`` and ``features``, in any order, to a block sorted by id."""
    ids = rows["id"].to_numpy()
    return take(VectorBlock(ids, to_matrix(rows["features"])), np.argsort(ids))


def take(block: VectorBlock, rows: np.ndarray | slice) -> VectorBlock:
    return VectorBlock(block.ids[rows], block.matrix[rows])


def best_matches(
    queries: VectorBlock,
    targets: VectorBlock,
    k: int,
    excluded_pairs: tuple[np.ndarray, np.ndarray] | None = None,
    nearest: bool = False,
) -> pa.RecordBatch:
    """Return the top ``k`` targets for each query, omitting the (query id, target id) pairs in ``excluded_pairs``.

    The score is the dot product or, with ``nearest``, the negated squared distance. A float32 matrix multiplication
    only screens for candidates. These are rescored one dimension at a time, because matrix multiplication rounding may
    depend on a vector's position in its block, and identical vectors must get identical scores.
    """
    if not (len(queries.ids) and len(targets.ids) and k > 0):
        return _first_k(queries.ids[:0], targets.ids[:0], np.zeros(0), k)
    if excluded_pairs is not None:
        return _scan_top_k(queries, targets, k, excluded_pairs, nearest)
    targets = _drop_excess_duplicates(targets, k)
    groups = (
        [(queries, targets)] if nearest else _prune_targets_by_norm(queries, targets, k)
    )
    return pa.concat_batches(
        [_scan_top_k_chunked(*group, k, nearest) for group in groups]
    )


def _prune_targets_by_norm(
    queries: VectorBlock, targets: VectorBlock, k: int
) -> list[tuple[VectorBlock, VectorBlock]]:
    """Group the queries and pair each group with the targets whose norm could put them in one query's top ``k``.

    A dot product is at most the product of the two norms (Cauchy-Schwarz). Scoring the largest-norm targets first
    gives each query the threshold that the other targets must reach.
    """
    n_groups = min(len(queries.ids) // _FEWEST_PRUNED, _PRUNING_STEPS)
    n_probes = len(targets.ids) // _PRUNING_STEPS
    if not n_groups or n_probes < max(k, _SCREENING_GROUPS):
        return [(queries, targets)]
    scaled_queries, scaled_targets = _normalize_for_screening(
        queries.matrix, targets.matrix, nearest=False
    )
    norms = np.linalg.norm(scaled_targets, axis=1)
    probes = scaled_targets[np.argsort(norms)[-n_probes:]]
    batch_size = max(1, _SCORES_AT_ONCE // n_probes)
    if np.median(
        _kth_score_lower_bound(scaled_queries[:_FEWEST_PRUNED] @ probes.T, k)
    ) <= np.quantile(norms, _LEAST_PRUNED_SHARE):
        return [(queries, targets)]
    thresholds = np.concatenate(
        [
            _kth_score_lower_bound(scaled_queries[i : i + batch_size] @ probes.T, k)
            for i in range(0, len(scaled_queries), batch_size)
        ]
    )
    return [
        (
            take(queries, np.sort(group)),
            take(
                targets,
                norms >= thresholds[group[0]] - _rounding_tolerance(scaled_queries),
            ),
        )
        for group in np.array_split(np.argsort(thresholds), n_groups)
    ]


def _rounding_tolerance(vectors: np.ndarray) -> float:
    """Return an upper bound on the combined error of two float32 dot products of vectors with norm at most 1."""
    return 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps


def _scan_top_k(
    queries: VectorBlock,
    targets: VectorBlock,
    k: int,
    excluded_pairs: tuple[np.ndarray, ...],
    nearest: bool,
) -> pa.RecordBatch:
    excluded_rows, excluded_columns = _to_matrix_indices(
        queries, targets, *excluded_pairs
    )
    scaled_queries, scaled_targets = _normalize_for_screening(
        queries.matrix, targets.matrix, nearest
    )
    matches = []
    tolerance = _rounding_tolerance(scaled_queries)

    batch_size = max(1, _SCORES_AT_ONCE // len(targets.ids))
    for start in range(0, len(queries.ids), batch_size):
        approx_scores = scaled_queries[start : start + batch_size] @ scaled_targets.T
        excluded_slice = slice(
            *np.searchsorted(excluded_rows, [start, start + batch_size])
        )
        approx_scores[
            excluded_rows[excluded_slice] - start, excluded_columns[excluded_slice]
        ] = -np.inf
        cutoff = np.maximum(_kth_score_lower_bound(approx_scores, k), -1) - tolerance
        rows, columns = np.divmod(
            np.flatnonzero(approx_scores >= cutoff[:, None]), approx_scores.shape[1]
        )
        matches.append(
            _rescore_candidates(queries, targets, rows + start, columns, k, nearest)
        )
    return pa.concat_batches(matches)


def _scan_top_k_chunked(
    queries: VectorBlock, targets: VectorBlock, k: int, nearest: bool
) -> pa.RecordBatch:
    """Scan a large target block in strips: record each query's maximum per strip, then rescan those with candidates."""
    if len(targets.ids) < _STRIP_TARGETS * max(_FEWEST_STRIPS, 2 * k):
        return _scan_top_k(
            queries, targets, k, (queries.ids[:0], targets.ids[:0]), nearest
        )
    scaled_queries, scaled_targets = _normalize_for_screening(
        queries.matrix, targets.matrix, nearest
    )
    strip_starts = range(0, len(scaled_targets), _STRIP_TARGETS)
    strips = [
        np.ascontiguousarray(scaled_targets[start : start + _STRIP_TARGETS].T)
        for start in strip_starts
    ]
    matches = []
    batch_size = _SCORES_AT_ONCE // _STRIP_TARGETS
    for batch_start in range(0, len(scaled_queries), batch_size):
        query_batch = scaled_queries[batch_start : batch_start + batch_size]
        query_chunks = (
            query_batch[i : i + _STRIP_QUERIES]
            for i in range(0, len(query_batch), _STRIP_QUERIES)
        )
        strip_maxima = np.hstack(
            [
                np.vstack([(strip.T @ chunk.T).max(axis=0) for strip in strips])
                for chunk in query_chunks
            ]
        )
        cutoff, candidates, batch_matches = (
            _kth_score_lower_bound(strip_maxima.T, k)
            - _rounding_tolerance(scaled_queries),
            [],
            [],
        )
        for start, strip, strip_max in zip(strip_starts, strips, strip_maxima):
            active_rows = np.flatnonzero(strip_max >= cutoff)
            rows, columns = np.divmod(
                np.flatnonzero(
                    query_batch[active_rows] @ strip >= cutoff[active_rows, None]
                ),
                strip.shape[1],
            )
            candidates.append(
                np.stack([batch_start + active_rows[rows], start + columns])
            )
            # There are few candidates unless many targets tie; in that case, flush early to bound memory use.
            if (
                start == strip_starts[-1]
                or sum(pairs.shape[1] for pairs in candidates) > _SCORES_AT_ONCE
            ):
                batch_matches = [
                    merge_matches(
                        [
                            *batch_matches,
                            _rescore_candidates(
                                queries, targets, *np.hstack(candidates), k, nearest
                            ),
                        ],
                        k,
                    )
                ]
                candidates.clear()
        matches += batch_matches
    return pa.concat_batches(matches)


def _rescore_candidates(
    queries: VectorBlock,
    targets: VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
    nearest: bool,
) -> pa.RecordBatch:
    scores = np.zeros(len(rows))
    for query_values, target_values in zip(queries.matrix.T, targets.matrix.T):
        scores += (
            -np.square(query_values[rows] - target_values[columns])
            if nearest
            else query_values[rows] * target_values[columns]
        )
    return _first_k(queries.ids[rows], targets.ids[columns], scores, k)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    queries, targets = (
        VectorBlock(np.arange(len(matrix)), matrix) for matrix in (vectors, centroids)
    )
    matches = best_matches(queries, targets, 1, nearest=True)
    return matches["target_id"].to_numpy(), -matches["score"].to_numpy()


def merge_matches(parts: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge matches from different target blocks, keeping the top ``k`` per query."""
    combined = pa.concat_batches(parts)
    return _first_k(
        *(combined[name].to_numpy() for name in ("query_id", "target_id", "score")), k
    )


def _first_k(
    query_ids: np.ndarray, target_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((target_ids, -scores, query_ids))
    rank = positions_within_runs(runs(query_ids[order])[1]).astype(np.int32) + 1
    top_k = order[rank <= k]
    return pa.record_batch(
        {
            "query_id": query_ids[top_k],
            "rank": rank[rank <= k],
            "target_id": target_ids[top_k],
            "score": scores[top_k],
        }
    )


def _drop_excess_duplicates(targets: VectorBlock, k: int) -> VectorBlock:
    """Keep only the ``k`` smallest ids among identical vectors, since ties are broken by ascending id."""
    matrix = np.ascontiguousarray(targets.matrix)
    row_bytes = matrix.view(np.dtype((np.void, matrix.strides[0]))).ravel()
    order = np.argsort(row_bytes, kind="stable")
    return take(
        targets, np.sort(order[positions_within_runs(runs(row_bytes[order])[1]) < k])
    )


def _to_matrix_indices(
    queries: VectorBlock,
    targets: VectorBlock,
    query_ids: np.ndarray,
    target_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Convert id pairs to row and column indices of the score matrix, sorted by row."""
    columns = np.searchsorted(targets.ids, target_ids).clip(max=len(targets.ids) - 1)
    in_block = targets.ids[columns] == target_ids
    rows = np.searchsorted(queries.ids, query_ids[in_block])
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[in_block][order]


def _normalize_for_screening(
    queries: np.ndarray, targets: np.ndarray, nearest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 vectors with norm at most 1 whose dot products preserve each query's ranking of the targets."""
    if nearest:
        target_mean = targets.mean(axis=0)
        queries = np.column_stack([queries - target_mean, np.ones(len(queries))])
        targets = np.column_stack(
            [targets - target_mean, -np.square(targets - target_mean).sum(axis=1) / 2]
        )
    min_norm = np.finfo(np.float64).tiny
    scaled_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True).clip(
        min=min_norm
    )
    scaled_targets = targets / np.linalg.norm(targets, axis=1).max(initial=min_norm)
    return scaled_queries.astype(np.float32), scaled_targets.astype(np.float32)


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's ``k``-th highest score: the ``k``-th highest of its group maxima."""
    n_groups = max(_SCREENING_GROUPS, 4 * k)
    if (group_size := scores.shape[1] // n_groups) > 1:
        scores = (
            scores[:, : group_size * n_groups]
            .reshape(len(scores), group_size, n_groups)
            .max(axis=1)
        )
    kth_index = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_index, axis=1)[:, kth_index]
