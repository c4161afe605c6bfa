"""Regularised least-squares solver for user or movie factors, with the other side's factors held fixed.

The solution for an entity (a user or movie) depends on its ratings through their Gram matrix: the sum of ``z z^T``,
where ``z`` is the fixed factor vector with the rating appended. Gram matrices are additive, so each task pre-aggregates
its own links (user-movie edges) and only the partial sums are shuffled, however many ratings an entity has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelrank.arrays import (
    binary_array_to_matrix,
    runs,
    register_pickle_by_value,
    matrix_to_binary_array,
    matrix_to_list_array,
    to_matrix,
)
from reelrank.model.factors import Settings

register_pickle_by_value(__name__)

PARTIAL_SUMS_SCHEMA = "id long, n_ratings long, gram binary"
SOLUTIONS_SCHEMA = "id long, n_ratings long, features array<double>, squared_error double, penalty double"

_LINK_BATCH_SIZE = 1 << 12


def iter_gram_matrices(
    entity_ids: np.ndarray,
    factor_indices: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    fixed_factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of entity ids, rating counts and Gram matrices from links sorted by entity id.

    ``factor_indices`` are row indices into ``fixed_factors``. Each link represents ``counts`` ratings that sum to
    ``totals``. Entities with the same degree (number of links) are processed in one batched matrix multiplication.
    """
    starts, degrees = runs(entity_ids)
    degree_order = np.argsort(degrees, kind="stable")
    for group_start, group_size in zip(*runs(degrees[degree_order])):
        link_starts = starts[degree_order[group_start : group_start + group_size]]
        degree = degrees[degree_order[group_start]]
        batch_size = max(1, _LINK_BATCH_SIZE // degree)
        for offset in range(0, group_size, batch_size):
            link_indices = link_starts[offset : offset + batch_size, None] + np.arange(
                degree
            )
            weights = counts[link_indices]
            z = np.dstack(
                [
                    fixed_factors.take(factor_indices[link_indices], axis=0),
                    totals[link_indices] / weights,
                ]
            )
            is_repeated = weights > 1
            z[is_repeated] *= np.sqrt(weights[is_repeated])[:, None]
            yield entity_ids[link_indices[:, 0]], weights.sum(axis=1), z.transpose(
                0, 2, 1
            ) @ z


def solve(grams: np.ndarray, counts: np.ndarray, regularisation: float) -> np.ndarray:
    """Solve the normal equations for each entity, given its fully aggregated Gram matrix and rating count."""
    systems = grams[:, :-1, :-1].copy()
    diagonal = np.arange(systems.shape[1])
    systems[:, diagonal, diagonal] += regularisation * counts[:, None]
    return np.linalg.solve(systems, grams[:, :-1, -1:])[..., 0]


def upper_triangle_size(rank: int) -> int:
    """Return the number of values in the upper triangle of a Gram matrix."""
    return (rank + 1) * (rank + 2) // 2


def pack_upper_triangles(grams: np.ndarray) -> np.ndarray:
    """Pack the upper triangle of each symmetric matrix into one row."""
    indices = np.arange(grams.shape[1])
    return grams.reshape(len(grams), -1).compress(
        (indices[:, None] <= indices).ravel(), axis=1
    )


def unpack_upper_triangles(packed_grams: np.ndarray, size: int) -> np.ndarray:
    """Rebuild ``size`` x ``size`` symmetric matrices from the output of :func:`pack_upper_triangles`."""
    packed_indices = np.zeros((size, size), np.int64)
    packed_indices[np.triu_indices(size)] = np.arange(packed_grams.shape[1])
    return packed_grams.take(np.maximum(packed_indices, packed_indices.T), axis=1)


def build_partial_sums_batch(
    ids: np.ndarray, counts: np.ndarray, packed_grams: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch matching ``PARTIAL_SUMS_SCHEMA``."""
    return pa.record_batch(
        {"id": ids, "n_ratings": counts, "gram": matrix_to_binary_array(packed_grams)}
    )


def build_solutions_batch(
    ids: np.ndarray,
    counts: np.ndarray,
    grams: np.ndarray,
    regularisation: float,
    measured: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Solve and return a ``SOLUTIONS_SCHEMA`` batch. The loss uses ``measured`` if given, otherwise the solutions."""
    features = solve(grams, counts, regularisation)
    vectors = features if measured is None else measured
    residual_coeffs = np.column_stack([vectors, -np.ones(len(ids))])
    fixed_squared_norms = np.trace(grams[:, :-1, :-1], axis1=1, axis2=2)
    return pa.record_batch(
        {
            "id": ids,
            "n_ratings": counts,
            "features": matrix_to_list_array(features),
            "squared_error": (
                residual_coeffs[:, None] @ grams @ residual_coeffs[..., None]
            ).ravel(),
            "penalty": regularisation
            * (fixed_squared_norms + counts * np.square(vectors).sum(axis=1)),
        }
    )


def solve_from_partial_sums(
    partial_sums: DataFrame,
    settings: Settings,
    n_partitions: int | None = None,
    measured: Broadcast | None = None,
) -> DataFrame:
    """Merge the partial sums for each ``id`` and solve for its ``features``.

    ``squared_error`` and ``penalty`` are the entity's contribution to the loss, using each link's mean rating. They
    are computed for the entity's vector in the broadcast block ``measured`` if given, otherwise for the solution.
    """
    rank = settings.rank
    regularisation = settings.regularisation

    def solve_batch(
        ids: np.ndarray, counts: np.ndarray, packed_grams: np.ndarray
    ) -> pa.RecordBatch:
        vectors = (
            None
            if measured is None
            else measured.value[1][np.searchsorted(measured.value[0], ids)]
        )
        return build_solutions_batch(
            ids,
            counts,
            unpack_upper_triangles(packed_grams, rank + 1),
            regularisation,
            vectors,
        )

    def merge_and_solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last id in a batch may continue into the next batch, so carry its sums over.
        pending = None
        for batch in batches:
            ids = batch["id"].to_numpy()
            counts = batch["n_ratings"].to_numpy()
            packed_grams = binary_array_to_matrix(
                batch["gram"], upper_triangle_size(rank)
            )
            starts, _ = runs(ids)
            ids = ids[starts]
            counts = np.add.reduceat(counts, starts)
            packed_grams = np.add.reduceat(packed_grams, starts)
            if pending and pending[0] == ids[0]:
                counts[:1] += pending[1]
                packed_grams[:1] += pending[2]
            elif pending:
                yield solve_batch(*pending)
            yield solve_batch(ids[:-1], counts[:-1], packed_grams[:-1])
            pending = ids[-1:], counts[-1:], packed_grams[-1:]
        if pending:
            yield solve_batch(*pending)

    partitioned = (
        partial_sums.repartition(n_partitions, "id")
        if n_partitions
        else partial_sums.repartition("id")
    )
    return partitioned.sortWithinPartitions("id").mapInArrow(
        merge_and_solve, SOLUTIONS_SCHEMA
    )


def solve_factors(
    links: DataFrame, fixed_factors: DataFrame, entity_key: str, settings: Settings
) -> DataFrame:
    """Solve for every ``entity_key`` (``user_id`` or ``movie_id``) linked to a vector in ``fixed_factors``.

    Range partitioning on both ids co-locates a small entity's links and spreads a skewed key across many tasks.
    """
    join_key = "movie_id" if entity_key == "user_id" else "user_id"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entity_ids, counts, totals = (
                batch[name].to_numpy() for name in (entity_key, "n_ratings", "total")
            )
            gram_batches = iter_gram_matrices(
                entity_ids,
                np.arange(len(batch)),
                counts,
                totals,
                to_matrix(batch["features"]),
            )
            ids, n_ratings, grams = map(np.concatenate, zip(*gram_batches))
            yield build_partial_sums_batch(ids, n_ratings, pack_upper_triangles(grams))

    partitioned = links.join(
        fixed_factors.select(join_key, "features"), join_key
    ).repartitionByRange(entity_key, join_key)
    partial_sums = (
        partitioned.sortWithinPartitions(entity_key)
        .drop(join_key)
        .mapInArrow(compute_partial_sums, PARTIAL_SUMS_SCHEMA)
    )
    return solve_from_partial_sums(partial_sums, settings).withColumnRenamed(
        "id", entity_key
    )
