"""Approximate vector search that scores only a subset of the query-target pairs.

Queries are clustered into cells. Each target is routed only to cells where it scores within a margin of the centroid's
top matches, and each query is scored against the targets in its own cell. The margin is calibrated to the requested
recall by running an exact search on a sample of the queries. Sampling hashes the IDs, so results are deterministic
regardless of partitioning.

For large inputs, oversized cells are split recursively in the same way. Subcell centroids are fitted on the executors
and kept in a DataFrame, so there is no limit on their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, pmod, xxhash64

from reelrank.arrays import register_pickle_by_value, matrix_to_list_array, to_matrix
from reelrank.model.scoring import (
    MATCHES,
    VectorBlock,
    best_matches,
    find_nearest_centroids,
    take,
    to_block,
)
from reelrank.model.search import (
    VectorTable,
    search_cells,
    search_with_broadcast_queries,
    share,
    repartition_if_small,
)
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.operators.ranking import top_k_per_group
from reelrank.session import CELL_VECTORS, TILE_VECTORS
from reelrank.sources.storage import materialize, materialize_all, create_small_df

register_pickle_by_value(__name__)

# Subcells per split: the planned fan-out for an average cell, and the maximum for larger cells.
_USUAL_PARTS, _MOST_PARTS = 32, 256
_SAMPLES_PER_CELL = 24
_CLUSTERING_STEPS = 8
_TRIAL_QUERIES = 500
_ROWS_AT_ONCE = 1024
# Relative tolerance, so that floating-point error cannot exclude the vector that defined a threshold.
_SLACK = 1e-10


@dataclass(frozen=True)
class _CellRouter:
    """Routes vectors to cells numbered from ``first``. A target that meets a cell's score floor is always included."""

    centres: np.ndarray
    nearest: bool
    floors: np.ndarray
    margin: float = 0.0
    first: int = 0

    def shortfall(self, targets: np.ndarray) -> np.ndarray:
        """Return the minimum margin needed to route each target to each cell.

        Distances are compared as ratios so that one margin works for both dense and sparse regions.
        """
        if not self.nearest:
            return self.floors - targets @ self.centres.T
        sq_distances = _squared_distances(targets, self.centres)
        return (
            sq_distances
            / np.maximum(-self.floors, sq_distances.min(axis=1, keepdims=True))
            - 1
        )

    def offers(self, targets: np.ndarray) -> np.ndarray:
        return self.shortfall(targets) <= self.margin

    def place_queries(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        cell_indices, _ = find_nearest_centroids(
            to_matrix(queries["features"]), self.centres
        )
        return queries.append_column("cell", pa.array(self.first + cell_indices))

    def place_targets(self, targets: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, cell_indices = np.nonzero(
            self.offers(to_matrix(targets["features"]))
        )
        return targets.take(row_indices).append_column(
            "cell", pa.array(self.first + cell_indices)
        )


class _RecallSamples(NamedTuple):
    """Sampled pairs of a query and a ground-truth match, with the cell each pair currently shares."""

    queries: np.ndarray
    matches: np.ndarray
    cells: np.ndarray


class _SearchPlan(NamedTuple):
    """The top-level router, calibration samples, number of additional levels and per-level recall target."""

    cells: _CellRouter
    trials: _RecallSamples
    n_splits: int
    level_recall: float


def find_approx_top_movies(
    users: VectorTable, movies: VectorTable, k: int, recall: float
) -> DataFrame:
    """Return each user's approximate top ``k`` movies, with exact scores, at roughly the given ``recall``."""
    broadcast = movies.shared
    n_users = users.rows.count()
    n_movies = len(broadcast.value[0]) if broadcast else movies.rows.count()
    if not (n_users and n_movies):
        return create_small_df(users.rows.sparkSession, [], MATCHES)
    plan = _plan_cells(
        users.rows, n_users, movies.rows, n_movies, k, recall, nearest=False
    )
    if broadcast is None:
        return _search_by_shuffle(users.rows, movies.rows, k, plan)
    router = plan.cells

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = VectorBlock(*broadcast.value)
        candidate_mask = router.offers(targets.matrix)
        for queries in map(to_block, batches):
            labels, _ = find_nearest_centroids(queries.matrix, router.centres)
            for cell in np.unique(labels):
                yield best_matches(
                    take(queries, labels == cell),
                    take(targets, candidate_mask[:, cell]),
                    k,
                )

    return repartition_if_small(users.rows).mapInArrow(search_partition, MATCHES)


def find_approx_neighbours(vectors: VectorTable, k: int, recall: float) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbours, excluding itself, at roughly the given ``recall``.

    ``score`` is the negated squared distance. Only the first ``k + 1`` duplicates of a vector can appear as
    neighbours, so the rest are used as queries but not as targets.
    """
    n_vectors = vectors.rows.count()
    if not n_vectors:
        return create_small_df(vectors.rows.sparkSession, [], MATCHES)
    targets = materialize(
        top_k_per_group(vectors.rows, ["features"], ["id"], k + 1).drop("rank")
    )
    plan = _plan_cells(
        vectors.rows, n_vectors, targets, n_vectors, k + 1, recall, nearest=True
    )
    return _search_by_shuffle(vectors.rows, targets, k, plan)


def _plan_cells(
    queries: DataFrame,
    n_queries: int,
    targets: DataFrame,
    n_targets: int,
    k: int,
    recall: float,
    nearest: bool,
) -> _SearchPlan:
    """Fit the centroids, then derive score floors and the margin from one exact search for a bounded query set."""
    n_vectors = min(n_queries, n_targets)
    cell_size = CELL_VECTORS.of(queries.sparkSession)
    n_cells = min(math.isqrt(n_vectors), cell_size)
    n_splits = max(0, math.ceil(math.log(n_vectors / cell_size**2, _USUAL_PARTS)))
    sample = _sample_vectors(
        queries, n_queries, n_cells * _SAMPLES_PER_CELL + _TRIAL_QUERIES
    )
    centroids = _fit_centroids(sample[: n_cells * _SAMPLES_PER_CELL], n_cells)
    eval_queries = sample[-_TRIAL_QUERIES:]

    query_block = VectorBlock(
        np.arange(-len(centroids), len(eval_queries)),
        np.vstack([centroids, eval_queries]),
    )
    exact_matches = search_with_broadcast_queries(
        share(queries.sparkSession, query_block), targets, k, nearest
    )
    # Safe to collect: at most k rows per centroid and calibration query.
    ground_truth = (
        targets.withColumnRenamed("id", "target_id")
        .join(F.broadcast(exact_matches), "target_id")
        .toArrow()
    )
    query_ids, ranks, scores = (
        ground_truth[name].to_numpy() for name in ("query_id", "rank", "score")
    )

    kth_scores = np.full(len(centroids), np.inf)
    np.minimum.at(kth_scores, query_ids[query_ids < 0], scores[query_ids < 0])
    router = _build_cell_router(centroids, kth_scores, nearest)

    # In nearest-neighbour search, skip the top match because it is the query itself.
    mask = (query_ids >= 0) & (ranks > int(nearest))
    pairs = _RecallSamples(
        eval_queries[query_ids[mask]],
        to_matrix(ground_truth["features"])[mask],
        np.zeros(mask.sum(), np.int64),
    )
    level_recall = recall ** (1 / (1 + n_splits))
    margin, pairs = _calibrate_margin({0: router}, pairs, level_recall)
    return _SearchPlan(replace(router, margin=margin), pairs, n_splits, level_recall)


def _build_cell_router(
    centroids: np.ndarray, kth_scores: np.ndarray, nearest: bool
) -> _CellRouter:
    """Build a router whose score floors admit each centroid's top k targets, so every query gets k results."""
    tolerance = _SLACK * (
        np.abs(kth_scores) + np.square(centroids).sum(axis=1) + _SLACK
    )
    return _CellRouter(centroids, nearest, kth_scores - tolerance)


def _calibrate_margin(
    routers: dict[int, _CellRouter], samples: _RecallSamples, recall: float
) -> tuple[float, _RecallSamples]:
    """Return the margin that achieves ``recall`` on the samples after a split, and the pairs still sharing a cell."""
    min_margins = np.zeros(len(samples.cells))
    subcell_ids = samples.cells.copy()
    for cell, router in routers.items():
        if (in_cell := samples.cells == cell).any():
            labels, _ = find_nearest_centroids(samples.queries[in_cell], router.centres)
            min_margins[in_cell] = router.shortfall(samples.matches[in_cell])[
                np.arange(len(labels)), labels
            ]
            subcell_ids[in_cell] = router.first + labels
    margin = (
        max(0.0, np.quantile(min_margins, recall, method="higher")) * (1 + _SLACK)
        if len(min_margins)
        else 0.0
    )
    return margin, _RecallSamples(
        *(
            values[min_margins <= margin]
            for values in (samples.queries, samples.matches, subcell_ids)
        )
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors in a deterministic pseudorandom order."""
    hashed = vectors.withColumn("draw", xxhash64(lit("sample"), "id"))
    sampled = hashed.filter(col("draw") % max(1, n_vectors // (2 * size)) == 0)
    return to_matrix(sampled.orderBy("draw", "id").limit(size).toArrow()["features"])


def _fit_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run a few k-means iterations on the sample. The centroids only guide routing, so they need not converge."""
    centroids = sample[:n_cells]
    for _ in range(_CLUSTERING_STEPS):
        _, labels, counts = np.unique(
            find_nearest_centroids(sample, centroids)[0],
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(labels, values) for values in sample.T])
            / counts[:, None]
        )
    return centroids


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def _search_by_shuffle(
    queries: DataFrame, targets: DataFrame, k: int, plan: _SearchPlan
) -> DataFrame:
    router, samples, nearest = plan.cells, plan.trials, plan.cells.nearest
    routed_dfs = (
        repartition_if_small(df).mapInArrow(
            partial(_map_batch_slices, route), f"{df.schema.toDDL()}, cell long"
        )
        for df, route in (
            (queries, router.place_queries),
            (targets, router.place_targets),
        )
    )
    queries, targets = materialize_all(*routed_dfs)
    for _ in range(plan.n_splits):
        subcells = _plan_subcells(queries, targets, k, nearest)
        # Safe to collect: the subcells of at most one cell per calibration query.
        sampled_subcells = subcells.filter(
            col("cell").isin(set(samples.cells.tolist()))
        ).toArrow()
        routers = {
            cell: _build_subcell_router(
                sampled_subcells.filter(sampled_subcells["cell"].to_numpy() == cell),
                nearest,
            )
            for cell in set(samples.cells)
        }
        margin, samples = _calibrate_margin(routers, samples, plan.level_recall)
        build_router = partial(_build_subcell_router, nearest=nearest, margin=margin)
        queries, targets = materialize_all(
            _split(queries, subcells, build_router, _CellRouter.place_queries),
            _split(targets, subcells, build_router, _CellRouter.place_targets),
        )
    return search_cells(queries, targets, k, nearest, skip_self=nearest)


def _map_batch_slices(
    place: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        place(batch.slice(i, _ROWS_AT_ONCE))
        for batch in batches
        for i in range(0, len(batch), _ROWS_AT_ONCE)
    )


def _plan_subcells(
    queries: DataFrame, targets: DataFrame, k: int, nearest: bool
) -> DataFrame:
    """Split each ``cell`` as needed and return its subcells' ``id``, centroid ``features`` and score ``floor``."""

    def fit_subcells(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        n_subcells = sample["n_parts"][0].as_py()
        centroids = _fit_centroids(
            to_matrix(sample.sort_by("draw")["features"]), n_subcells
        )
        ids = cell * _MOST_PARTS + np.arange(len(centroids))
        return pa.table(
            {
                "id": ids,
                "features": matrix_to_list_array(centroids),
                "cell": ids // _MOST_PARTS,
            }
        )

    n_subcells = least(
        ceil(count("*") / CELL_VECTORS.of(queries.sparkSession)), lit(_MOST_PARTS)
    )
    stride = ceil(count("*") / (n_subcells * _SAMPLES_PER_CELL))
    stats = queries.groupBy("cell").agg(
        n_subcells.alias("n_parts"), stride.alias("stride"), F.min("id").alias("first")
    )
    hashed = queries.join(prepare_for_skew_join(stats), "cell").withColumn(
        "draw", xxhash64("cell", "id")
    )
    samples = hashed.filter("draw % stride = 0 OR id = first").groupBy("cell")
    centroids = materialize(
        samples.applyInArrow(fit_subcells, "id long, features array<double>, cell long")
    )
    matches_by_centroid = search_cells(centroids, targets, k, nearest).groupBy(
        col("query_id").alias("id")
    )
    return materialize(
        centroids.join(matches_by_centroid.agg(F.min("score").alias("floor")), "id")
    )


def _build_subcell_router(
    parts: pa.Table, nearest: bool, margin: float = 0.0
) -> _CellRouter:
    parts = parts.sort_by("id")
    router = _build_cell_router(
        to_matrix(parts["features"]), parts["floor"].to_numpy(), nearest
    )
    return replace(router, margin=margin, first=parts["id"][0].as_py())


def _split(
    side: DataFrame,
    parts: DataFrame,
    rule: Callable[[pa.Table], _CellRouter],
    place: Callable,
) -> DataFrame:
    """Reassign vectors from their cells to subcells, processing each cell in shards of bounded size."""

    def route_shard(vectors: pa.Table, subcells: pa.Table) -> pa.Table:
        batches = vectors.select(["id", "features"]).to_batches()
        return pa.Table.from_batches(
            _map_batch_slices(partial(place, rule(subcells)), batches)
        )

    shard_counts = side.groupBy("cell").agg(
        ceil(count("*") / TILE_VECTORS.of(side.sparkSession)).alias("n_shards")
    )
    sharded = side.join(materialize(shard_counts), "cell").withColumn(
        "shard", pmod(xxhash64("id"), "n_shards")
    )
    replicated = parts.join(
        materialize(sharded.select("cell", "shard").distinct()), "cell"
    )
    return (
        sharded.groupBy("cell", "shard")
        .cogroup(replicated.groupBy("cell", "shard"))
        .applyInArrow(route_shard, side.schema)
    )
