"""Baseline predictor for the recommender: the global mean rating plus user and movie offsets (biases)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.arrays import register_pickle_by_value
from reelrank.functions.ratings import is_valid
from reelrank.model.link_blocks import LinkBlocks, Links, link_blocks
from reelrank.operators.graph import build_rating_edges, union_users_and_movies
from reelrank.sources.storage import materialize

register_pickle_by_value(__name__)


def fit_rating_offsets(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10
) -> DataFrame:
    """Fit user and movie offsets jointly and return each ``adjusted_mean``: the global mean plus the offset.

    Each sweep sets every movie's offset to the sum of its residuals (rating minus global mean minus user offset)
    divided by the sum of its rating count and ``damping``, then updates the user offsets in the same way.
    """
    if sweeps < 1:
        raise ValueError(f"There must be at least one sweep, got {sweeps}")
    valid_ratings = ratings.filter(is_valid())
    global_mean = valid_ratings.selectExpr("coalesce(avg(rating), 0)").first()[0]
    with link_blocks(
        build_rating_edges(ratings), valid_ratings, sums_per_movie=2
    ) as blocks:
        if blocks:
            users, movies = _fit_with_broadcast(blocks, global_mean, sweeps, damping)
        else:
            users, movies = _fit_with_joins(
                materialize(build_rating_edges(ratings)), global_mean, sweeps, damping
            )
    adjusted_mean = (col("shift") + global_mean).alias("adjusted_mean")
    return union_users_and_movies(users, movies).select(
        "side", "id", col("weight").alias("n_ratings"), adjusted_mean
    )


def _offsets(rows: DataFrame, key: str, damping: float) -> DataFrame:
    weight = F.sum("n_ratings")
    return rows.groupBy(key).agg(
        weight.alias("weight"),
        (F.sum("unexplained") / (weight + damping)).alias("shift"),
    )


def _fit_with_joins(
    links: DataFrame, global_mean: float, sweeps: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    def solve_offsets(links_with_offsets: DataFrame, key: str) -> DataFrame:
        residual = col("total") - col("n_ratings") * (col("shift") + global_mean)
        return materialize(
            _offsets(
                links_with_offsets.withColumn("unexplained", residual), key, damping
            )
        )

    links_with_user_offsets = links.withColumn("shift", lit(0.0))
    for _ in range(sweeps):
        movies = solve_offsets(links_with_user_offsets, "movie_id")
        users = solve_offsets(links.join(movies, "movie_id"), "user_id")
        links_with_user_offsets = links.join(users, "user_id")
    return users, movies


def _fit_with_broadcast(
    blocks: LinkBlocks, global_mean: float, sweeps: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Send the movie offsets to each task, which computes its user offsets locally and returns per-movie sums."""
    movie_ids = blocks.movie_ids
    current_movie_offsets = None

    def compute_user_offsets(
        links: Links, movie_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = np.bincount(links.users, links.counts).astype(np.int64)
        residuals = np.bincount(
            links.users,
            links.totals - links.counts * (global_mean + movie_offsets[links.movies]),
        )
        return weights, residuals / (weights + damping)

    def sum_movie_residuals(
        movie_offsets: np.ndarray | None, partition: Iterator[Links]
    ) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(len(movie_ids), np.int64)
        residuals = np.zeros(len(movie_ids))
        for links in partition:
            user_offsets = (
                0
                if movie_offsets is None
                else compute_user_offsets(links, movie_offsets)[1][links.users]
            )
            weights += np.bincount(links.movies, links.counts, len(movie_ids)).astype(
                np.int64
            )
            residuals += np.bincount(
                links.movies,
                links.totals - links.counts * (global_mean + user_offsets),
                len(movie_ids),
            )
        rated_indices = np.flatnonzero(weights)
        columns = {
            "movie_id": movie_ids[rated_indices],
            "n_ratings": weights[rated_indices],
            "unexplained": residuals[rated_indices],
        }
        yield pa.record_batch(columns)

    def build_user_batches(
        movie_offsets: np.ndarray, partition: Iterator[Links]
    ) -> Iterator[pa.RecordBatch]:
        for links in partition:
            yield pa.record_batch(
                [links.user_ids, *compute_user_offsets(links, movie_offsets)],
                ["user_id", "weight", "shift"],
            )

    for _ in range(sweeps):
        partial_sums = blocks.map(
            partial(sum_movie_residuals, current_movie_offsets),
            "movie_id long, n_ratings long, unexplained double",
        )
        movies = (
            _offsets(partial_sums, "movie_id", damping).toArrow().sort_by("movie_id")
        )
        current_movie_offsets = movies["shift"].to_numpy()
    users = blocks.map(
        partial(build_user_batches, current_movie_offsets),
        "user_id long, weight long, shift double",
    )
    return materialize(users), blocks.spark.createDataFrame(movies)
