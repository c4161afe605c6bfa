"""Factor model training by alternating least squares (ALS), with regularisation weighted by rating counts.

The objective matches MLlib's ``ALS`` (Zhou et al., AAIM 2008). MLlib is not used because it supports only 32-bit ids,
puts all ratings of one user or movie into one task, cannot weight repeated ratings and cannot warm-start from a saved
model. Here, repeated ratings are first aggregated into one weighted link per user-movie pair.

Each iteration (sweep) solves for the user factors given the movie factors, then for the movies given those users. If
the movie vectors fit within the broadcast limit, the links are not reshuffled and an iteration shuffles just one
partial sum per movie and task. Above the limit, the links are still not reshuffled: each vector is sent once to every
link block that needs it, and popular movies still get one partial sum per task. In both cases a job spans at most a
few iterations, which keeps the lineage bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import partial
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.arrays import register_pickle_by_value, matrix_to_list_array
from reelrank.functions.ratings import is_valid
from reelrank.functions.vectors import dot
from reelrank.model.factors import FactorModel, Settings, save_model
from reelrank.model.least_squares import (
    PARTIAL_SUMS_SCHEMA,
    iter_gram_matrices,
    upper_triangle_size,
    build_partial_sums_batch,
    solve,
    solve_factors,
    solve_from_partial_sums,
    pack_upper_triangles,
)
from reelrank.model.link_blocks import LinkBlocks, Links, prepared_links
from reelrank.model.routed_links import RoutedLinks
from reelrank.model.scoring import to_block
from reelrank.model.search import share
from reelrank.operators.graph import build_rating_edges
from reelrank.session import MAX_ROWS_PER_TASK, run_concurrently
from reelrank.sources.storage import materialize, create_scratch_dir

register_pickle_by_value(__name__)

_SUMS_PER_BATCH = 4096
_FEWEST_SOLVER_MOVIES = 16
# Checkpoint interval for the shuffle path. At most this many iterations are recomputed after an executor is lost.
_SWEEPS_PER_JOB = 3
# Initial vectors differ only by this much noise, so that the first iteration learns the overall rating level.
_START_NOISE = 0.2


class TrainingProgress(NamedTuple):
    """Training metrics after a given number of iterations."""

    sweeps: int
    n_ratings: int
    loss: float
    rmse: float | None


class _IterationResult(NamedTuple):
    """Lazy accessors for an iteration's factors, and its squared error and penalty between the user and movie steps."""

    loss: Callable[[], tuple[float, float]]
    movies_before: Callable[[], DataFrame]
    users: Callable[[], DataFrame]
    movies_after: Callable[[], DataFrame]


_IterationGenerator = Generator[_IterationResult, None, None]


def fit_model(
    ratings: DataFrame,
    settings: Settings = Settings(),
    folder: str | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    """Fit a model on the valid ratings and save it to ``folder`` (overwriting any model there) or a scratch directory.

    Pass ``start`` to warm-start from an existing model's movie vectors, in which case a few iterations are enough.
    """
    if start is not None and start.settings.rank != settings.rank:
        raise ValueError(
            f"Cannot start a fit of rank {settings.rank} from a model of rank {start.settings.rank}"
        )
    with prepared_links(
        build_rating_edges(ratings),
        ratings.filter(is_valid()),
        upper_triangle_size(settings.rank),
    ) as links:
        return _fit_als(links, settings, folder, start)


def fit_models(
    training_sets: Sequence[DataFrame], param_grid: Sequence[Settings]
) -> list[FactorModel]:
    """Fit a model for every combination of training set and settings, preparing each set only once.

    The sets are assumed to be similar in size. Small fits run concurrently; those that fill the cluster run serially.
    """
    spark = training_sets[0].sparkSession
    capacity = (
        spark.sparkContext.defaultParallelism
        * MAX_ROWS_PER_TASK
        // (training_sets[0].count() + 1)
    )
    concurrency = max(1, min(len(training_sets) * len(param_grid), capacity))
    sums_per_movie = upper_triangle_size(max(settings.rank for settings in param_grid))

    def fit_grid(ratings: DataFrame) -> list[FactorModel]:
        with prepared_links(
            build_rating_edges(ratings),
            ratings.filter(is_valid()),
            sums_per_movie,
            concurrency,
        ) as links:
            return run_concurrently(
                spark,
                [partial(_fit_als, links, settings) for settings in param_grid],
                concurrency,
            )

    jobs = [partial(fit_grid, ratings) for ratings in training_sets]
    return list(
        chain.from_iterable(
            run_concurrently(spark, jobs, max(1, concurrency // len(param_grid)))
        )
    )


def refine_model(
    model: FactorModel, ratings: DataFrame, sweeps: int = 10, folder: str | None = None
) -> tuple[FactorModel, list[TrainingProgress]]:
    """Continue training a model, solving for movies first, on the valid ratings whose user and movie it contains.

    Vectors with no such rating are unchanged. Returns the saved model and the metrics after 0, 1, ... iterations.
    """
    settings = model.settings
    known_edges = model.with_vectors(
        build_rating_edges(ratings, expr("sum(rating * rating) AS squares"))
    )
    squared_norms = sum(
        dot(column, column, settings.rank)
        for column in ("user_features", "movie_features")
    )
    scored = materialize(
        known_edges.withColumn("lengths", squared_norms).drop(
            "user_features", "movie_features"
        )
    )
    # The squared deviation of a pair's ratings from their mean is irreducible error.
    n_ratings, irreducible_error, *initial_loss = scored.selectExpr(
        "coalesce(sum(n_ratings), 0)",
        "coalesce(sum(squares - total / n_ratings * total), 0)",
        "coalesce(sum(n_ratings * pow(total / n_ratings - prediction, 2)), 0)",
        f"coalesce(sum(n_ratings * lengths) * {settings.regularisation}D, 0)",
    ).first()

    def build_progress(
        iteration: int, squared_error: float, penalty: float
    ) -> TrainingProgress:
        error = max(squared_error + irreducible_error, 0.0)
        return TrainingProgress(
            iteration,
            n_ratings,
            error + penalty,
            math.sqrt(error / n_ratings) if n_ratings else None,
        )

    if not (n_ratings and sweeps):
        unchanged_model = _save_factors(model.users, model.movies, settings, folder)
        return unchanged_model, [
            build_progress(iteration, *initial_loss) for iteration in range(sweeps + 1)
        ]

    training_edges = scored.select("user_id", "movie_id", "n_ratings", "total")
    movies = solve_factors(training_edges, model.users, "movie_id", settings)
    history = [build_progress(0, *initial_loss)]
    with (
        prepared_links(
            training_edges, training_edges, upper_triangle_size(settings.rank)
        ) as links,
        closing(_iterate_als(links, movies, settings)) as iterations,
    ):
        for result in islice(iterations, sweeps):
            history.append(build_progress(len(history), *result.loss()))
        users = _update_factors(model.users, result.users(), "user_id")
        return (
            _save_factors(
                users,
                _update_factors(model.movies, result.movies_before(), "movie_id"),
                settings,
                folder,
            ),
            history,
        )


def fold_in(model: FactorModel, ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and double-precision ``features`` for each ``user_id`` or ``movie_id`` not in the model.

    Each new vector is the least-squares fit to its valid ratings, with the other side's known factors held fixed.
    """
    existing_factors, fixed_factors = (
        (model.users, model.movies) if key == "user_id" else (model.movies, model.users)
    )
    # Materialize the few new ids first to avoid shuffling the ratings. An anti-join would be pushed down to the ratings.
    rated_ids = (
        ratings.select(key)
        .distinct()
        .join(existing_factors.selectExpr(key, "true AS known"), key, "left")
    )
    new_ids = materialize(rated_ids.filter("known IS NULL").select(key))
    links = materialize(build_rating_edges(ratings.join(new_ids, key, "left_semi")))
    return solve_factors(links, fixed_factors, key, model.settings).select(
        key, "n_ratings", "features"
    )


def _fit_als(
    links: LinkBlocks | RoutedLinks,
    settings: Settings,
    folder: str | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    if isinstance(links, LinkBlocks):
        rated_movies = links.spark.createDataFrame(
            pa.table({"movie_id": links.movie_ids})
        )
    else:
        rated_movies = links.movies.routes.selectExpr("id AS movie_id").distinct()
    noise = f"{_START_NOISE}D * xxhash64({settings.seed}, movie_id, place) / pow(2, 63)"
    initial_features = expr(
        f"transform(sequence(1, {settings.rank}), place -> (1 + {noise}) / sqrt({settings.rank}))"
    )
    movies = rated_movies.withColumn("features", initial_features)
    if start is not None:
        movies = _update_factors(movies, start.movies, "movie_id")
    with closing(
        _iterate_als(links, movies, settings, n_unread=settings.iterations - 1)
    ) as iterations:
        final_result = next(iterations)
        return _save_factors(
            final_result.users(), final_result.movies_after(), settings, folder
        )


def _update_factors(factors: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    joined = factors.join(updates.selectExpr(key, "features AS newer"), key, "left")
    return joined.selectExpr(key, "coalesce(newer, features) AS features")


def _save_factors(
    users: DataFrame, movies: DataFrame, settings: Settings, folder: str | None
) -> FactorModel:
    folder = folder or create_scratch_dir(users.sparkSession)
    return save_model(FactorModel(users, movies, settings), folder, overwrite=True)


def _iterate_als(
    links: LinkBlocks | RoutedLinks,
    movies: DataFrame,
    settings: Settings,
    n_unread: int = 0,
) -> _IterationGenerator:
    """Yield ALS iteration results, starting from the given movie vectors. Closing the generator invalidates them.

    The first ``n_unread`` iterations are run but not yielded.
    """
    return (
        _iterate_als_with_broadcast
        if isinstance(links, LinkBlocks)
        else _iterate_als_with_shuffle
    )(links, movies, settings, n_unread)


def _iterate_als_with_shuffle(
    links: RoutedLinks, movies: DataFrame, settings: Settings, n_unread: int
) -> _IterationGenerator:
    movies_before = materialize(movies.selectExpr("movie_id AS id", "features"))
    messages = links.movies.send(movies_before)
    for n_remaining in reversed(range(n_unread)):
        _, messages = links.users.solve(messages, settings, store=False)
        movies_before, messages = links.movies.solve(
            messages, settings, store=n_remaining % _SWEEPS_PER_JOB == 0
        )
    while True:
        users, messages = links.users.solve(messages, settings, store=False)
        movies_after, messages = links.movies.solve(messages, settings)
        factor_tables = (
            (movies_before, "movie_id"),
            (users, "user_id"),
            (movies_after, "movie_id"),
        )
        yield _IterationResult(
            users.selectExpr("sum(squared_error)", "sum(penalty)").first,
            *(
                partial(df.selectExpr, f"id AS {key}", "features")
                for df, key in factor_tables
            ),
        )
        movies_before = movies_after


def _iterate_als_with_broadcast(
    links: LinkBlocks, movies: DataFrame, settings: Settings, n_unread: int
) -> _IterationGenerator:
    """Run ALS with broadcast movie vectors. User vectors stay local to each task until the caller requests them."""
    n_solver_tasks = max(
        1, min(links.n_tasks, len(links.movie_ids) // _FEWEST_SOLVER_MOVIES)
    )
    with ExitStack() as stack:

        def broadcast_vectors(vectors: pa.Table) -> Broadcast:
            broadcast = share(links.spark, to_block(vectors))
            stack.callback(broadcast.destroy)
            return broadcast

        movies_before = broadcast_vectors(
            movies.selectExpr("movie_id AS id", "features").toArrow()
        )
        for iteration in count():
            partial_sums = links.map(
                partial(
                    _compute_movie_partial_sums, movies_before, settings.regularisation
                ),
                PARTIAL_SUMS_SCHEMA,
            )
            solved = solve_from_partial_sums(
                partial_sums, settings, n_solver_tasks, measured=movies_before
            ).toArrow()
            movies_after = broadcast_vectors(solved)
            if iteration >= n_unread:
                solve_users = partial(
                    _solve_user_batches, movies_before, settings.regularisation
                )
                yield _IterationResult(
                    partial(_sum_loss_terms, solved),
                    partial(_create_movie_factors_df, links.spark, movies_before),
                    partial(
                        links.map, solve_users, "user_id long, features array<double>"
                    ),
                    partial(_create_movie_factors_df, links.spark, movies_after),
                )
            movies_before = movies_after


def _sum_loss_terms(solved: pa.Table) -> tuple[float, float]:
    return math.fsum(solved["squared_error"].to_numpy()), math.fsum(
        solved["penalty"].to_numpy()
    )


def _create_movie_factors_df(spark: SparkSession, movies: Broadcast) -> DataFrame:
    ids, matrix = movies.value
    return spark.createDataFrame(
        pa.table({"movie_id": ids, "features": matrix_to_list_array(matrix)})
    ).coalesce(1)


def _solve_user_vectors(
    links: Links, movie_vectors: np.ndarray, regularisation: float
) -> np.ndarray:
    vectors = np.empty((len(links.user_ids), movie_vectors.shape[1]))
    gram_batches = iter_gram_matrices(
        links.users, links.movies, links.counts, links.totals, movie_vectors
    )
    for user_indices, counts, grams in gram_batches:
        vectors[user_indices] = solve(grams, counts, regularisation)
    return vectors


def _solve_user_batches(
    movies: Broadcast, regularisation: float, blocks: Iterator[Links]
) -> Iterator[pa.RecordBatch]:
    for links in blocks:
        vectors = _solve_user_vectors(links, movies.value[1], regularisation)
        yield pa.record_batch(
            {"user_id": links.user_ids, "features": matrix_to_list_array(vectors)}
        )


def _compute_movie_partial_sums(
    movies: Broadcast, regularisation: float, blocks: Iterator[Links]
) -> Iterator[pa.RecordBatch]:
    """Solve for the users in a task's blocks and aggregate their contributions into per-movie partial sums."""
    movie_ids, movie_vectors = movies.value
    n_ratings = np.zeros(len(movie_ids), np.int64)
    packed_grams = np.zeros(
        (len(movie_ids), upper_triangle_size(movie_vectors.shape[1]))
    )
    for links in blocks:
        user_vectors = _solve_user_vectors(links, movie_vectors, regularisation)
        links_by_movie = (
            values[links.by_movie]
            for values in (links.movies, links.users, links.counts, links.totals)
        )
        for movie_indices, counts, grams in iter_gram_matrices(
            *links_by_movie, user_vectors
        ):
            n_ratings[movie_indices] += counts
            packed_grams[movie_indices] += pack_upper_triangles(grams)
    movie_indices = np.flatnonzero(n_ratings)
    for start in range(0, len(movie_indices), _SUMS_PER_BATCH):
        batch_indices = movie_indices[start : start + _SUMS_PER_BATCH]
        yield build_partial_sums_batch(
            movie_ids[batch_indices],
            n_ratings[batch_indices],
            packed_grams[batch_indices],
        )
