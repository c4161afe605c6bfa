"""Serve recommendations from a saved model.

``model_dir`` is the directory written by a training job. It defaults to ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import recommending
from reelrank.model.approximate import find_approx_neighbours, find_approx_top_movies
from reelrank.model.factors import FactorModel, load_model, load_user_vectors
from reelrank.model.search import VectorTable
from reelrank.model.segments import cluster_users
from reelrank.model.training import fold_in
from reelrank.operators.catalog import with_titles
from reelrank.operators.ranking import nest_recommendations
from reelrank.sources.storage import create_small_df
from reelrank.sources.tables import Output, Tables


def related_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    movie_ids: Sequence[int] | None = None,
    n_users: int = 5,
    n_movies: int = 5,
) -> DataFrame:
    """Compute and write the related movies for each seed movie, based on the preferences of its top users.

    Takes the top ``n_movies`` movies for each of the seed's top ``n_users`` users, and scores each movie by the sum of
    its reciprocal ranks in those lists. The seeds are ``movie_ids`` if given, otherwise every movie in the model.
    """
    model = load_model(spark, model_dir or data_dir)
    seeds_df = (
        None
        if movie_ids is None
        else create_small_df(
            spark, [[movie_id] for movie_id in movie_ids], "movie_id long"
        )
    )
    with_titles_df = with_titles(
        recommending.related_movies(model, seeds_df, n_users, n_movies),
        Tables(spark, data_dir).catalog,
    )
    related_df = with_titles_df.select(
        "seed_movie_id", "movie_id", "title", "score", "rank"
    )
    return Output(spark, output_dir).store(related_df, "related_movies")


def search_responses(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the catalog rows of the related movies for each logged search request."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    return recommending.recommended_movies(
        model, tables.search_requests, tables.catalog
    )


def audience_lists(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each searched movie's top five users and each user's top five movies, to explain the search responses."""
    model = load_model(spark, model_dir or data_dir)
    return recommending.audience_lists(model, Tables(spark, data_dir).search_requests)


def top_movies_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Write each user's top ``k`` movies by predicted rating, including movies they have already rated."""
    return Output(spark, output_dir).store(
        load_model(spark, model_dir or data_dir).top_movies(k), "top_movies"
    )


def top_users_for_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` users for each movie by predicted rating."""
    return load_model(spark, model_dir or data_dir).top_users(k)


def top_movies_for_users(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return a ranked array of the top ``k`` movies for each user with a search request."""
    recommendations_df = load_model(spark, model_dir or data_dir).top_movies(
        k, Tables(spark, data_dir).search_requests
    )
    return nest_recommendations(recommendations_df).selectExpr(
        "user_id",
        "recommendations.movie_id AS movie_ids",
        "recommendations[0].prediction AS best_prediction",
    )


def unseen_top_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` catalog movies, excluding movies they have already rated."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    recommendations_df = recommending.unseen_movies(
        model, tables.ratings, tables.catalog, k
    )
    return with_titles(recommendations_df, tables.catalog).select(
        "user_id", "rank", "movie_id", "title", "prediction"
    )


def top_movies_with_fallback(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend movies to every registered user, falling back to popularity by occupation for cold-start users."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    return recommending.lists_with_fallback(model, tables.users, tables.ratings, k)


def occupation_charts(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Combine per-user recommendations into the top ten movies for each occupation using rank fusion."""
    return recommending.occupation_charts(
        load_model(spark, model_dir or data_dir), Tables(spark, data_dir).users
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Fold in new users and recommend movies without retraining. Their factors are written to ``new_user_factors``."""
    model = load_model(spark, model_dir or data_dir)
    factors_df = fold_in(model, Tables(spark, data_dir).ratings, "user_id")
    new_users_df = Output(spark, output_dir).store(factors_df, "new_user_factors")
    return (
        FactorModel(new_users_df, model.movies)
        .top_movies(k)
        .join(new_users_df.select("user_id", "n_ratings"), "user_id")
    )


def fold_in_new_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Fold in rated movies missing from the model and return the existing movies related to each, without retraining.

    The new factors are written to ``new_movie_factors``. They only select top users, so existing results are unchanged.
    """
    model = load_model(spark, model_dir or data_dir)
    factors_df = fold_in(model, Tables(spark, data_dir).ratings, "movie_id")
    return recommending.related_to_newcomers(
        model, Output(spark, output_dir).store(factors_df, "new_movie_factors")
    )


def approx_top_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 10,
    recall: float = 0.96,
) -> DataFrame:
    """Return each user's approximate top ``k`` movies, scoring only a candidate set for each group of similar users."""
    model = load_model(spark, model_dir or data_dir)
    top_movies_df = find_approx_top_movies(
        model.user_vectors, model.movie_vectors, k, recall
    )
    return top_movies_df.toDF("user_id", "rank", "movie_id", "prediction")


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 5,
    recall: float = 0.9,
) -> DataFrame:
    """Return each user's approximate nearest neighbours by vector distance, without an all-pairs comparison."""
    neighbours_df = find_approx_neighbours(
        VectorTable(load_user_vectors(spark, model_dir or data_dir), "user_id"),
        k,
        recall,
    )
    return neighbours_df.selectExpr(
        "query_id AS user_id",
        "rank",
        "target_id AS neighbour_id",
        "sqrt(abs(score)) AS distance",
    )


def user_taste_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster the model's users into ``k`` segments by their latent factors."""
    return cluster_users(load_user_vectors(spark, model_dir or data_dir), k, seed)
