"""Evaluate a saved model against the stored ratings. ``model_dir`` defaults to ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from reelrank import schemas
from reelrank.functions.ratings import is_valid
from reelrank.model import evaluation
from reelrank.model.factors import MODEL_DIR, load_model, load_movie_vectors, save_model
from reelrank.model.recommending import related_movies
from reelrank.operators.attribution import compute_conversions
from reelrank.operators.graph import union_users_and_movies
from reelrank.operators.ranking import collect_ids_by_rank
from reelrank.sources.storage import materialize, materialize_all
from reelrank.sources.tables import Output, Tables
from reelrank.streaming.routes import RATINGS


def predict_ratings(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every stored rating whose user and movie are both in the model."""
    return load_model(spark, model_dir or data_dir).predict(
        Tables(spark, data_dir).ratings.drop("unix_timestamp")
    )


def saved_model_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's RMSE and count the ratings it cannot score."""
    return evaluation.summarize_errors(
        load_model(spark, model_dir or data_dir), Tables(spark, data_dir).ratings
    )


def model_error_by_segment(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute prediction error by occupation and genre."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    return evaluation.error_by_segment(
        model, tables.ratings, tables.users, tables.catalog
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute approximate prediction error quantiles for each rating value."""
    return evaluation.error_quantiles(
        load_model(spark, model_dir or data_dir), Tables(spark, data_dir).ratings
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Compute per-user ranking metrics for the top-k recommendations, treating liked movies as relevant."""
    recommendations = load_model(spark, model_dir or data_dir).top_movies(k)
    return evaluation.ranking_metrics(
        recommendations, Tables(spark, data_dir).ratings, k
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Compare how often each catalog movie is recommended with how many users rated it."""
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    return evaluation.compute_movie_exposure(model, tables.ratings, tables.catalog, k)


def search_coverage(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count daily searches by outcome. A high ``not_in_model`` count means the model needs fold-in or retraining."""
    tables = Tables(spark, data_dir)
    vectors = load_movie_vectors(spark, model_dir or data_dir)
    return evaluation.search_coverage(vectors, tables.search_requests, tables.catalog)


def search_conversion(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the search-to-rating conversion rate by day and result rank.

    Ratings are read from the topic log. Requests and messages are deduplicated, and anonymous searches are excluded.
    """
    tables = Tables(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    requests = tables.search_requests.filter("user_id IS NOT NULL").distinct()
    ratings = (
        RATINGS.decode(tables.read(RATINGS.topic, schemas.TOPIC))
        .filter(is_valid())
        .distinct()
    )
    requests, ratings = materialize_all(requests, ratings)
    by_seed = related_movies(model, requests).groupBy("seed_movie_id")
    results = materialize(by_seed.agg(collect_ids_by_rank().alias("movie_ids")))
    return compute_conversions(
        requests.withColumnRenamed("movie_id", "seed_movie_id").join(
            results, "seed_movie_id"
        ),
        ratings,
    )


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Copy a model and its settings to ``model``, reload it, and return statistics for each latent dimension.

    Fails if the directory already exists, unless ``overwrite`` is set.
    """
    model_path = Output(spark, output_dir).path(MODEL_DIR)
    save_model(load_model(spark, model_dir or data_dir), model_path, overwrite)
    loaded = load_model(spark, model_path)
    return (
        union_users_and_movies(loaded.users, loaded.movies)
        .selectExpr(
            "side", "posexplode(CAST(features AS array<double>)) AS (place, value)"
        )
        .groupBy("side", expr("place + 1 AS dimension"))
        .agg(
            lit(loaded.settings.rank).alias("model_rank"),
            count("*").alias("n_vectors"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr("sum(value * value) AS sum_squares"),
        )
    )
