"""Deduplicate films that appear in the catalogue under more than one movie id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelrank import schemas
from reelrank.operators.hot_keys import prepare_for_skew_join


def film_ids(movies: DataFrame) -> DataFrame:
    """Map each ``movie_id`` to a canonical ``film_id`` (the film's smallest id) and the film's id count, ``n_ids``.

    Titles include the year, so those equal after trimming and lowercasing are the same film. Blank titles never match.
    """
    normalized_titles = movies.selectExpr(
        "movie_id", "nullif(lower(trim(title)), '') AS name"
    )
    films = normalized_titles.groupBy("name").agg(
        F.min("movie_id").alias("film_id"), count("*").alias("n_ids")
    )
    return normalized_titles.join(
        prepare_for_skew_join(films), "name", "left"
    ).selectExpr(
        "movie_id",
        "coalesce(film_id, movie_id) AS film_id",
        "coalesce(n_ids, 1) AS n_ids",
    )


def merge_movies(movies: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Merge duplicates into one row per film, keeping the row with the smallest id and the union of all genre flags."""
    flag_aggs = (expr(f"max(int({flag} <=> 1)) AS {flag}") for flag in schemas.GENRES)
    genres = (
        movies.join(id_mapping, "movie_id")
        .groupBy(col("film_id").alias("movie_id"))
        .agg(*flag_aggs)
    )
    return movies.drop(*schemas.GENRES).join(genres, "movie_id")
