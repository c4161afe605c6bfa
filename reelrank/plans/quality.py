"""Data quality jobs that detect invalid or sparse rating data before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.operators import cleaning, graph
from reelrank.operators.dense_core import find_dense_core
from reelrank.sources.tables import Output, Tables


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each rating a validation status, keep one valid rating per user-movie pair, and quarantine the rest.

    Writes the ``outcome=good`` and ``outcome=quarantined`` partitions of ``checked_ratings`` in a single pass.
    """
    tables = Tables(spark, data_dir)
    checked = cleaning.check_ratings(tables.ratings, tables.users, tables.catalog)
    classified = checked.withColumn(
        "outcome", expr("if(status = 'ok', 'good', 'quarantined')")
    )
    stored = Output(spark, output_dir).store(classified, "checked_ratings", ["outcome"])
    return stored.select("file_pos", "user_id", "movie_id", "status")


def eligible_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = 20,
) -> DataFrame:
    """Write the valid ratings of users with at least ``min_ratings`` valid ratings and complete demographics."""
    tables = Tables(spark, data_dir)
    eligible = cleaning.eligible_ratings(tables.ratings, tables.users, min_ratings)
    return Output(spark, output_dir).store(eligible, "eligible_ratings")


def dense_rating_core(
    spark: SparkSession, data_dir: str, *, min_movies: int = 20, min_users: int = 5
) -> DataFrame:
    """Prune ratings until each user has at least ``min_movies`` movies and each movie at least ``min_users`` users."""
    return find_dense_core(Tables(spark, data_dir).ratings, min_movies, min_users)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Predictions across components are not meaningful."""
    return graph.find_connected_components(Tables(spark, data_dir).ratings)
