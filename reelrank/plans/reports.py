"""Rating reports that do not require a model. Unless noted otherwise, they count valid ratings, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import summaries
from reelrank.operators.association import mine_association_rules
from reelrank.operators.shared_fans import find_similar_movies
from reelrank.sources.tables import Tables


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users, distinct movies and total rows in the ratings table."""
    return summaries.dataset_summary(Tables(spark, data_dir).ratings)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog movie's rating count, distinct user count, mean, median and rating histogram."""
    tables = Tables(spark, data_dir)
    return summaries.compute_movie_stats(tables.ratings, tables.catalog)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered user's rating and movie counts, mean rating, first and last timestamps and top genre."""
    tables = Tables(spark, data_dir)
    return summaries.compute_user_activity(tables.ratings, tables.users, tables.catalog)


def genre_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings by sex and age band, with subtotals."""
    tables = Tables(spark, data_dir)
    return summaries.compute_genre_demographics(
        tables.ratings, tables.users, tables.catalog
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_votes: int = 20
) -> DataFrame:
    """Return the top-k movies per genre by mean rating, using the latest rating per user-movie pair."""
    tables = Tables(spark, data_dir)
    return summaries.rank_movies_by_genre(tables.ratings, tables.catalog, k, min_votes)


def monthly_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's rating count and mean by UTC month, with the month-over-month change in count."""
    tables = Tables(spark, data_dir)
    return summaries.compute_genre_trend(tables.ratings, tables.catalog)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct user count per month and overall, with about 1% relative error."""
    tables = Tables(spark, data_dir)
    return summaries.estimate_genre_audience(tables.ratings, tables.catalog)


def similar_movies_by_ratings(
    spark: SparkSession, data_dir: str, *, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Find each movie's top-k similar movies by Jaccard similarity of the users who liked them."""
    return find_similar_movies(Tables(spark, data_dir).ratings, k, min_shared)


def liked_together_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_users: int = 10,
    one_in: int = 50,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules that predict another liked movie from a set of liked movies."""
    return mine_association_rules(
        Tables(spark, data_dir).ratings, min_users, one_in, min_confidence
    )
