"""Validate, deduplicate and filter ratings for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from reelrank.functions.dates import is_epoch_seconds
from reelrank.functions.profiles import has_complete_profile
from reelrank.functions.ratings import has_ids, has_valid_stars, is_liked, is_valid
from reelrank.session import BROADCAST_ROWS
from reelrank.sources.storage import materialize


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, by timestamp (nulls count as oldest) and then file position."""
    latest = F.max(struct("unix_timestamp", "file_pos", "rating")).alias("last")
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(latest)
        .select("user_id", "movie_id", "last.*")
    )


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with at least one rating of 4 or 5."""
    return ratings.filter(is_liked()).select("user_id", "movie_id").distinct()


def _first_row_error() -> Column:
    """Return a rating's first row-level validation error, or null if there is none."""
    return (
        when(~has_ids(), "missing_id")
        .when(~has_valid_stars(), "bad_rating")
        .when(~is_epoch_seconds().eqNullSafe(True), "bad_time")
    )


def check_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``status``: the first validation error, ``superseded`` if the pair has a later valid rating, or ``ok``.

    The latest rating per user-movie pair is found by aggregation and joined back on its unique ``file_pos``, so a
    heavily duplicated pair never skews a single task.
    """
    latest_ratings = get_latest_ratings(ratings.filter(_first_row_error().isNull()))
    status = coalesce(
        _first_row_error(),
        when(col("unknown_user_id"), "unknown_user")
        .when(col("unknown_movie_id"), "unknown_movie")
        .when(isnull("is_last"), "superseded")
        .otherwise("ok"),
    )
    flagged = _flag_unknown_ids(
        _flag_unknown_ids(ratings, ratings, users, "user_id"),
        ratings,
        movies,
        "movie_id",
    )
    joined = flagged.join(
        latest_ratings.selectExpr("file_pos", "true AS is_last"), "file_pos", "left"
    )
    return joined.select(*ratings.columns, status.alias("status"))


def _flag_unknown_ids(
    df: DataFrame, ratings: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Add ``unknown_<key>`` to ``df``, which derives from ``ratings``, flagging ids missing from ``dimension``.

    If the dimension table is too large to broadcast, join against the rated ids missing from it instead. When there
    are few of them, Spark detects this from their materialized size and avoids shuffling ``df``.
    """
    flag_column = f"unknown_{key}"
    if dimension.count() <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(
            dimension.select(key, lit(False).alias(flag_column)), key, "left"
        ).fillna({flag_column: True})
    # An anti-join could be pushed below the distinct(), and would then shuffle every rating's id.
    rated_ids = (
        ratings.select(key)
        .distinct()
        .join(dimension.selectExpr(key, "true AS known"), key, "left")
    )
    unknown_ids = materialize(rated_ids.filter("known IS NULL").select(key))
    return df.join(
        unknown_ids.select(key, lit(True).alias(flag_column)), key, "left"
    ).fillna({flag_column: False})


def eligible_ratings(
    ratings: DataFrame, users: DataFrame, min_ratings: int = 20
) -> DataFrame:
    """Return the valid ratings of users with a complete profile and at least ``min_ratings`` valid ratings."""
    valid_ratings = ratings.filter(is_valid())
    active_users = (
        valid_ratings.groupBy("user_id").count().filter(col("count") >= min_ratings)
    )
    eligible_users = materialize(
        active_users.join(
            users.filter(has_complete_profile()), "user_id", "left_semi"
        ).select("user_id")
    )
    return valid_ratings.join(eligible_users, "user_id", "left_semi").select(
        ratings.columns
    )
