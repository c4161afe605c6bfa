"""Last-touch attribution of ratings to the searches that showed the rated movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    last,
    struct,
    unix_seconds,
)

from reelrank.functions.aggregates import rating_count_and_sum, sum_columns
from reelrank.functions.dates import SECONDS_PER_DAY, utc_date
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.operators.ranking import explode_with_rank


def compute_conversions(
    search_results: DataFrame,
    ratings: DataFrame,
    lookback_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Count impressions and conversions (impressions that led to a rating) by ``search_day`` and ``rank``.

    ``search_results`` has ``request_id``, ``requested_at``, ``user_id`` and the ``movie_ids`` shown. Each rating is
    attributed to the user's latest search that showed the movie 1 to ``lookback_seconds`` whole seconds earlier.
    """
    request_time = unix_seconds("requested_at")
    impressions = explode_with_rank(
        search_results.withColumns(
            {"time": request_time, "search_day": utc_date(request_time)}
        ),
        "movie_ids",
    )
    group_keys = ["search_day", "rank"]
    per_request = (
        _attribute_ratings(impressions, ratings, lookback_seconds)
        .groupBy("request_id", *group_keys)
        .agg(*sum_columns("n_ratings", "total"))
    )
    conversions = per_request.groupBy(group_keys).agg(
        count("*").alias("n"), *sum_columns("n_ratings", "total")
    )
    return (
        impressions.groupBy(group_keys)
        .count()
        .join(conversions, group_keys, "left")
        .selectExpr(
            *group_keys,
            "count AS n_shown",
            "coalesce(n, 0) AS n_converted",
            "coalesce(n, 0) / count AS conversion_rate",
            "total / n_ratings AS mean_rating",
        )
    )


def _attribute_ratings(
    impressions: DataFrame, ratings: DataFrame, lookback_seconds: int
) -> DataFrame:
    """As-of join ratings to searches in a single time-ordered pass over each user-movie pair's events.

    Both sides are first aggregated to one row per pair and second, then bucketed into periods of ``lookback_seconds``.
    This bounds the window partition size, even for a shared account's searches for a popular movie.
    """
    join_keys = ["user_id", "movie_id"]
    latest_search = F.max(
        struct("requested_at", "request_id", "search_day", "rank", "time")
    ).alias("search")
    period = floor(col("time") / lookback_seconds)
    ratings_by_second = ratings.filter("unix_timestamp IS NOT NULL").groupBy(
        *join_keys, col("unix_timestamp").alias("time")
    )
    rated_impressions = impressions.join(
        prepare_for_skew_join(ratings.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    searches = (
        rated_impressions.groupBy(*join_keys, "time")
        .agg(latest_search)
        .withColumn("period", explode(array(period, period + 1)))
    )
    events = searches.unionByName(
        ratings_by_second.agg(*rating_count_and_sum()).withColumn("period", period),
        allowMissingColumns=True,
    )

    # Ratings sort before searches in the same second, so they can only match an earlier search.
    window = Window.partitionBy(*join_keys, "period").orderBy(
        "time", isnotnull("search")
    )
    matched = events.withColumn("last", last("search", ignorenulls=True).over(window))
    attributed = matched.filter(
        isnotnull("n_ratings") & (col("time") <= col("last.time") + lookback_seconds)
    )
    return attributed.select("last.*", "n_ratings", "total")
