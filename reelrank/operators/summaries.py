"""Summary statistics of the ratings by movie, user, genre and month.

All summaries use partial aggregation before rows are shuffled by movie or user, and window functions run only on the
small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    col,
    count_distinct,
    desc,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    when,
)

from reelrank.functions.aggregates import rating_count_and_sum, mean_rating, sum_columns
from reelrank.functions.dates import is_epoch_seconds, parse_release_date, utc_month
from reelrank.functions.genres import all_genre_labels, labels_to_mask
from reelrank.functions.profiles import age_band, normalize_sex
from reelrank.functions.ratings import VALID_STARS, is_valid
from reelrank.operators.catalog import explode_movie_genres
from reelrank.operators.cleaning import get_latest_ratings
from reelrank.operators.ranking import top_k_per_group
from reelrank.schemas import GENRES
from reelrank.sources.storage import repartition_if_large

ALL = "all"
# Sketches of 2 ** 14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def dataset_summary(ratings: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct users, distinct movies and ratings."""
    return ratings.selectExpr(
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT movie_id) AS n_items",
        "count(*) AS n_ratings",
    )


def compute_movie_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute rating statistics per catalogue movie. The exact median comes from the star histogram, avoiding a sort."""
    star_counts_sql = ", ".join(f"count_if(rating = {star})" for star in VALID_STARS)
    # Counting distinct raters keeps aggregation state for every (movie, user) pair.
    stats = (
        repartition_if_large(
            ratings.filter(is_valid()), ratings.count(), "movie_id", "user_id"
        )
        .groupBy("movie_id")
        .agg(
            *rating_count_and_sum(),
            count_distinct("user_id").alias("n_users"),
            expr(f"array({star_counts_sql}) AS star_counts"),
        )
    )
    return catalog.join(stats, "movie_id", "left").select(
        "movie_id",
        "title",
        parse_release_date().alias("release_date"),
        expr("coalesce(n_ratings, 0) AS n_ratings"),
        expr("coalesce(n_users, 0) AS n_users"),
        mean_rating(),
        (
            (
                _rating_at_position("(n_ratings + 1) div 2")
                + _rating_at_position("n_ratings div 2 + 1")
            )
            / 2
        ).alias("median_rating"),
        expr(
            f"coalesce(star_counts, array_repeat(0L, {len(VALID_STARS)})) AS star_counts"
        ),
    )


def _rating_at_position(position_sql: str) -> Column:
    """Return the rating at a 1-based position in sorted order, derived from the ``star_counts`` histogram."""
    cumulative_counts = [
        " + ".join(f"star_counts[{index}]" for index in range(length))
        for length in range(1, len(VALID_STARS))
    ]
    return expr(
        " + ".join(
            [
                str(VALID_STARS[0]),
                *(f"int({count} < {position_sql})" for count in cumulative_counts),
            ]
        )
    )


def compute_user_activity(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each registered user's rating and movie counts, mean rating, first and last rating time, and top genre."""
    timestamp = when(is_epoch_seconds(), col("unix_timestamp"))
    genre_counts_sql = ", ".join(
        f"sum(n_ratings * getbit(genre_mask, {bit}))" for bit in range(len(GENRES))
    )
    stats = (
        ratings.filter(is_valid())
        .groupBy("user_id", "movie_id")
        .agg(
            *rating_count_and_sum(),
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        )
        .join(
            catalog.select("movie_id", labels_to_mask().alias("genre_mask")),
            "movie_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("n_ratings", "total"),
            F.count("*").alias("n_movies"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            expr(f"array({genre_counts_sql}) AS by_genre"),
        )
    )
    max_count = array_max("by_genre")
    top_genre = when(
        max_count > 0,
        element_at(
            all_genre_labels(), array_position("by_genre", max_count).cast("int")
        ),
    )
    return users.join(stats, "user_id", "left").select(
        "user_id",
        expr("coalesce(n_ratings, 0) AS n_ratings"),
        expr("coalesce(n_movies, 0) AS n_movies"),
        mean_rating(),
        "first_time",
        "last_time",
        top_genre.alias("top_genre"),
    )


def compute_genre_demographics(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate each genre's ratings by sex and age band, with subtotals labelled ``all``.

    Each user has exactly one sex and age band, so distinct user counts are additive and the subtotals can be rolled up
    from the few detail rows.
    """
    profiles = users.select(
        "user_id", normalize_sex().alias("sex"), age_band().alias("age_band")
    )
    details = (
        ratings.filter(is_valid())
        .join(explode_movie_genres(catalog), "movie_id")
        .groupBy("user_id", "genre")
        .agg(*rating_count_and_sum())
        .join(profiles, "user_id")
        .groupBy("genre", "sex", "age_band")
        .agg(*sum_columns("n_ratings", "total"), F.count("*").alias("n_users"))
    )
    grouping_sets = [
        ["genre", "sex", "age_band"],
        ["genre", "sex"],
        ["genre", "age_band"],
        ["genre"],
    ]
    return (
        details.groupingSets(grouping_sets, "genre", "sex", "age_band")
        .agg(*sum_columns("n_ratings", "n_users", "total"))
        .fillna(ALL, ["sex", "age_band"])
        .select("genre", "sex", "age_band", "n_ratings", "n_users", mean_rating())
    )


def rank_movies_by_genre(
    ratings: DataFrame, catalog: DataFrame, k: int = 10, min_votes: int = 20
) -> DataFrame:
    """Return the ``k`` highest-rated movies per genre. Only a user's latest rating of a movie counts as a vote."""
    votes = (
        get_latest_ratings(ratings.filter(is_valid()))
        .groupBy("movie_id")
        .agg(*rating_count_and_sum())
        .filter(col("n_ratings") >= min_votes)
        .select("movie_id", col("n_ratings").alias("n_votes"), mean_rating())
    )
    candidates = votes.join(catalog, "movie_id").withColumn("genre", explode("genres"))
    top_movies = top_k_per_group(
        candidates, ["genre"], [desc("mean_rating"), desc("n_votes"), "movie_id"], k
    )
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "n_votes", "mean_rating"
    )


def _with_month(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid() & is_epoch_seconds()).withColumn(
        "month_start", utc_month(col("unix_timestamp"))
    )


def compute_genre_trend(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each genre's monthly rating count and mean, plus the count's month-over-month change and running total."""
    monthly_stats = (
        _with_month(ratings)
        .groupBy("movie_id", "month_start")
        .agg(*rating_count_and_sum())
        .join(explode_movie_genres(catalog), "movie_id")
        .groupBy("genre", "month_start")
        .agg(*sum_columns("n_ratings", "total"))
    )
    window = Window.partitionBy("genre").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return monthly_stats.select(
        "genre",
        "month_start",
        "n_ratings",
        mean_rating(),
        when(is_consecutive, col("n_ratings") - lag("n_ratings").over(window)).alias(
            "n_change"
        ),
        F.sum("n_ratings").over(window).alias("n_so_far"),
    )


def estimate_genre_audience(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the number of distinct raters per genre, by month and overall.

    Tasks shuffle one HyperLogLog sketch per genre and month instead of user ids. The overall estimate comes from the
    union of the monthly sketches.
    """
    monthly_sketches = (
        _with_month(ratings)
        .join(explode_movie_genres(catalog), "movie_id")
        .groupBy("genre", "month_start")
        .agg(
            F.count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("raters"),
        )
    )
    periods = explode(array(expr("left(string(month_start), 7)"), lit(ALL)))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("genre", "period")
        .agg(
            *sum_columns("n_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("n_users"),
        )
    )
