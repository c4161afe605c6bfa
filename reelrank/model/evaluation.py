"""Evaluation metrics for rating predictions and movie rankings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from reelrank.functions.aggregates import rmse, sum_columns
from reelrank.functions.dates import utc_date
from reelrank.functions.genres import all_genre_labels, labels_to_mask
from reelrank.functions.profiles import normalize_occupation
from reelrank.functions.ratings import is_valid
from reelrank.model.factors import FactorModel
from reelrank.operators.cleaning import get_liked_pairs
from reelrank.session import BROADCAST_ROWS
from reelrank.sources.storage import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


class Evaluation(NamedTuple):
    """Test metrics. ``baseline_rmse`` is the RMSE of always predicting the training mean on the same scored ratings."""

    n_train: int
    n_scored: int
    n_dropped: int
    baseline_rmse: float | None
    rmse: float | None


def evaluate(model: FactorModel, train: DataFrame, test: DataFrame) -> Evaluation:
    """Evaluate a model on the valid test ratings. Ratings with a cold-start user or movie count as dropped."""
    n_train, train_mean = (
        train.filter(is_valid()).selectExpr("count(*)", "avg(rating)").first()
    )
    baseline = when(col("prediction").isNotNull(), lit(train_mean).cast("double"))
    is_scored = isnotnull("prediction")
    metrics = _score_distinct_ratings(model, test.filter(is_valid())).agg(
        _weighted_count(is_scored),
        _weighted_count(~is_scored),
        _weighted_rmse(baseline),
        _weighted_rmse(col("prediction")),
    )
    return Evaluation(n_train, *metrics.first())


def compare_models(
    old_model: FactorModel, new_model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Return one row comparing a model fitted on ``ratings`` with an older one: coverage, and RMSE where both apply.

    Only movies in both models are scored, which avoids shuffling user vectors for a long tail of new movies.
    """
    shared_model = FactorModel(
        new_model.users,
        materialize(new_model.movies.join(old_model.movies, "movie_id", "left_semi")),
        new_model.settings,
    )
    old_scored = old_model.score(
        ratings.join(new_model.movies, "movie_id", "left_semi")
    )
    predictions = shared_model.score(
        old_scored.selectExpr(*ratings.columns, "prediction AS old_prediction")
    ).filter("NOT cold_user")
    errors = predictions.agg(
        count("*").alias("n_ratings"),
        count("old_prediction").alias("n_compared"),
        rmse("old_prediction").alias("old_rmse"),
        rmse(F.expr("if(old_prediction IS NULL, NULL, prediction)")).alias("new_rmse"),
    )
    count_inputs = {
        "n_users": new_model.users,
        "n_movies": new_model.movies,
        "n_new_users": new_model.users.join(old_model.users, "user_id", "left_anti"),
        "n_new_movies": new_model.movies.join(
            old_model.movies, "movie_id", "left_anti"
        ),
    }
    counts = [
        df.agg(count("*")).scalar().alias(name) for name, df in count_inputs.items()
    ]
    return errors.select("n_ratings", *counts, "n_compared", "old_rmse", "new_rmse")


def summarize_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the counts of scored, dropped and invalid ratings, and the RMSE of the scored ones."""
    is_scored = is_valid() & isnotnull("prediction")
    return _score_distinct_ratings(model, ratings).agg(
        _weighted_count(is_scored).alias("n_scored"),
        _weighted_count(is_valid() & ~is_scored).alias("n_dropped"),
        _weighted_count(~is_valid()).alias("n_invalid"),
        _weighted_rmse(when(is_scored, col("prediction"))).alias("rmse"),
    )


def _score_distinct_ratings(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Score the ratings. Each output row represents ``count`` identical ratings.

    If the movie table is too large to broadcast, the join shuffles user vectors, so duplicates are aggregated first.
    """
    rating_rows = ratings.select("user_id", "movie_id", "rating")
    if model.movies.count() <= BROADCAST_ROWS.of(ratings.sparkSession):
        return model.score(rating_rows.withColumn("count", lit(1)))
    return model.score(rating_rows.groupBy(rating_rows.columns).count())


def _weighted_count(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def _weighted_rmse(prediction: Column) -> Column:
    squared_error_sum = F.sum(col("count") * F.pow(col("rating") - prediction, 2))
    return sqrt(try_divide(squared_error_sum, _weighted_count(prediction.isNotNull())))


def error_by_segment(
    model: FactorModel, ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute RMSE and MAE by occupation and genre.

    Duplicates are aggregated first, so each distinct rating is scored once. Errors are pre-aggregated by genre mask
    before being exploded into individual genres.
    """
    rating_counts = (
        ratings.filter(is_valid()).groupBy("user_id", "movie_id", "rating").count()
    )
    enriched = rating_counts.join(
        catalog.select("movie_id", labels_to_mask().alias("genre_mask")), "movie_id"
    ).join(
        users.select("user_id", normalize_occupation().alias("occupation")), "user_id"
    )
    sum_exprs = {
        "n_ratings": "sum(count)",
        "n_scored": "sum(if(prediction IS NULL, 0, count))",
        "squared": "sum(count * pow(rating - prediction, 2))",
        "absolute": "sum(count * abs(rating - prediction))",
    }
    return (
        model.score(enriched)
        .groupBy("occupation", "genre_mask")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in sum_exprs.items()))
        .select("*", posexplode(all_genre_labels()).alias("bit", "genre"))
        .filter("getbit(genre_mask, bit) = 1")
        .groupBy("occupation", "genre")
        .agg(*sum_columns(*sum_exprs))
        .selectExpr(
            "occupation",
            "genre",
            "n_ratings",
            "n_scored",
            "sqrt(try_divide(squared, n_scored)) AS rmse",
            "try_divide(absolute, n_scored) AS mae",
        )
    )


def error_quantiles(
    model: FactorModel, ratings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the absolute error for each rating value, using mergeable sketches."""
    abs_error = F.abs(col("rating") - col("prediction"))
    quantiles = percentile_approx(
        abs_error, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        model.predict(ratings.filter(is_valid()))
        .groupBy("rating")
        .agg(
            count("*").alias("n_scored"),
            quantiles.alias("abs_error"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("rating", "n_scored", inline(arrays_zip("pct", "abs_error")))
        .select("rating", "pct", "n_scored", "abs_error")
    )


def ranking_metrics(
    recommendations: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Compute per-user precision, recall, reciprocal rank and NDCG at ``k``, treating liked movies as relevant."""
    joined = (
        get_liked_pairs(ratings)
        .withColumn("liked", lit(True))
        .join(recommendations, ["user_id", "movie_id"], "full")
    )
    ideal_dcg = f"aggregate(sequence(1L, least(n_liked, {k})), 0D, (gain, place) -> gain + 1 / log2(place + 1))"
    return (
        joined.withColumn("hit", F.expr("if(liked, rank, NULL)"))
        .groupBy("user_id")
        .agg(
            count("liked").alias("n_liked"),
            count("rank").alias("n_listed"),
            count("hit").alias("n_hits"),
            F.min("hit").alias("first_hit"),
            F.expr("sum(1 / log2(hit + 1)) AS found_gain"),
        )
        .filter("n_liked > 0 AND n_listed > 0")
        .selectExpr(
            "user_id",
            "n_liked",
            "n_hits",
            f"n_hits / {k} AS precision_at_{k}",
            f"n_hits / n_liked AS recall_at_{k}",
            "coalesce(1 / first_hit, 0) AS reciprocal_rank",
            f"coalesce(found_gain, 0) / {ideal_dcg} AS ndcg_at_{k}",
        )
    )


def list_overlap(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Count users by ``n_kept``, the number of their current recommendations that are also in the proposed list."""
    flagged = current.join(
        proposed.selectExpr("user_id", "movie_id", "true AS kept"),
        ["user_id", "movie_id"],
        "left",
    )
    overlap_by_user = flagged.groupBy("user_id").agg(count("kept").alias("n_kept"))
    return overlap_by_user.groupBy("n_kept").agg(count("*").alias("n_users"))


def search_coverage(
    movie_vectors: DataFrame, requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count distinct search requests by UTC day and outcome: answered, or the reason the model cannot answer."""
    return (
        requests.select(
            "request_id",
            utc_date(unix_seconds("requested_at")).alias("search_day"),
            "movie_id",
        )
        .distinct()
        .groupBy("search_day", "movie_id")
        .count()
        .join(
            movie_vectors.selectExpr("movie_id", "true AS in_model"), "movie_id", "left"
        )
        .join(catalog.selectExpr("movie_id", "true AS in_catalog"), "movie_id", "left")
        .withColumn(
            "outcome",
            when(isnull("movie_id"), "no_id")
            .when(col("in_model"), "answered")
            .when(col("in_catalog"), "not_in_model")
            .otherwise("no_such_movie"),
        )
        .groupBy("search_day", "outcome")
        .agg(F.sum("count").alias("n_requests"), count("movie_id").alias("n_movies"))
    )


def compute_movie_exposure(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """For each catalog movie, count the top-``k`` lists that contain it and the users who rated it."""
    recommendations = model.top_movies(k)
    exposure = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_lists"), F.min("rank").alias("best_rank")
    )
    rater_counts = (
        ratings.filter(is_valid())
        .groupBy("movie_id")
        .agg(count_distinct("user_id").alias("n_raters"))
    )
    n_users = model.users.agg(count("*")).scalar()
    return (
        catalog.select("movie_id")
        .join(
            model.movies.selectExpr("movie_id", "true AS in_model"), "movie_id", "left"
        )
        .join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna({"in_model": False, "n_lists": 0, "n_raters": 0})
        .withColumn("list_share", try_divide("n_lists", n_users))
        .select(
            "movie_id", "in_model", "n_lists", "best_rank", "list_share", "n_raters"
        )
    )
