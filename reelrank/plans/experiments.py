"""Train and evaluate models on held-out ratings, against each other and against baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, lit

from reelrank.functions.ratings import is_valid
from reelrank.model.cold_start import fit_cold_start
from reelrank.model.evaluation import evaluate, list_overlap, ranking_metrics
from reelrank.model.factors import (
    MODEL_DIR,
    FactorModel,
    Settings,
    load_model,
    load_user_vectors,
    save_model,
    check_model_destination,
)
from reelrank.model.offsets import fit_rating_offsets
from reelrank.model.training import fit_model, fit_models, refine_model
from reelrank.operators import splits
from reelrank.operators.cleaning import get_liked_pairs
from reelrank.session import run_concurrently
from reelrank.sources.storage import materialize, create_small_df, union_all
from reelrank.sources.tables import Output, Tables


def train_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    n_held_out: int = 10,
) -> DataFrame:
    """Hold out each user's first ratings and predict them with a model trained on the rest."""
    train, test = _split_holdout(Tables(spark, data_dir).ratings, n_held_out)
    return fit_model(train, settings).predict(
        test.select("file_pos", "user_id", "movie_id", "rating")
    )


def holdout_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    n_held_out: int = 10,
    k: int = 10,
) -> DataFrame:
    """Compute holdout ranking metrics for the model and a popularity baseline, recommending only unseen movies.

    Low rating error does not guarantee good rankings. Metrics are averaged over training users with a held-out like.
    """
    train, test = _split_holdout(Tables(spark, data_dir).ratings, n_held_out)
    model = fit_model(train, settings)
    like_counts = materialize(
        get_liked_pairs(train)
        .groupBy("movie_id")
        .agg(expr("array(double(count(*))) AS features"))
    )
    popularity = FactorModel(
        model.users.selectExpr("user_id", "array(1D) AS features"), like_counts
    )

    def evaluate_recommender(name: str, recommender: FactorModel) -> DataFrame:
        recommendations = recommender.top_movies(k, exclude=train)
        user_metrics = ranking_metrics(recommendations, test, k).drop(
            "user_id", "n_liked", "n_hits"
        )
        means = [avg(metric).alias(metric) for metric in user_metrics.columns]
        return user_metrics.agg(
            lit(name).alias("recommender"), count("*").alias("n_users"), *means
        )

    return union_all(
        [
            evaluate_recommender("model", model),
            evaluate_recommender("popularity", popularity),
        ]
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = Settings(),
    k: int = splits.N_FOLDS,
) -> DataFrame:
    """Estimate the model's RMSE using k-fold cross-validation with contiguous folds."""
    ratings = Tables(spark, data_dir).ratings
    folds = [
        (ratings.filter(~is_test), ratings.filter(is_test))
        for is_test in splits.build_fold_conditions(ratings, k).values()
    ]
    models = fit_models([train for train, _ in folds], [settings])
    results = run_concurrently(
        spark, [partial(evaluate, model, *fold) for model, fold in zip(models, folds)]
    )
    rmses = [result.rmse for result in results if result.rmse is not None]
    return create_small_df(
        spark,
        [
            (fold_number, *result, fmean(rmses) if rmses else None)
            for fold_number, result in enumerate(results, 1)
        ],
        "fold int, n_train long, n_scored long, n_dropped long, baseline_rmse double, rmse double, mean_rmse double",
    )


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = Settings(),
    ranks: Sequence[int] = (10, 20),
    regularisations: Sequence[float] = (0.05, 0.1, 0.2),
    overwrite: bool = False,
) -> DataFrame:
    """Run a grid search over ``ranks`` and ``regularisations``, validate on the first fold, and save the best model."""
    model_path = check_model_destination(
        spark, Output(spark, output_dir).path(MODEL_DIR), overwrite
    )
    ratings = Tables(spark, data_dir).ratings
    is_test = splits.build_fold_conditions(ratings)[1]
    train = ratings.filter(~is_test)
    test = ratings.filter(is_test)
    grid = [
        replace(settings, rank=rank, regularisation=reg_param)
        for rank, reg_param in product(ranks, regularisations)
    ]
    models = fit_models([train], grid)
    results = run_concurrently(
        spark, [partial(evaluate, model, train, test) for model in models]
    )
    rmses = [math.inf if result.rmse is None else result.rmse for result in results]
    best_index = rmses.index(min(rmses))
    save_model(models[best_index], model_path, overwrite)
    return create_small_df(
        spark,
        [
            (
                i + 1,
                params.rank,
                params.regularisation,
                result.n_scored,
                result.baseline_rmse,
                result.rmse,
                i == best_index,
            )
            for i, (params, result) in enumerate(zip(grid, results))
        ],
        "candidate int, model_rank int, regularisation double, n_scored long,"
        " baseline_rmse double, rmse double, is_best boolean",
    )


def recommendation_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    candidate_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Measure the overlap between the top-k recommendations of the saved model and a candidate.

    The candidate is loaded from ``candidate_dir``, and defaults to the saved model after one more training iteration.
    """
    saved = load_model(spark, model_dir or data_dir)
    if candidate_dir:
        candidate = load_model(spark, candidate_dir)
    else:
        candidate, _ = refine_model(saved, Tables(spark, data_dir).ratings, sweeps=1)
    return list_overlap(saved.top_movies(k), candidate.top_movies(k))


def bias_baseline(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10, damping: float = 10
) -> DataFrame:
    """Fit user and movie biases as a baseline for the recommender."""
    return fit_rating_offsets(Tables(spark, data_dir).ratings, sweeps, damping)


def train_cold_start_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train on demographic and genre features for users in the saved model, and predict ratings for other users."""
    tables = Tables(spark, data_dir)
    known_users = load_user_vectors(spark, model_dir or data_dir)
    valid = tables.ratings.filter(is_valid()).drop("unix_timestamp")
    train, test = (
        valid.join(known_users, "user_id", how).select(valid.columns)
        for how in ("left_semi", "left_anti")
    )
    return fit_cold_start(train, tables.users, tables.catalog).predict(test)


def _split_holdout(ratings: DataFrame, n_held_out: int) -> tuple[DataFrame, DataFrame]:
    ratings_with_split = splits.capped_holdout(ratings, 1, n_held_out).filter(
        is_valid()
    )
    return splits.split_train_test(
        materialize(ratings_with_split.drop("unix_timestamp"))
    )
