"""Test the solver against a dense NumPy reference, and training jobs for accuracy on held-out ratings."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelrank import schemas
from reelrank.functions.ratings import is_valid
from reelrank.model.evaluation import evaluate
from reelrank.model.factors import Settings, load_model
from reelrank.model.training import fit_model
from reelrank.plans import (
    common_sql,
    experiments,
    serving,
    splitting_sql,
)
from reelrank.sources.tables import Tables
from tests.comparing import assert_same_rows, run_query, collect_rows, collect_vectors
from tests.odd_tables import table, write_tables

FAST_SETTINGS = Settings(iterations=3)


def read_valid_ratings(data_dir):
    return run_query(
        data_dir, f"SELECT user_id, movie_id, rating FROM {common_sql.VALID_RATINGS}"
    )


def by_movie(ratings):
    return [(movie, user, rating) for user, movie, rating in ratings]


def solve_ridge_factors(ratings, fixed_factors):
    """Solve each user's or movie's factors by ridge regression on the fixed factors, with one row per rating."""
    grouped, factors = defaultdict(list), {}
    for entity_id, fixed_id, rating in ratings:
        grouped[entity_id].append((fixed_factors[fixed_id], rating))
    for entity_id, rows in grouped.items():
        x, y = map(np.array, zip(*rows))
        factors[entity_id] = np.linalg.solve(
            x.T @ x + 0.05 * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def reference_top_k(vector, candidates, k):
    scores = {key: math.fsum(vector * features) for key, features in candidates.items()}
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def assert_close(actual, expected, tolerance=1e-5):
    assert set(actual) == set(expected)
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def compute_rmse(pairs):
    return math.sqrt(
        np.mean([(rating - prediction) ** 2 for rating, prediction in pairs])
    )


def test_fold_in_new_users_matches_reference_factors_and_recommendations(
    spark, odd_dir, either_path, tmp_path
):
    model = load_model(spark, odd_dir)
    known_users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    ratings = [
        row
        for row in read_valid_ratings(odd_dir)
        if row[0] not in known_users and row[1] in movies
    ]
    new_users = solve_ridge_factors(ratings, movies)
    rating_counts = Counter(row[0] for row in ratings)
    expected = []
    for user, vector in new_users.items():
        expected += [
            (user, rank, *entry, rating_counts[user])
            for rank, entry in enumerate(reference_top_k(vector, movies, 10), 1)
        ]
    assert_same_rows(
        collect_rows(serving.fold_in_new_users(spark, odd_dir, str(tmp_path))), expected
    )
    assert_close(
        dict(
            run_query(str(tmp_path), "SELECT user_id, features FROM new_user_factors")
        ),
        new_users,
        1e-9,
    )


def test_fold_in_new_movies_matches_reference_related_movies(spark, odd_dir):
    model = load_model(spark, odd_dir)
    users = collect_vectors(model.users)
    known_movies = collect_vectors(model.movies)
    ratings = [
        row
        for row in by_movie(read_valid_ratings(odd_dir))
        if row[0] not in known_movies and row[1] in users
    ]
    expected = []
    for seed_movie, vector in solve_ridge_factors(ratings, users).items():
        scaled_scores = Counter()
        for user, _ in reference_top_k(vector, users, 5):
            scaled_scores.update(
                {
                    movie: 60 // rank
                    for rank, (movie, _) in enumerate(
                        reference_top_k(users[user], known_movies, 5), 1
                    )
                }
            )
        ranked = sorted(scaled_scores, key=lambda movie: (-scaled_scores[movie], movie))
        expected += [
            (seed_movie, movie, scaled_scores[movie] / 60, rank)
            for rank, movie in enumerate(ranked, 1)
        ]
    assert_same_rows(collect_rows(serving.fold_in_new_movies(spark, odd_dir)), expected)


def test_fit_model_matches_accuracy_of_loaded_mllib_als_model(
    spark, medium_dir, tmp_path
):
    ratings = (
        Tables(spark, medium_dir)
        .ratings.filter(is_valid())
        .filter(f"greatest(user_id, movie_id) < {2**31}")
    )
    train = ratings.filter("xxhash64(file_pos) % 10 != 0")
    test = ratings.filter("xxhash64(file_pos) % 10 = 0")
    mllib_model = ALS(
        rank=20,
        maxIter=10,
        regParam=0.05,
        userCol="user_id",
        itemCol="movie_id",
        seed=1,
    ).fit(train)
    mllib_model.save(f"{tmp_path}/als")
    mllib_metrics, metrics = (
        evaluate(model, train, test)
        for model in (load_model(spark, f"{tmp_path}/als"), fit_model(train))
    )
    assert (metrics.n_scored, metrics.n_dropped) == (
        mllib_metrics.n_scored,
        mllib_metrics.n_dropped,
    )
    assert metrics.rmse < 1.01 * mllib_metrics.rmse < 0.9 * mllib_metrics.baseline_rmse


def test_model_recall_beats_popularity_baseline_on_synthetic_preferences(
    spark, planted_dir
):
    metrics_df = experiments.holdout_ranking_quality(
        spark, planted_dir, settings=Settings(rank=6, iterations=5)
    )
    model_metrics, popularity_metrics = sorted(metrics_df.collect())
    assert model_metrics.n_users == popularity_metrics.n_users > 100
    assert model_metrics.recall_at_10 > 0.75 and popularity_metrics.recall_at_10 < 0.3


def test_holdout_predictions_cover_scorable_ratings_and_beat_mean_baseline(
    spark, ratings_dir
):
    predictions = collect_rows(
        experiments.train_holdout_predictions(spark, ratings_dir)
    )
    split_sql = (
        f"({splitting_sql.HOLDOUT_SPLIT}) WHERE {common_sql.IS_VALID} AND side_a"
    )
    train = run_query(
        ratings_dir, f"SELECT user_id, movie_id, rating FROM {split_sql} = 'train'"
    )
    test = run_query(
        ratings_dir,
        f"SELECT file_pos, user_id, movie_id, rating FROM {split_sql} = 'test'",
    )
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    mean = np.mean([row[2] for row in train])
    assert sorted(row[:4] for row in predictions) == sorted(
        row for row in test if row[1] in users and row[2] in movies
    )
    assert (
        0.5
        < compute_rmse(row[3:] for row in predictions)
        < 0.9 * compute_rmse((row[3], mean) for row in predictions)
    )


def test_cross_validation_evaluates_every_fold(spark, ratings_dir):
    folds = experiments.cross_validate(
        spark, ratings_dir, settings=FAST_SETTINGS
    ).collect()
    kfold_sql = f"({splitting_sql.KFOLD_SPLIT}) WHERE {common_sql.IS_VALID}"
    sizes = dict(
        run_query(ratings_dir, f"SELECT fold, count(*) FROM {kfold_sql} GROUP BY fold")
    )
    assert {row.fold: row.n_scored + row.n_dropped for row in folds} == sizes
    for row in folds:
        assert row.n_train == sum(sizes.values()) - sizes[row.fold]
        assert row.rmse < 0.9 * row.baseline_rmse
        assert row.mean_rmse == pytest.approx(np.mean([fold.rmse for fold in folds]))


def test_tuning_saves_candidate_with_lowest_rmse(spark, ratings_dir, tmp_path):
    tuning_df = experiments.tune_model(
        spark,
        ratings_dir,
        str(tmp_path),
        settings=FAST_SETTINGS,
        regularisations=(0.05, 0.5),
    )
    candidates = tuning_df.collect()
    assert [row[:3] for row in candidates] == [
        (1, 10, 0.05),
        (2, 10, 0.5),
        (3, 20, 0.05),
        (4, 20, 0.5),
    ]
    (best,) = [row for row in candidates if row.is_best]
    assert best.rmse == min(row.rmse for row in candidates) < 0.85 * best.baseline_rmse
    assert load_model(spark, str(tmp_path / "model")).settings == Settings(
        best.model_rank, 3, best.regularisation
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_cold_start_predicts_all_ratings_of_unknown_users(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_rows(experiments.train_cold_start_model(spark, data_dir))
    valid_ratings_sql = f"{common_sql.VALID_RATINGS} r SEMI JOIN users USING (user_id) SEMI JOIN movies USING (movie_id)"
    cold_start_sql = f"{valid_ratings_sql} ANTI JOIN user_factors USING (user_id)"
    test = run_query(
        data_dir, f"SELECT file_pos, user_id, movie_id, rating FROM {cold_start_sql}"
    )
    assert sorted(row[:4] for row in predictions) == sorted(test)
    assert all(math.isfinite(row[4]) for row in predictions)
    if tables == "medium_dir":
        [(mean,)] = run_query(
            data_dir,
            f"SELECT avg(rating) FROM {valid_ratings_sql} SEMI JOIN user_factors USING (user_id)",
        )
        assert compute_rmse(row[3:] for row in predictions) < 0.99 * compute_rmse(
            (row[3], mean) for row in predictions
        )


def test_cold_start_learns_rare_occupations_without_test_leakage(spark, tmp_path):
    """Each of 200 occupations has a fixed rating. Ratings from unknown users (a third) must not leak into training."""
    occupations = [
        occupation
        for occupation in range(200)
        for _ in range(9 if occupation < 50 else 3)
    ]
    movies = [(movie, None, None, None, None, *[0] * 19) for movie in range(100)]
    base_tables = {
        "users": table(
            schemas.USERS,
            [
                (user, 30, "F", f"job {occupation}", None)
                for user, occupation in enumerate(occupations)
            ],
        ),
        "movies": table(schemas.MOVIES, movies),
        "user_factors": table(
            schemas.USER_FACTORS,
            [(user, [0.0]) for user in range(len(occupations)) if user % 3],
        ),
    }

    def train_and_predict(dir_name, test_rating):
        pairs = [
            (user, movie) for user in range(len(occupations)) for movie in range(100)
        ]
        ratings = [
            (
                file_pos,
                user,
                movie,
                1 + occupations[user] % 2 * 4 if user % 3 else test_rating,
                0,
            )
            for file_pos, (user, movie) in enumerate(pairs)
        ]
        data_dir = write_tables(
            base_tables | {"ratings": table(schemas.RATINGS, ratings)},
            tmp_path / dir_name,
        )
        return {
            (occupations[row[1]], round(row[4], 9))
            for row in collect_rows(experiments.train_cold_start_model(spark, data_dir))
        }

    predictions = train_and_predict("low", 1)
    assert predictions == train_and_predict("high", 5) and len(predictions) == 200
    assert all(
        abs(1 + occupation % 2 * 4 - prediction) < 0.75
        for occupation, prediction in predictions
    )
