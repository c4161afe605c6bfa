"""Test exact and approximate vector search and clustering against brute-force results."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from reelrank.model import approximate
from reelrank.model.approximate import find_approx_neighbours, find_approx_top_movies
from reelrank.model.factors import load_model
from reelrank.model.scoring import VectorBlock, best_matches
from reelrank.model.search import VectorTable
from reelrank.model.segments import cluster_users
from reelrank.operators.ranking import (
    explode_recommendations,
    fuse_ranks,
    explode_with_rank,
    nest_recommendations,
    rank_scores,
)
from reelrank.plans import serving
from reelrank.session import CELL_VECTORS
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, collect_rows, collect_vectors


def make_vectors_df(spark, id_col, vectors):
    rows = [
        (vector_id, list(map(float, vector))) for vector_id, vector in vectors.items()
    ]
    return create_small_df(spark, rows, f"{id_col} long, features array<float>")


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for query_id, rank, target_id, score in sorted(collect_rows(df)):
        assert rank == len(ranked_lists[query_id]) + 1
        ranked_lists[query_id].append((target_id, score))
    return ranked_lists


def validate_and_compute_recall(df, queries, targets, k, cost_fn, skip_self=False):
    """Validate each ranked list's length, scores and order, and return the fraction of results in the exact top k."""
    ranked_lists, hits = collect_ranked_lists(df), []
    assert set(ranked_lists) == set(queries)
    target_ids = list(targets)
    matrix = np.array(list(targets.values()))
    for query_id, matches in ranked_lists.items():
        costs = dict(zip(target_ids, cost_fn(queries[query_id], matrix)))
        if skip_self:
            del costs[query_id]
        assert len(matches) == len(dict(matches)) == min(k, len(costs))
        assert [abs(score) for _, score in matches] == pytest.approx(
            [abs(costs[target_id]) for target_id, _ in matches]
        )
        assert matches == sorted(matches, key=lambda entry: (costs[entry[0]], entry[0]))
        kth_cost = sorted(costs.values())[len(matches) - 1]
        hits += [costs[target_id] <= kth_cost for target_id, _ in matches]
    return np.mean(hits)


def negated_products(vector, matrix):
    return -(matrix @ vector)


def distances(vector, matrix):
    return np.sqrt(np.square(matrix - vector).sum(axis=1))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 700),
    st.integers(1, 40),
    st.booleans(),
    st.booleans(),
    st.integers(-30, 30),
)
def test_block_search_is_exact_with_duplicates_and_near_ties(
    seed, n_targets, k, nearest, with_exclusions, magnitude
):
    rng = np.random.default_rng(seed)
    pool = rng.normal(size=(max(2, n_targets // 3), 6)) * 10.0**magnitude
    pool[0] = 0
    queries = VectorBlock(np.arange(5), pool[rng.integers(len(pool), size=5)])
    jitter = (
        1
        + rng.integers(2, size=(n_targets, 1)) * rng.normal(size=(n_targets, 6)) * 1e-8
    )
    targets = VectorBlock(
        np.arange(n_targets) * 3, pool[rng.integers(len(pool), size=n_targets)] * jitter
    )
    n_exclusions = 9 * n_targets
    exclusions = (
        (
            rng.integers(5, size=n_exclusions),
            rng.integers(3 * n_targets, size=n_exclusions),
        )
        if with_exclusions
        else None
    )

    expected = []
    excluded_pairs = set(zip(*exclusions or ()))
    for query_id, vector in zip(*queries):
        scores = sum(
            (
                -np.square(vector - targets.matrix)
                if nearest
                else vector * targets.matrix
            ).T
        )
        ranked = sorted(
            entry
            for entry in zip(-scores, targets.ids)
            if (query_id, entry[1]) not in excluded_pairs
        )
        expected += [
            (query_id, rank, target_id, -cost)
            for rank, (cost, target_id) in enumerate(ranked[:k], 1)
        ]
    assert (
        list(
            zip(
                *best_matches(queries, targets, k, exclusions, nearest)
                .to_pydict()
                .values()
            )
        )
        == expected
    )


def test_pruning_low_norm_targets_preserves_top_k():
    rng = np.random.default_rng(5)
    queries, targets = (
        rng.integers(-3, 4, (n, 3)) * rng.integers(0, 9, (n, 1)).astype(float)
        for n in (900, 9000)
    )
    matches = best_matches(
        VectorBlock(np.arange(900), queries), VectorBlock(np.arange(9000), targets), 4
    )
    target_ids = matches.sort_by([("query_id", "ascending"), ("rank", "ascending")])[
        "target_id"
    ].to_numpy()
    assert (
        target_ids.reshape(900, 4)
        == np.argsort(-(queries @ targets.T), kind="stable")[:, :4]
    ).all()


def test_related_movies_filters_by_movie_id(spark, odd_dir):
    all_rows = collect_rows(serving.related_movies(spark, odd_dir))
    filtered_rows = collect_rows(serving.related_movies(spark, odd_dir, movie_ids=[7]))
    assert set(filtered_rows) == {row for row in all_rows if row[0] == 7}
    assert serving.related_movies(spark, odd_dir, movie_ids=[12345]).isEmpty()


@pytest.mark.parametrize("depth", [6, 60])
def test_rank_fusion_ties_on_equal_reciprocal_rank_sums(spark, depth):
    ranked_lists = create_small_df(
        spark, [[[9, 1, 2]], [[3, 4, 1]], [[5, 6, 7, 8, 2, 1]]], "movie_ids array<long>"
    )
    scores = fuse_ranks(
        explode_with_rank(ranked_lists, "movie_ids").selectExpr("*", "0 AS chart"),
        ["chart"],
        "rank",
        depth,
    )
    ranked_df = rank_scores(scores, ["chart"], 4)
    assert sorted(collect_rows(ranked_df.select("rank", "movie_id"))) == [
        (1, 1),
        (2, 3),
        (3, 5),
        (4, 9),
    ]


def test_rank_fusion_of_long_lists_matches_exact_arithmetic(spark):
    rng = np.random.default_rng(1)
    exact_scores = defaultdict(Fraction)
    ranked_lists = [rng.permutation(300)[:30].tolist() for _ in range(40)]
    for movie_ids in ranked_lists:
        for position, movie in enumerate(movie_ids, 1):
            exact_scores[movie] += Fraction(1, position)
    exploded_df = explode_with_rank(
        create_small_df(
            spark,
            [(0, movie_ids) for movie_ids in ranked_lists],
            "chart int, ids array<long>",
        ),
        "ids",
    )
    ranked_df = rank_scores(
        fuse_ranks(exploded_df, ["chart"], "rank", 30), ["chart"], 300
    ).select("rank", "movie_id", "score")
    expected_order = sorted(
        exact_scores, key=lambda movie: (-exact_scores[movie], movie)
    )
    assert_same_rows(
        collect_rows(ranked_df),
        [
            (rank, movie, float(exact_scores[movie]))
            for rank, movie in enumerate(expected_order, 1)
        ],
    )
    with pytest.raises(ValueError, match="38 digits"):
        fuse_ranks(exploded_df, ["chart"], "rank", 89)


def test_oversized_cells_are_subdivided(spark, configure, monkeypatch):
    configure({CELL_VECTORS.key: "12"})
    users = dict(
        enumerate(
            np.random.default_rng(2)
            .normal(size=(1500, 3))
            .astype(np.float32)
            .astype(float)
        )
    )
    search_inputs = []
    original_search = approximate.search_cells
    monkeypatch.setattr(
        approximate,
        "search_cells",
        lambda *args, **kwargs: search_inputs.append(args[0])
        or original_search(*args, **kwargs),
    )
    neighbours = find_approx_neighbours(
        VectorTable(make_vectors_df(spark, "user_id", users), "user_id"), 5, 0.9
    )
    assert (
        validate_and_compute_recall(
            neighbours.withColumn("score", sqrt(F.abs("score"))),
            users,
            users,
            5,
            distances,
            True,
        )
        > 0.85
    )
    assert (
        search_inputs[-1].groupBy("cell").count().agg(F.max("count")).first()[0]
        < 4 * 12
    )


def test_nest_and_explode_recommendations_round_trip(spark, odd_dir):
    recommendations = load_model(spark, odd_dir).top_users(3)
    nested_df = nest_recommendations(recommendations, "movie_id", "user_id")
    assert (
        dict(nested_df.dtypes)["recommendations"]
        == "array<struct<user_id:bigint,prediction:double>>"
    )
    assert sorted(collect_rows(explode_recommendations(nested_df))) == sorted(
        collect_rows(recommendations)
    )


def test_approximate_search_has_high_recall_and_is_deterministic(spark, medium_dir):
    model = load_model(spark, medium_dir)
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    top_movies = serving.approx_top_movies(spark, medium_dir)
    neighbours = serving.approx_similar_users(spark, medium_dir)
    assert (
        0.93
        < validate_and_compute_recall(top_movies, users, movies, 10, negated_products)
        < 1
    )
    assert (
        0.86
        < validate_and_compute_recall(
            neighbours, users, users, 5, distances, skip_self=True
        )
        < 1
    )

    repartitioned = VectorTable(model.users.repartition(3), "user_id")
    assert set(
        collect_rows(
            find_approx_top_movies(repartitioned, model.movie_vectors, 10, 0.96)
        )
    ) == set(collect_rows(top_movies))
    assert {
        row[:3] for row in collect_rows(find_approx_neighbours(repartitioned, 5, 0.9))
    } == {row[:3] for row in collect_rows(neighbours)}


def test_approximate_search_handles_many_duplicate_vectors(spark, odd_dir, either_path):
    model = load_model(spark, odd_dir)
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    assert (
        validate_and_compute_recall(
            serving.approx_top_movies(spark, odd_dir),
            users,
            movies,
            10,
            negated_products,
        )
        > 0.9
    )
    assert (
        validate_and_compute_recall(
            serving.approx_similar_users(spark, odd_dir),
            users,
            users,
            5,
            distances,
            skip_self=True,
        )
        > 0.8
    )


@pytest.mark.parametrize("n_users", [0, 1, 3])
def test_neighbour_search_returns_all_pairs_with_fewer_than_k_users(spark, n_users):
    users = VectorTable(
        make_vectors_df(spark, "user_id", {user: (user, 1) for user in range(n_users)}),
        "user_id",
    )
    assert find_approx_neighbours(users, 5, 0.9).count() == n_users * (n_users - 1)


def test_segments_are_compact_and_numbered_by_lowest_user_id(spark, medium_dir):
    users = collect_vectors(load_model(spark, medium_dir).users)
    ids, segments, actual_distances = map(
        np.array,
        zip(*sorted(collect_rows(serving.user_taste_segments(spark, medium_dir)))),
    )
    assert list(ids) == sorted(users)
    assert list(dict.fromkeys(segments)) == list(range(1, 9))

    matrix = np.array([users[user] for user in ids])
    centroid_distances = np.array(
        [
            distances(matrix[segments == segment].mean(axis=0), matrix)
            for segment in range(1, 9)
        ]
    )
    assert actual_distances == pytest.approx(
        centroid_distances[segments - 1, np.arange(len(ids))]
    )
    assert np.mean(centroid_distances.argmin(axis=0) + 1 == segments) > 0.97
    assert (
        np.square(actual_distances).sum()
        < 0.8 * np.square(matrix - matrix.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("n_different", [0, 1, 3, 9])
def test_segment_count_is_capped_by_distinct_vector_count(spark, n_different):
    vectors = {
        user: (min(user, n_different - 1) ** 9, 0) for user in range(50 * n_different)
    }
    segments = dict(
        collect_rows(
            cluster_users(make_vectors_df(spark, "user_id", vectors)).select(
                "user_id", "segment"
            )
        )
    )
    assert set(segments.values()) == set(range(1, min(n_different, 8) + 1))
    assert (
        len({(vectors[user], segment) for user, segment in segments.items()})
        == n_different
    )
