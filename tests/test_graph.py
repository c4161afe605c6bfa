"""Test graph operators on inputs that need many iterations, and movie similarity with edge-case list sizes."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelrank.operators.association import mine_association_rules
from reelrank.operators.dense_core import find_dense_core
from reelrank.operators.graph import find_connected_components
from reelrank.operators.shared_fans import find_similar_movies
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, collect_rows


def make_ratings_df(spark, edges):
    return create_small_df(
        spark, [(*edge, 4) for edge in edges], "user_id long, movie_id long, rating int"
    )


def test_long_chain_is_one_component_and_equal_ids_do_not_form_an_edge(
    spark, either_path
):
    ids = random.Random(3).sample(range(10, 10**6), 401)
    chain = [(ids[i], ids[i + offset]) for i in range(400) for offset in (0, 1)]
    actual = set(
        collect_rows(
            find_connected_components(
                make_ratings_df(spark, [*chain, (1, 2), (1, 2), (2, 1), (None, 2)])
            )
        )
    )
    expected = {("user", user, min(ids[:400]), 400, 401) for user in ids[:400]}
    expected |= {("movie", movie, min(ids[:400]), 400, 401) for movie in ids}
    expected |= {
        ("user", 1, 1, 1, 1),
        ("movie", 2, 1, 1, 1),
        ("user", 2, 2, 1, 1),
        ("movie", 1, 2, 1, 1),
    }
    assert actual == expected


def test_dense_core_prunes_entire_dangling_chain(spark, either_path):
    core_edges = [(1, 1), (1, 2), (2, 1), (2, 2)]
    chain = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4), (5, 5), (5, 5), (5, 5)]
    core = find_dense_core(
        make_ratings_df(spark, [*core_edges, (1, 1), *chain]), min_movies=2, min_users=2
    )
    assert sorted(collect_rows(core)) == [(1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 1)]


def test_dense_core_prunes_long_chain_without_one_iteration_per_node(spark):
    core_edges = [(0, 0), (0, 1), (-1, 0), (-1, 1)]
    chain = [(i, i + offset) for i in range(1, 2000) for offset in (0, 1)]
    core = find_dense_core(
        make_ratings_df(spark, core_edges + chain), min_movies=2, min_users=2
    )
    assert {row[:2] for row in collect_rows(core)} == set(core_edges)


def test_dense_core_matches_naive_pruning_on_random_graph(spark):
    rng = random.Random(6)
    edges = remaining = {(rng.randrange(300), rng.randrange(200)) for _ in range(1250)}
    while True:
        user_degrees, movie_degrees = map(Counter, zip(*remaining))
        if not (
            to_prune := {
                (user, movie)
                for user, movie in remaining
                if user_degrees[user] < 3 or movie_degrees[movie] < 4
            }
        ):
            break
        remaining = remaining - to_prune
    assert {
        row[:2]
        for row in collect_rows(
            find_dense_core(make_ratings_df(spark, edges), min_movies=3, min_users=4)
        )
    } == remaining


@pytest.mark.parametrize(
    ("min_shared", "list_movies", "n_spared"),
    [(1, 7, 2), (2, 500, 10), (2, 40, 10), (3, 9, 5)],
)
def test_similar_movies_are_exact_with_multiple_hot_users(
    spark, min_shared, list_movies, n_spared
):
    rng = random.Random(4)
    likes = [
        (user, movie) for user in range(-3, 1) for movie in rng.sample(range(150), 90)
    ]
    likes += [(rng.randrange(1, 12), rng.randrange(150)) for _ in range(400)]
    fans_by_movie, expected = defaultdict(set), []
    for user, movie in likes:
        fans_by_movie[movie].add(user)
    for seed, seed_fans in fans_by_movie.items():
        candidates = [
            (
                -len(seed_fans & fans) / len(seed_fans | fans),
                movie,
                len(seed_fans & fans),
            )
            for movie, fans in fans_by_movie.items()
        ]
        top_k = sorted(
            candidate
            for candidate in candidates
            if candidate[1] != seed and candidate[2] >= min_shared
        )[:3]
        expected += [
            (seed, rank, movie, n_shared, -neg_jaccard)
            for rank, (neg_jaccard, movie, n_shared) in enumerate(top_k, 1)
        ]
    actual = find_similar_movies(
        make_ratings_df(spark, likes), 3, min_shared, list_movies, n_spared
    )
    assert_same_rows(collect_rows(actual), expected)


def test_similar_movies_avoid_pair_explosion_for_hot_users(spark):
    likes = spark.range(150_000).selectExpr(
        "id % 3 AS user_id", "id div 3 AS movie_id", "5 AS rating"
    )
    actual = (
        find_similar_movies(likes, 2)
        .groupBy("movie_id", "n_shared", "similarity")
        .count()
    )
    assert_same_rows(
        collect_rows(actual), [(0, 3, 1.0, 49_999), (1, 3, 1.0, 49_999), (2, 3, 1.0, 2)]
    )


def test_association_rules_match_brute_force_itemset_counts(spark):
    rng = random.Random(8)
    baskets = [
        sorted(rng.sample(range(6), rng.randint(1, 5))) + [100 + user]
        for user in range(90)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    rules = defaultdict(list)
    for itemset, n in counts.items():
        for movie in itemset if len(itemset) > 1 and n >= 10 else ():
            antecedent = tuple(other for other in itemset if other != movie)
            if 2 * n >= counts[antecedent]:
                rules[movie].append((-n / counts[antecedent], list(antecedent), n))
    expected = [
        (
            movie,
            rank,
            antecedent,
            n,
            -neg_confidence,
            -neg_confidence * 90 / counts[movie,],
        )
        for movie, movie_rules in rules.items()
        for rank, (neg_confidence, antecedent, n) in enumerate(sorted(movie_rules), 1)
    ]
    likes = [(user, movie) for user, basket in enumerate(baskets) for movie in basket]
    assert_same_rows(
        collect_rows(mine_association_rules(make_ratings_df(spark, likes * 2))),
        expected,
    )
    assert (
        max(len(row[2]) for row in expected) > 1
        and mine_association_rules(make_ratings_df(spark, likes[:9])).isEmpty()
    )
