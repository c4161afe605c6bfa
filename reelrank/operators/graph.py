"""Bipartite user-movie graph in which every valid rating is an edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, min_by, xxhash64

from reelrank.functions.aggregates import rating_count_and_sum
from reelrank.functions.ratings import is_valid
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.sources.storage import (
    repartition_if_large,
    compact_partitions,
    materialize,
    materialize_with_count,
)


def build_rating_edges(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings to one row per user and movie, with their count, ``total`` and any ``extra_aggs``.

    Repeated ratings of a movie by the same user collapse into one edge. The input is counted eagerly to size the
    partitions, so it should be a stored table or a cheap view of one.
    """
    valid = repartition_if_large(
        ratings.filter(is_valid()), ratings.count(), "user_id", "movie_id"
    )
    return valid.groupBy("user_id", "movie_id").agg(
        *rating_count_and_sum(), *extra_aggs
    )


def compute_degrees(edges: DataFrame, output_col: str) -> DataFrame:
    """Count the edges of each user and each movie, returning ``side``, ``id`` and ``output_col``."""
    users, movies = (
        edges.groupBy(key).agg(count("*").alias(output_col))
        for key in ("user_id", "movie_id")
    )
    return union_users_and_movies(users, movies)


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows that share their non-key columns into one table keyed by ``side`` and ``id``."""
    users, movies = (
        df.selectExpr(f"'{side}' AS side", f"{side}_id AS id", "*").drop(f"{side}_id")
        for side, df in (("user", users), ("movie", movies))
    )
    return users.unionByName(movies)


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each user and movie in the graph, along with the component's size.

    A component is identified by its smallest user id. Each user is first contracted into one of their movies (the
    anchor), which leaves a movie-only graph that stays small regardless of the number of users.
    """
    pairs = ratings.filter(is_valid()).select("user_id", "movie_id")
    anchors = materialize(
        pairs.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges = materialize(
        pairs.join(anchors, "user_id")
        .selectExpr("anchor AS a", "movie_id AS b")
        .distinct()
    )
    labels = materialize(
        relabel(
            edges.selectExpr("b AS node", "b AS label").distinct(),
            label_components(edges),
        )
    )

    users = anchors.join(labels.withColumnRenamed("node", "anchor"), "anchor").drop(
        "anchor"
    )
    members = union_users_and_movies(
        users, labels.withColumnRenamed("node", "movie_id")
    )
    sizes = members.groupBy("label").agg(
        expr("min(id) FILTER (WHERE side = 'user') AS component"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'movie') AS n_movies"),
    )
    return members.join(materialize(sizes), "label").drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` of the ``a``-``b`` edge list to a ``label``: its component's representative node.

    Uses randomised contraction, following Bögeholz, Brand and Todor (ICDE 2020). Every node points to its neighbour with
    the lowest hash, then merges into the smaller of that neighbour and the neighbour's own target. Self-loops are
    dropped. A star or a clique contracts in one iteration, and since each iteration removes a constant fraction of the
    nodes on average, even a long chain needs only O(log n) iterations.
    """
    mappings, (edges, n_edges) = [], materialize_with_count(_deduplicate_edges(edges))
    while n_edges:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        min_hash_neighbour = min_by(
            "neighbour", xxhash64(lit(len(mappings)), "neighbour")
        )
        pointers = adjacency.groupBy("node").agg(min_hash_neighbour.alias("near"))
        two_hop = pointers.join(
            prepare_for_skew_join(pointers.toDF("near", "far")), "near"
        )
        mapping = materialize(
            compact_partitions(
                two_hop.selectExpr("node", "least(near, far) AS label"), 2 * n_edges
            )
        )
        mappings.append(mapping)
        remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, n_edges = materialize_with_count(
            compact_partitions(
                _deduplicate_edges(remapped.select("new_a", "new_b")), n_edges
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = relabel(mapping, labels)
    return materialize(labels) if mappings else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each row's ``label`` through the node-to-label table ``labels``, leaving unmatched labels unchanged."""
    joined = df.join(labels.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", coalesce("new_label", "label")).select(df.columns)
