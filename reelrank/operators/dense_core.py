"""K-core filtering of the rating graph: iteratively prune users and movies below a minimum degree."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.graph import (
    compute_degrees,
    label_components,
    build_rating_edges,
    relabel,
)
from reelrank.sources.storage import materialize, materialize_all

# Slack is a node's degree minus its required minimum. Cascades are traced only through nodes with less slack than this.
_LOW_SLACK_THRESHOLD = 5
_ENDPOINT_EXPRS = (
    "named_struct('side', 'user', 'id', user_id) AS a",
    "named_struct('side', 'movie', 'id', movie_id) AS b",
)


def find_dense_core(
    ratings: DataFrame, min_movies: int = 20, min_users: int = 5
) -> DataFrame:
    """Return the largest edge set with at least ``min_movies`` movies per user and ``min_users`` users per movie.

    Each iteration prunes the nodes below their minimum degree, until none remain. After the first, iterations also
    propagate cascading removals through the low-slack nodes, whose edges are a small fraction of the table.
    """
    core = materialize(build_rating_edges(ratings).drop("total"))
    slack_expr = f"degree - if(side = 'user', {min_movies}, {min_users}) AS slack"
    for iteration in count():
        nodes = compute_degrees(core, "degree").selectExpr(
            "struct(side, id) AS node", slack_expr
        )
        low_slack_nodes = materialize(nodes.filter(col("slack") < _LOW_SLACK_THRESHOLD))
        if (below_min_degree := low_slack_nodes.filter("slack < 0")).isEmpty():
            break
        core = materialize(
            _join_endpoints(
                core,
                (
                    _find_cascading_removals(core, low_slack_nodes)
                    if iteration
                    else below_min_degree
                ),
                "left_anti",
            )
        )
    return core.select("user_id", "movie_id", "n_ratings")


def _join_endpoints(edges: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    for side in ("user", "movie"):
        ids = nodes.filter(col("node.side") == side).selectExpr(f"node.id AS {side}_id")
        edges = edges.join(ids, f"{side}_id", how)
    return edges


def _filter_edges_by_members(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            nodes.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        )
    return edges


def _find_cascading_removals(core: DataFrame, low_slack_nodes: DataFrame) -> DataFrame:
    """Return the low-slack nodes that must be pruned even if all other nodes remain. Later iterations find the rest.

    A node with no slack is removed when any neighbour is. A connected component of such nodes can therefore be removed
    as a whole once one of its nodes is, so the cost of a cascade is logarithmic in its length.
    """
    active_nodes = low_slack_nodes
    edges = materialize(
        _join_endpoints(core, low_slack_nodes, "left_semi").selectExpr(*_ENDPOINT_EXPRS)
    )
    while not active_nodes.filter("slack < 0").isEmpty():
        no_slack_nodes = active_nodes.filter("slack <= 0")
        components = relabel(
            no_slack_nodes.withColumn("label", col("node")),
            label_components(_filter_edges_by_members(edges, no_slack_nodes)),
        )
        pruned_labels = components.filter("slack < 0").select("label").distinct()
        pruned_nodes = materialize(
            components.join(pruned_labels, "label", "left_semi").select("node")
        )
        pruned_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, partner)").join(
            pruned_nodes, "node", "left_semi"
        )
        degree_decrements = pruned_edges.groupBy(col("partner").alias("node")).count()
        remaining_nodes = active_nodes.join(pruned_nodes, "node", "left_anti")
        updated_nodes = remaining_nodes.join(
            degree_decrements, "node", "left"
        ).selectExpr("node", "slack - coalesce(count, 0) AS slack")
        active_nodes, edges = materialize_all(
            updated_nodes, _filter_edges_by_members(edges, remaining_nodes)
        )
    return materialize(low_slack_nodes.join(active_nodes, "node", "left_anti"))
