"""Operators for ranked lists: top-k selection, rank fusion, and conversion between rows and arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    posexplode,
    raise_error,
    row_number,
    sort_array,
    struct,
    try_sum,
)

from reelrank.functions.constants import array_literal

_POINT_DIGITS = 38


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so even a skewed group shuffles only ``k``
    rows per partition. That optimisation only applies up to a threshold; for a larger ``k``, a salted top-k pass reduces
    the groups first.
    """

    def take_top_k(candidates: DataFrame, *salt: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(
            df, F.hash(*df.columns) % int(conf.get("spark.sql.shuffle.partitions"))
        )
    return take_top_k(df)


def fuse_ranks(
    rankings: DataFrame, group_cols: Sequence[str], rank_col: str, depth: int
) -> DataFrame:
    """Score each movie in a group by reciprocal rank fusion: the sum of 1/rank over lists of up to ``depth`` movies.

    The fractions are summed exactly as integer ``points`` over a common denominator, and ``score`` is the quotient.
    Raises an error if the points need more than 38 digits, which is always the case for a depth above 88. ``n_lists``
    is the number of lists that contain the movie.
    """
    denominator = math.lcm(*range(1, depth + 1))
    overflow_message = f"The exact scores of lists of {depth} movies need more than {_POINT_DIGITS} digits"
    if denominator >= 10**_POINT_DIGITS:
        raise ValueError(overflow_message)
    weights = array_literal(
        [denominator // rank for rank in range(1, depth + 1)],
        f"array<decimal({_POINT_DIGITS}, 0)>",
    )
    points = coalesce(
        try_sum(element_at(weights, col(rank_col))), raise_error(overflow_message)
    )
    fused = rankings.groupBy(*group_cols, "movie_id").agg(
        points.alias("points"), count("*").alias("n_lists")
    )
    return fused.withColumn("score", col("points").cast("double") / float(denominator))


def exclude_seed(scores: DataFrame) -> DataFrame:
    """Drop each seed movie from its own scores. Apply after fusion so that the other movies keep their positions."""
    return scores.filter("movie_id != seed_movie_id")


def rank_scores(scores: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` movies per group by exact ``points``, then drop that column. Ties go to the smaller id."""
    return top_k_per_group(scores, group_cols, [desc("points"), "movie_id"], k).drop(
        "points"
    )


def collect_ids_by_rank(item_col: str = "movie_id") -> Column:
    """Return an aggregate expression that collects ``item_col`` into an array ordered by rank."""
    return sort_array(collect_list(struct("rank", item_col)))[item_col]


def explode_with_rank(
    df: DataFrame, array_col: str, item_col: str = "movie_id"
) -> DataFrame:
    """Explode ``array_col`` into one row per element with a 1-based ``rank``. Empty arrays produce no rows."""
    exploded = df.select("*", posexplode(array_col).alias("rank", item_col))
    return exploded.withColumn("rank", col("rank") + 1).drop(array_col)


def nest_recommendations(
    rankings: DataFrame, group_col: str = "user_id", item_col: str = "movie_id"
) -> DataFrame:
    """Collect each group into a ``recommendations`` array of (item, ``prediction``) structs, ordered by rank."""
    entries = sort_array(
        collect_list(struct("rank", struct(item_col, "prediction").alias("entry")))
    )
    return rankings.groupBy(group_col).agg(entries["entry"].alias("recommendations"))


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """Invert :func:`nest_recommendations`. Also flattens the recommendations returned by an MLlib model."""
    return (
        explode_with_rank(nested, "recommendations", "entry")
        .select("*", "entry.*")
        .drop("entry")
    )
