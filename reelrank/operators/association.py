"""Association rule mining: users who like a given set of movies also like another movie."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, expr, row_number

from reelrank.operators.cleaning import get_liked_pairs
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.operators.numbering import with_global_row_number
from reelrank.sources.storage import materialize, materialize_with_count, union_all


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 10,
    support_divisor: int = 50,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the rules supported by at least ``min_users`` users and ``1 / support_divisor`` of users with any like.

    ``n_users`` counts the users who like both the antecedent, ``liked_ids``, and the consequent, ``movie_id``.
    ``confidence`` is their share of the users who like the antecedent, and ``lift`` divides it by the consequent's
    support. ``rank`` orders each movie's rules by descending confidence, then by ``liked_ids``.
    """
    likes = materialize(get_liked_pairs(ratings))
    n_users_with_likes = likes.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(
        likes, max(min_users, math.ceil(n_users_with_likes / support_divisor))
    )
    rules = (
        itemsets.selectExpr("movie_ids", "explode(movie_ids) AS movie_id", "n_users")
        .withColumn("liked_ids", expr("array_remove(movie_ids, movie_id)"))
        .join(itemsets.toDF("liked_ids", "n_premise"), "liked_ids")
        .withColumn("confidence", expr("n_users / n_premise"))
        .filter(col("confidence") >= min_confidence)
        .join(
            itemsets.filter("size(movie_ids) = 1").selectExpr(
                "movie_ids[0] AS movie_id", "n_users AS n_fans"
            ),
            "movie_id",
        )
    )
    rank = row_number().over(
        Window.partitionBy("movie_id").orderBy(desc("confidence"), "liked_ids")
    )
    lift = col("confidence") / (col("n_fans") / n_users_with_likes)
    return rules.select(
        "movie_id",
        rank.alias("rank"),
        "liked_ids",
        "n_users",
        "confidence",
        lift.alias("lift"),
    )


def find_frequent_itemsets(likes: DataFrame, min_users: int) -> DataFrame:
    """Return itemsets of any size liked by at least ``min_users`` users, as sorted ``movie_ids`` with ``n_users``.

    Users are grouped into blocks of 64, and each itemset has one row per block with a bitmap of the users who like it.
    Two itemsets that differ only in their last movie form the next larger candidate by intersecting their bitmaps. A
    very active user therefore costs no more than any other, whereas MLlib's FP-growth would overflow the stack.
    """
    frequent_movies = (
        likes.groupBy("movie_id").count().filter(col("count") >= min_users)
    )
    user_indices = with_global_row_number(
        materialize(likes.select("user_id").distinct()), ["user_id"], "number"
    )
    candidates = (
        likes.join(prepare_for_skew_join(frequent_movies), "movie_id", "left_semi")
        .join(user_indices, "user_id")
        .groupBy(
            expr("CAST(array() AS array<long>) AS earlier"),
            "movie_id",
            expr("number div 64 AS block"),
        )
        .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
    )
    itemsets_by_size = []
    while True:
        support_counts = candidates.groupBy("earlier", "movie_id").agg(
            F.sum(bit_count("bits")).alias("n_users")
        )
        frequent, n_frequent = materialize_with_count(
            support_counts.filter(col("n_users") >= min_users)
        )
        itemsets_by_size.append(
            frequent.selectExpr(
                "array_append(earlier, movie_id) AS movie_ids", "n_users"
            )
        )
        if n_frequent < 2:
            return union_all(itemsets_by_size)
        bitmaps = materialize(
            candidates.join(frequent, ["earlier", "movie_id"], "left_semi")
        )
        same_prefix_pairs = bitmaps.join(
            bitmaps.toDF("earlier", "later", "block", "later_bits"),
            ["earlier", "block"],
        )
        candidates = same_prefix_pairs.filter(
            "movie_id < later AND bits & later_bits != 0"
        ).selectExpr(
            "array_append(earlier, movie_id) AS earlier",
            "later AS movie_id",
            "block",
            "bits & later_bits AS bits",
        )
