"""Item-item Jaccard similarity between movies, based on the users who like them (their fans).

Only co-occurring pairs are counted, so the cost scales with the likes rather than the catalogue size. Skew from heavy
users is handled in two ways, both exact:

* Each user's movies are hashed into buckets of bounded size, and each pair of buckets can go to a different task.
* The few heaviest users are excluded from pair generation. Each movie instead carries a bitmask with one bit per heavy
  user, and the overlap of two bitmasks is added to the pair's count. Of the pairs that only heavy users produce, a seed
  needs just those whose other movie has the fewest fans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from reelrank.functions.constants import array_literal
from reelrank.operators.cleaning import get_liked_pairs
from reelrank.operators.ranking import top_k_per_group
from reelrank.session import compute_task_count
from reelrank.sources.storage import materialize

_MAX_HEAVY_USERS = 10


def find_similar_movies(
    ratings: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    list_movies: int = 500,
    n_spared: int = _MAX_HEAVY_USERS,
) -> DataFrame:
    """Return the ``k`` most similar movies for each movie, among those sharing at least ``min_shared`` fans with it.

    ``similarity`` is the Jaccard index of the two sets of fans; ties go to the smaller id. Up to ``n_spared`` users with
    more than ``list_movies`` likes are encoded in a bitmask. These two parameters affect performance only.
    """
    if min(min_shared, list_movies) < 1 or not 0 <= n_spared <= _MAX_HEAVY_USERS:
        raise ValueError(
            f"min_shared and list_movies must be positive, and n_spared at most {_MAX_HEAVY_USERS}"
        )
    likes = materialize(get_liked_pairs(ratings))
    users = materialize(likes.groupBy("user_id").count())
    heavy_users = (
        users.filter(col("count") > list_movies)
        .orderBy(desc("count"), "user_id")
        .take(n_spared)
    )
    heavy_rank = array_position(
        array_literal([user.user_id for user in heavy_users], "array<long>"),
        col("user_id"),
    )
    bitmask = expr("bit_or(shiftright(shiftleft(1, int(place)), 1)) AS bits")
    movies = materialize(
        likes.withColumn("place", heavy_rank)
        .groupBy("movie_id")
        .agg(count("*").alias("n_fans"), bitmask)
    )
    movies = movies.filter(col("n_fans") >= min_shared)

    regular_users = users.filter(heavy_rank == 0).withColumn(
        "n_lists", ceil(col("count") / list_movies)
    )
    top_pairs = _select_top_pairs(
        _count_shared_fans(likes, regular_users, movies, min_shared), k
    )
    if len(heavy_users) >= min_shared:
        combined = top_pairs.unionByName(
            _find_heavy_user_pairs(movies, k, min_shared), allowMissingColumns=True
        )
        top_pairs = _select_top_pairs(
            combined.groupBy("seed_movie_id", "movie_id", "n_likes").agg(
                F.max("n_shared").alias("n_shared")
            ),
            k,
        )
    return top_pairs.select(
        "seed_movie_id", "rank", "movie_id", "n_shared", "similarity"
    )


def _select_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` pairs per seed by Jaccard similarity. ``n_likes`` is the sum of both movies' fan counts."""
    scored = pairs.withColumn("similarity", expr("n_shared / (n_likes - n_shared)"))
    return top_k_per_group(
        scored, ["seed_movie_id"], [desc("similarity"), "movie_id"], k
    )


def _count_shared_fans(
    likes: DataFrame, users: DataFrame, movies: DataFrame, min_shared: int
) -> DataFrame:
    """Count shared fans, including heavy users, for each pair co-liked by any of ``users``. Emits both directions."""
    bucket = pmod(xxhash64("movie_id"), "n_lists").alias("part")
    enriched = likes.join(movies, "movie_id").join(users, "user_id")
    buckets = materialize(
        enriched.groupBy("user_id", bucket).agg(
            collect_list(struct(*movies.columns)).alias("own")
        )
    )
    bucket_pairs = buckets.join(
        buckets.toDF("user_id", "other_part", "others"), "user_id"
    )
    n_pairs = users.selectExpr("bigint(sum(pow(count, 2)))").first()[0] or 0
    pair_counts = (
        bucket_pairs.repartition(
            compute_task_count(likes.sparkSession, n_pairs),
            "user_id",
            "part",
            "other_part",
        )
        .selectExpr("inline(own) AS (a, a_fans, a_bits)", "others")
        .selectExpr("a", "a_fans", "a_bits", "inline(others) AS (b, b_fans, b_bits)")
        .filter("a < b")
        .groupBy(
            "a",
            "b",
            expr("a_fans + b_fans AS n_likes"),
            expr("bit_count(a_bits & b_bits) AS n_spared"),
        )
        .agg(count("*").alias("n_counted"))
        .withColumn("n_shared", expr("n_counted + n_spared"))
        .filter(col("n_shared") >= min_shared)
    )
    return pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (seed_movie_id, movie_id)", "n_likes", "n_shared"
    )


def _find_heavy_user_pairs(movies: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return the candidate pairs that could reach a seed's top ``k`` through heavy users alone.

    Among movies that share the same number of heavy users with a seed, the one with fewer fans is more similar. This
    ordering is the same for all seeds with the same bitmask, and there are at most ``2 ** _MAX_HEAVY_USERS`` bitmasks.
    """
    order_by = ["n_fans", "movie_id"]
    eligible = movies.filter(bit_count("bits") >= min_shared)
    top_per_mask = materialize(top_k_per_group(eligible, ["bits"], order_by, k + 1))
    masks = array_literal(
        [row.bits for row in top_per_mask.filter("rank = 1").collect()], "array<int>"
    )
    overlaps = top_per_mask.withColumn("seed_bits", explode(masks)).selectExpr(
        "*", "bit_count(bits & seed_bits) AS n_shared"
    )
    candidates = top_k_per_group(
        overlaps.filter(col("n_shared") >= min_shared),
        ["seed_bits", "n_shared"],
        order_by,
        k + 1,
    )
    pairs = eligible.toDF("seed_movie_id", "seed_fans", "seed_bits").join(
        materialize(candidates), "seed_bits"
    )
    return pairs.filter("movie_id != seed_movie_id").selectExpr(
        "seed_movie_id",
        "movie_id",
        "seed_fans + n_fans AS n_likes",
        "bigint(n_shared) AS n_shared",
    )
