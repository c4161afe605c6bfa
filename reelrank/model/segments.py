"""User segmentation by k-means clustering of the user factor vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, element_at, lit, sqrt

from reelrank.functions.constants import array_literal
from reelrank.functions.vectors import mean_vector, squared_distance
from reelrank.model.search import assign_cells
from reelrank.sources.storage import materialize_with_count


def cluster_users(users: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Return each user's ``segment`` and ``distance`` from its mean. Segments are ordered by their smallest user id.

    Produces ``k`` segments unless there are fewer distinct vectors. Vectors are deduplicated and weighted by count for
    k-means. If a cluster ends up empty, the vector farthest from its centroid becomes a new centroid.
    """
    points, n_points = materialize_with_count(users.groupBy("features").count())
    if not n_points:
        return users.selectExpr("user_id", "1 AS segment", "0D AS distance")
    if n_points <= k or k == 1:
        centroids = [point.features for point in points.take(k)]
    else:
        vectors = points.withColumn("features", array_to_vector("features"))
        model = KMeans(k=k, seed=seed, weightCol="count", maxIter=30).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    n_features = len(centroids[0])

    while True:
        assigned = assign_cells(users, np.array(centroids))
        cluster_stats = assigned.groupBy("cell").agg(
            F.min("user_id").alias("first"),
            mean_vector("features", n_features).alias("mean"),
        )
        clusters = sorted(cluster_stats.collect(), key=lambda row: row.first)
        if len(clusters) >= min(k, n_points):
            break
        centroids.append(assigned.orderBy(desc("gap"), "user_id").first().features)

    means = array_literal([row.mean for row in clusters], "array<array<double>>")
    return (
        assigned.withColumn(
            "segment",
            array_position(lit([row.cell for row in clusters]), col("cell")).cast(
                "int"
            ),
        )
        .withColumn("mean", element_at(means, col("segment")))
        .select(
            "user_id",
            "segment",
            sqrt(squared_distance("features", "mean", n_features)).alias("distance"),
        )
    )
