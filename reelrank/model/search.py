"""Exact top-k search over vectors. Only each query's top matches are materialized as rows.

If the movie vectors fit within the broadcast limit, a large user table is scored without a shuffle. Otherwise both
sides are split into shards of bounded size and scored in tiles, each pairing one query shard with one target shard.

A search returns ``query_id``, ``rank``, ``target_id`` and ``score``. Scores are bitwise identical across all
execution paths, and ties are always broken by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelrank.arrays import (
    flatten_list_column,
    runs,
    register_pickle_by_value,
    to_matrix,
)
from reelrank.model.scoring import (
    MATCHES,
    VectorBlock,
    best_matches,
    merge_matches,
    find_nearest_centroids,
    to_block,
)
from reelrank.operators.ranking import top_k_per_group
from reelrank.session import BLOCK_ROWS, TILE_VECTORS
from reelrank.sources.storage import collect_if_small, materialize

register_pickle_by_value(__name__)

_SIZE_COLUMNS = ("n_queries", "n_targets")
_SCORES_PER_TASK = 20_000_000_000
_TILES_PER_TASK = 4
# Approximate size of one vector during a sort, measured in rating rows.
_ROWS_PER_VECTOR = 3
_MIN_SHARD_SIZE = 8192
_EXCLUSION_BATCH_SIZE = 1 << 16
_FEWEST_TASK_BYTES = 1 << 18
_MOST_TASK_BYTES = 1 << 25


def share(spark: SparkSession, block: VectorBlock) -> Broadcast:
    """Broadcast a block as plain arrays, so executors can deserialize it without this package."""
    return spark.sparkContext.broadcast(tuple(block))


class VectorTable:
    """A table of unique ``id`` values with their ``features``."""

    def __init__(self, rows: DataFrame, id_column: str):
        self.rows = rows.selectExpr(f"{id_column} AS id", "features")

    @cached_property
    def shared(self) -> Broadcast | None:
        """The vectors as a broadcast block, or None if they exceed the broadcast limit."""
        rows = collect_if_small(self.rows)
        return None if rows is None else share(self.rows.sparkSession, to_block(rows))

    def release(self) -> None:
        """Destroy the broadcast. Materialize all pending search results first. A later search recreates it."""
        if broadcast := vars(self).pop("shared", None):
            broadcast.destroy()


def find_top_movies(
    users: VectorTable, movies: VectorTable, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` movies, omitting the (``id``, ``target_id``) pairs in ``exclusions``."""
    if movies.shared is None:
        return _search_all_pairs(users.rows, movies.rows, k, exclusions)
    queries = repartition_if_small(users.rows)
    movies_broadcast = movies.shared
    if exclusions is not None:
        # Filtering to the broadcast movies bounds the exclusion list size, even for the most active user.
        filtered = exclusions.join(
            F.broadcast(movies.rows.selectExpr("id AS target_id")),
            "target_id",
            "left_semi",
        )
        queries = queries.join(
            filtered.groupBy("id").agg(collect_set("target_id").alias("barred")),
            "id",
            "left",
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_with_exclusions(
                batch, VectorBlock(*movies_broadcast.value), k
            )

    return queries.mapInArrow(search_partition, MATCHES)


def find_top_users(movies: VectorTable, users: VectorTable, k: int) -> DataFrame:
    """Return each movie's top ``k`` users."""
    if movies.shared is None:
        return _search_all_pairs(movies.rows, users.rows, k)
    return search_with_broadcast_queries(movies.shared, users.rows, k)


def search_with_broadcast_queries(
    queries: Broadcast, targets: DataFrame, k: int, nearest: bool = False
) -> DataFrame:
    """Search with broadcast queries. Each task emits only its local top ``k`` targets per query."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = []
        for batch in batches:
            matches = best_matches(
                VectorBlock(*queries.value), to_block(batch), k, nearest=nearest
            )
            top_matches = [merge_matches([*top_matches, matches], k)]
        yield from top_matches

    return _select_top_matches(
        repartition_if_small(targets).mapInArrow(search_partition, MATCHES), k
    )


def repartition_if_small(vectors: DataFrame) -> DataFrame:
    """Repartition a table that is too small to give every core a file split, since scoring is CPU-intensive."""
    n_bytes = int(vectors._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(
        n_bytes // _FEWEST_TASK_BYTES,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        vectors.repartition(n_tasks, "id")
        if n_tasks > 1 and n_bytes < n_tasks * _MOST_TASK_BYTES
        else vectors
    )


def assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cell``, the index of the centroid nearest to ``features``, and ``gap``, the squared distance to it."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, squared_distances = find_nearest_centroids(
                to_matrix(batch["features"]), centroids
            )
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "gap", pa.array(squared_distances)
            )

    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, cell long, gap double"
    )


def search_cells(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    nearest: bool = False,
    skip_self: bool = False,
) -> DataFrame:
    """Find each query's ``k`` top-scoring or ``nearest`` targets within its ``cell``. Both inputs are read twice."""
    counts = (
        df.groupBy("cell").agg(count("*").alias(name))
        for df, name in zip((queries, targets), _SIZE_COLUMNS)
    )
    cell_sizes = materialize(next(counts).join(next(counts), "cell"))
    totals = cell_sizes.selectExpr(
        "sum(double(n_queries) * n_targets)",
        "sum(n_queries + n_targets)",
        "max(n_targets)",
    )
    n_scores, n_vectors, max_targets = (int(total or 0) for total in totals.first())
    # Re-alias the columns with toDF to avoid ambiguous references between the two sides.
    sides = (
        df.join(cell_sizes.toDF("cell", *_SIZE_COLUMNS), "cell")
        for df in (queries, targets)
    )
    return _search_tiles(
        *sides,
        k,
        n_scores,
        n_vectors,
        max_targets,
        nearest=nearest,
        skip_self=skip_self,
    )


def _search_tiles(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    n_scores: int,
    n_vectors: int,
    max_targets: int,
    exclusions: DataFrame | None = None,
    nearest: bool = False,
    skip_self: bool = False,
) -> DataFrame:
    """Search in tiles, using more for larger cells. Both inputs need ``cell``, ``n_queries`` and ``n_targets``."""
    spark = queries.sparkSession
    # Tiles are small but CPU-intensive, so derive the parallelism from the number of scores.
    n_tasks = max(n_scores // _SCORES_PER_TASK, spark.sparkContext.defaultParallelism)
    shard_size = min(
        TILE_VECTORS.of(spark),
        max(_MIN_SHARD_SIZE, math.isqrt(n_scores // (n_tasks * _TILES_PER_TASK))),
    )
    grid = [ceil(col(size_column) / shard_size) for size_column in _SIZE_COLUMNS]
    # Also bound the sort size: small cells have many vectors per score, and a task sorts the vectors of all its tiles.
    n_copies = n_vectors + 2 * n_scores // shard_size
    n_tasks = max(n_tasks, n_copies * _ROWS_PER_VECTOR // BLOCK_ROWS.of(spark))

    def hash_to_shard(column: str, n_shards: Column) -> Column:
        return pmod(xxhash64(column), n_shards)

    def explode_shards(n_shards: Column) -> Column:
        return explode(sequence(lit(0), n_shards - 1))

    left = queries.withColumn("row", hash_to_shard("id", grid[0])).withColumn(
        "column", explode_shards(grid[1])
    )
    right = targets.withColumn("row", explode_shards(grid[0])).withColumn(
        "column", hash_to_shard("id", grid[1])
    )
    if exclusions is not None:
        by_shard = exclusions.groupBy(
            "id", hash_to_shard("target_id", grid[1]).alias("column")
        )
        left = left.join(
            by_shard.agg(collect_set("target_id").alias("barred")),
            ["id", "column"],
            "left",
        )

    def search_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        if skip_self:
            block = to_block(tile_queries)
            return pa.table(
                best_matches(
                    block, to_block(tile_targets), k, (block.ids, block.ids), nearest
                )
            )
        return pa.Table.from_batches(
            _search_with_exclusions(tile_queries, to_block(tile_targets), k, nearest)
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        partition_id = (col("cell") + col("row") * grid[1] + col("column")) % n_tasks
        assigned = df.withColumn("task", partition_id.cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy(
            "task", "cell", "row", "column"
        )

    matches = (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(search_tile, MATCHES)
    )
    return matches if max_targets <= shard_size else _select_top_matches(matches, k)


def _search_all_pairs(
    queries: DataFrame, targets: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    n_queries = max(queries.count(), 1)
    n_targets = max(targets.count(), 1)
    cell_columns = {
        "cell": lit(0),
        "n_queries": lit(n_queries),
        "n_targets": lit(n_targets),
    }
    sides = queries.withColumns(cell_columns), targets.withColumns(cell_columns)
    exclusions = None if exclusions is None else exclusions.withColumns(cell_columns)
    return _search_tiles(
        *sides, k, n_queries * n_targets, n_queries + n_targets, n_targets, exclusions
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], [desc("score"), "target_id"], k)


def _search_with_exclusions(
    queries: pa.Table | pa.RecordBatch,
    targets: VectorBlock,
    k: int,
    nearest: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` targets, excluding those listed in the optional ``barred`` column.

    Looking up excluded pairs takes many times their size in memory, so queries are batched by exclusion count.
    """
    if "barred" not in queries.column_names or not len(queries):
        yield best_matches(to_block(queries), targets, k, nearest=nearest)
        return
    cumulative_counts = np.cumsum(
        pc.list_value_length(queries["barred"]).fill_null(0).to_numpy()
    )
    for start, size in zip(*runs(cumulative_counts // _EXCLUSION_BATCH_SIZE)):
        batch = queries.slice(start, size)
        yield best_matches(
            to_block(batch), targets, k, _get_excluded_pairs(batch), nearest
        )


def _get_excluded_pairs(
    queries: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    target_ids, lengths = flatten_list_column(queries["barred"])
    return np.repeat(queries["id"].to_numpy(), lengths), target_ids
