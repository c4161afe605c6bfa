"""Test shuffle volume, output size and per-task memory as inputs grow. All ratings and vectors are synthetic."""

import gzip
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64
from reelrank.model import offsets, scoring
from reelrank.model.factors import Settings
from reelrank.model.search import VectorTable, find_top_movies, search_cells
from reelrank.model.training import fit_model, fit_models
from reelrank.operators.summaries import compute_movie_stats
from reelrank.plans import delivery, serving, splitting
from reelrank.session import BLOCK_ROWS, BROADCAST_ROWS, PLAIN_TEXT_ROWS
from reelrank.sources.tables import Tables
from tests.comparing import assert_same_rows, collect_rows, collect_vectors
from tests.task_metrics import measure_costs


def generate_ratings(spark, n_ratings, n_users, movie_id_expr):
    return spark.range(n_ratings, numPartitions=4).selectExpr(
        "id AS file_pos",
        f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
        f"{movie_id_expr} AS movie_id",
        "int(pmod(xxhash64(id, 2), 5) + 1) AS rating",
        "1704067200 + id AS unix_timestamp",
    )


def test_user_vectors_are_not_shuffled_for_popular_movies_in_large_catalog(
    spark, configure
):
    ratings = generate_ratings(
        spark, 40_000, 2000, "if(id % 100 = 0, id + 100, pmod(xxhash64(id), 60))"
    )
    settings, models = Settings(iterations=3), []
    expected = collect_vectors(fit_model(ratings, settings).movies)
    configure({BROADCAST_ROWS.key: "100", BLOCK_ROWS.key: "2000"})
    costs = measure_costs(spark, lambda: models.append(fit_model(ratings, settings)))
    assert costs.shuffled_bytes < 100 * 40_000
    actual = collect_vectors(models[0].movies)
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[movie] for movie in expected], list(expected.values()), atol=1e-6
    )


@pytest.mark.parametrize("nearest", [False, True])
def test_best_matches_is_exact_and_batches_queries_over_many_targets(
    monkeypatch, nearest
):
    query_matrix, target_matrix = np.split(
        np.random.default_rng(1).integers(-4, 5, (25_400, 6)).astype(float), [400]
    )
    query_matrix[:50] = 0
    queries, targets = (
        scoring.VectorBlock(np.arange(len(matrix)), matrix)
        for matrix in (query_matrix, target_matrix)
    )
    calls, original_first_k = [], scoring._first_k
    monkeypatch.setattr(
        scoring, "_first_k", lambda *args: calls.append(1) or original_first_k(*args)
    )
    actual = scoring.best_matches(queries, targets, 5, nearest=nearest)
    scores = np.array(
        [
            (
                -np.square(target_matrix - row).sum(axis=1)
                if nearest
                else target_matrix @ row
            )
            for row in query_matrix
        ]
    )
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert actual["target_id"].to_pylist() == expected.ravel().tolist()
    assert (
        actual["score"].to_pylist()
        == np.take_along_axis(scores, expected, axis=1).ravel().tolist()
    )
    assert len(calls) <= 4


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write two million ratings with incompressible IDs, and model factors for their movies but none of their users."""
    data_dir = tmp_path_factory.mktemp("large")
    ratings = generate_ratings(
        spark, 2_000_000, 2000, "xxhash64(pmod(xxhash64(id), 20000))"
    )
    hashed_ratings = ratings.withColumns(
        {name: xxhash64(name) for name in ("file_pos", "user_id", "unix_timestamp")}
    )
    hashed_ratings.write.option("maxRecordsPerFile", 100_000).parquet(
        str(data_dir / "ratings.parquet")
    )
    for entity, id_expr, n_vectors in (
        ("user", "id", 10),
        ("movie", "xxhash64(id)", 20_000),
    ):
        vectors = spark.range(n_vectors).selectExpr(
            f"{id_expr} AS {entity}_id", "array(1F, float(sin(id))) AS features"
        )
        vectors.write.parquet(str(data_dir / f"{entity}_factors.parquet"))
    return str(data_dir)


@pytest.fixture
def task_rows(spark, configure, large_dir):
    """Return a function that measures a job's maximum rows per task, without partitions added just for parallelism."""
    configure({"spark.sql.files.minPartitionNum": "1"})
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    return lambda job: measure_costs(
        spark, lambda: job(spark, large_dir).write.save(format="noop", mode="append")
    ).task_rows


def test_split_audit_bounds_rows_per_task(task_rows):
    assert task_rows(splitting.split_audit) < BLOCK_ROWS.default


def test_multi_fold_fit_sorts_one_block_per_task(spark, configure):
    configure(
        {
            BLOCK_ROWS.key: "10000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ratings = generate_ratings(spark, 30_000, 2000, "id % 499")
    folds = [ratings.filter(f"file_pos % 2 = {fold}") for fold in range(2)]
    assert (
        measure_costs(
            spark, lambda: fit_models(folds, [Settings(rank=2, iterations=1)])
        ).task_rows
        <= 10_000
    )


def read_lines_by_directory(root, decode=bytes):
    lines = {}
    for path in sorted(root.rglob("part-*")):
        lines.setdefault(path.parent.relative_to(root), []).extend(
            decode(path.read_bytes()).splitlines()
        )
    return lines


def total_part_file_bytes(root):
    return sum(path.stat().st_size for path in root.rglob("part-*"))


def test_large_export_is_compressed_and_preserves_records(
    spark, configure, odd_dir, tmp_path
):
    configure({PLAIN_TEXT_ROWS.key: "10"})
    uncompressed_dir = tmp_path / "plain"
    compressed_dir = tmp_path / "packed"
    manifest = delivery.export_json_records(
        spark, odd_dir, str(uncompressed_dir), compression="none"
    ).collect()
    assert (
        delivery.export_json_records(spark, odd_dir, str(compressed_dir)).collect()
        == manifest
    )
    assert read_lines_by_directory(
        compressed_dir, gzip.decompress
    ) == read_lines_by_directory(uncompressed_dir)
    assert (
        total_part_file_bytes(compressed_dir)
        < total_part_file_bytes(uncompressed_dir) / 5
    )


def test_arrow_batches_stay_small_with_long_seen_movie_lists(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    users = spark.range(3000, numPartitions=1).selectExpr(
        "id", "sequence(id, id + 999) AS barred"
    )
    assert (
        max(
            row.n_bytes
            for row in users.mapInArrow(get_batch_sizes, "n_bytes long").collect()
        )
        < 5 << 20
    )


def test_offsets_are_aggregated_once_per_task_regardless_of_block_size(
    spark, configure, monkeypatch
):
    ratings = generate_ratings(spark, 4000, 200, "id % 49")
    row_counts = []
    original_offsets = offsets._offsets
    expected = collect_rows(offsets.fit_rating_offsets(ratings, sweeps=2))
    configure({BLOCK_ROWS.key: "2000"})
    monkeypatch.setattr(
        offsets,
        "_offsets",
        lambda sums, *args: row_counts.append(sums.count())
        or original_offsets(sums, *args),
    )
    assert_same_rows(
        collect_rows(offsets.fit_rating_offsets(ratings, sweeps=2)), expected
    )
    assert row_counts == [49, 49]


def test_search_cells_bounds_task_size_with_many_small_cells(spark, configure):
    n_cores = spark.sparkContext.defaultParallelism
    columns = "id", "array(sin(id), cos(3 * id)) AS features", "id div 50 AS cell"
    vector_dfs = [spark.range(1000 * n_cores).selectExpr(*columns) for _ in range(2)]
    expected = sorted(
        collect_rows(search_cells(*vector_dfs, 1, nearest=True, skip_self=True))
    )
    configure({BLOCK_ROWS.key: "1500"})
    actual = search_cells(*vector_dfs, 1, nearest=True, skip_self=True)
    rows = collect_rows(actual.withColumn("task", spark_partition_id()))
    assert sorted(row[:-1] for row in rows) == expected
    assert np.bincount([row[-1] for row in rows]).max() <= 300


def test_combined_topic_files_are_sorted_by_movie_and_compressed(
    spark, odd_dir, tmp_path
):
    delivery.publish_topics(spark, odd_dir, str(tmp_path))
    files = [
        pq.ParquetFile(path) for path in tmp_path.glob("combined_topic.parquet/part-*")
    ]
    assert {
        file.metadata.row_group(0).column(0).compression
        for file in files
        if file.num_row_groups
    } == {"ZSTD"}
    for file in files:
        movie_ids = file.read(["movie_id"])["movie_id"].to_pylist()
        assert movie_ids == sorted(movie_ids)


def test_capped_holdout_bounds_rows_per_task(task_rows):
    assert task_rows(splitting.capped_holdout) < BLOCK_ROWS.default


def test_fold_in_bounds_rows_per_task(task_rows):
    assert task_rows(serving.fold_in_new_users) < BLOCK_ROWS.default


def test_movie_stats_bounds_rows_per_task(task_rows):
    def job(spark, data_dir):
        catalog = spark.range(20_000).selectExpr(
            "xxhash64(id) AS movie_id", "'' AS title", "'' AS release_date"
        )
        return compute_movie_stats(Tables(spark, data_dir).ratings, catalog)

    assert task_rows(job) < BLOCK_ROWS.default


def test_param_grid_fit_sorts_one_block_per_task(spark, configure):
    configure(
        {
            BLOCK_ROWS.key: "10000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ratings = generate_ratings(spark, 30_000, 2000, "id % 499")
    grid = [Settings(rank, iterations=1) for rank in (2, 3)]
    assert measure_costs(spark, lambda: fit_models([ratings], grid)).task_rows <= 10_000


@pytest.mark.parametrize("most_broadcast", [1000, 3])
def test_seen_movie_lookup_is_chunked_for_large_batches(
    spark, configure, monkeypatch, most_broadcast
):
    def best_matches_spy(queries, targets, k, barred=None, nearest=False):
        matches = scoring.best_matches(queries, targets, k, barred, nearest)
        return matches.set_column(
            3, "score", pa.array(np.full(len(matches), float(len(barred[0]))))
        )

    monkeypatch.setattr("reelrank.model.search.best_matches", best_matches_spy)
    configure(
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": "256m",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    configure({BROADCAST_ROWS.key: str(most_broadcast)})
    users, movies = (
        spark.range(0, 1000, 1, 1).selectExpr("id", "array(id + 1D) AS features")
        for _ in range(2)
    )
    seen = spark.range(1000, 1_000_000).selectExpr(
        "id div 1000 AS id", "id % 1000 AS target_id"
    )
    actual = collect_rows(
        find_top_movies(
            VectorTable(users, "id"),
            VectorTable(movies, "id"),
            1,
            seen.filter("id != target_id"),
        )
    )
    assert sorted(row[:3] for row in actual) == [
        (user, 1, user or 999) for user in range(1000)
    ]
    assert max(n_excluded for *_, n_excluded in actual) < 100_000


@pytest.fixture(scope="module")
def growing_dirs(spark, tmp_path_factory):
    """Write two ratings tables, the second four times as large. One hot user has a third of the rows in each."""
    data_dirs = []
    for n_ratings in (400_000, 1_600_000):
        data_dirs.append(str(tmp_path_factory.mktemp("growing")))
        ratings = generate_ratings(
            spark, n_ratings, n_ratings // 50, "pmod(xxhash64(id), 2000)"
        )
        skewed_ratings = ratings.withColumn(
            "user_id", expr("if(file_pos % 3 = 0, 1, user_id)")
        )
        skewed_ratings.write.parquet(f"{data_dirs[-1]}/ratings.parquet")
    return data_dirs


@pytest.fixture
def task_growth(spark, configure, growing_dirs):
    """Return a function that measures the growth factor of a job's peak task memory, without automatic partitioning."""
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        }
    )
    configure({"spark.sql.shuffle.partitions": "1", BLOCK_ROWS.key: "200000"})

    def measure_peak_memory(job, data_dir):
        return measure_costs(
            spark, lambda: job(spark, data_dir).write.save(format="noop", mode="append")
        ).task_bytes

    return lambda job: measure_peak_memory(job, growing_dirs[1]) / measure_peak_memory(
        job, growing_dirs[0]
    )


@pytest.mark.parametrize("most_broadcast", [100_000, 3])
def test_capped_holdout_task_memory_does_not_grow_with_input(
    configure, task_growth, most_broadcast
):
    configure(
        {
            BROADCAST_ROWS.key: str(most_broadcast),
            "spark.sql.autoBroadcastJoinThreshold": "16k",
        }
    )
    assert task_growth(splitting.capped_holdout) < 1.25


def test_movie_stats_task_memory_does_not_grow_with_input(task_growth):
    def job(spark, data_dir):
        catalog = spark.range(2000).selectExpr(
            "id AS movie_id", "'' AS title", "'' AS release_date"
        )
        return compute_movie_stats(Tables(spark, data_dir).ratings, catalog)

    assert task_growth(job) < 1.25


def test_param_grid_fit_task_memory_does_not_grow_with_input(task_growth):
    def job(spark, data_dir):
        grid = [Settings(rank, iterations=1) for rank in (2, 3)]
        return fit_models([Tables(spark, data_dir).ratings], grid)[0].movies

    assert task_growth(job) < 1.25
