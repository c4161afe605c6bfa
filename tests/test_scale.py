"""Tests for running jobs on a cluster: physical plan shape and recovery from executor loss."""

import os
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank.model import training
from reelrank.model.factors import Settings, load_model
from reelrank.operators.catalog import denormalize_ratings
from reelrank.operators.hot_keys import prepare_for_skew_join
from reelrank.operators.splits import add_user_ordinal
from reelrank.plans import assessment, delivery, reports, serving, splitting
from reelrank.session import BLOCK_ROWS
from reelrank.sources import storage
from reelrank.sources.tables import Tables
from tests.comparing import collect_vectors
from tests.conftest import FORCE_DISTRIBUTED_CONF
from tests.odd_tables import odd_tables, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_ratings(spark, configure):
    """Return 60,000 skewed ratings, a third from one user, and scale down Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            BLOCK_ROWS.key: "1000",
        }
    )
    return spark.range(60_000, numPartitions=16).selectExpr(
        "id AS file_pos",
        "if(id % 3 = 0, 1, id % 997) AS user_id",
        "if(id % 3 = 1, 7, id % 991) AS movie_id",
        "3 AS rating",
        "xxhash64(id) AS unix_timestamp",
    )


@pytest.mark.parametrize(
    "job",
    [
        splitting.kfold_split,
        splitting.holdout_split,
        reports.movie_rating_stats,
        reports.user_activity,
        reports.genre_demographics,
        reports.top_movies_per_genre,
        assessment.predict_ratings,
        assessment.model_error_by_segment,
    ],
)
def test_relational_jobs_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, odd_dir, job
):
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop",
        get_executed_plan(job(spark, odd_dir)),
    )


def test_ratings_page_pushes_down_range_filters(spark, configure, odd_dir):
    configure({BLOCK_ROWS.key: "200", "spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_executed_plan(delivery.ratings_page(spark, odd_dir)),
    )[1]
    assert (
        "GreaterThanOrEqual(file_pos" in pushed_filters
        and "LessThan(file_pos" in pushed_filters
    )


def test_scoring_avoids_shuffle_unless_movies_exceed_broadcast_limit(
    spark, configure, odd_dir
):
    assert "Exchange" not in get_executed_plan(
        load_model(spark, odd_dir).top_movies(10)
    )
    configure(FORCE_DISTRIBUTED_CONF)
    plan = get_executed_plan(load_model(spark, odd_dir).top_movies(10))
    assert (
        "FlatMapCoGroupsInArrow" in plan
        and "WindowGroupLimit" in plan
        and "Broadcast" not in plan
    )


def test_add_user_ordinal_spreads_hot_key_across_partitions(hot_ratings):
    assert (
        largest_partition_fraction(add_user_ordinal(hot_ratings).filter("ordinal > 0"))
        < 0.15
    )


def test_denormalize_ratings_handles_skew_in_both_joins(spark, odd_dir, hot_ratings):
    tables = Tables(spark, odd_dir)
    ids = spark.range(1000)
    users = ids.toDF("user_id").unionByName(
        tables.users.limit(0), allowMissingColumns=True
    )
    catalog = ids.toDF("movie_id").unionByName(
        tables.catalog.limit(0), allowMissingColumns=True
    )
    denormalized_df = denormalize_ratings(hot_ratings, catalog, users)
    assert denormalized_df.toArrow().num_rows == 60_000
    assert get_executed_plan(denormalized_df).count("Join(skew=true)") == 2


def test_joining_back_aggregate_uses_skew_join(hot_ratings):
    joined_df = hot_ratings.join(
        prepare_for_skew_join(hot_ratings.groupBy("user_id").count()), "user_id"
    )
    assert (
        joined_df.toArrow().num_rows == 60_000
        and "Join(skew=true)" in get_executed_plan(joined_df)
    )


def test_fit_model_recovers_from_lost_cached_blocks(spark, odd_dir, monkeypatch):
    ratings = Tables(spark, odd_dir).ratings
    settings = Settings(rank=3, iterations=2)
    original_share = training.share
    expected = collect_vectors(training.fit_model(ratings, settings).users)

    def unpersist_and_share(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_share(*args)

    monkeypatch.setattr(training, "share", unpersist_and_share)
    actual = collect_vectors(training.fit_model(ratings, settings).users)
    np.testing.assert_allclose(
        [actual[user] for user in expected], list(expected.values()), atol=1e-6
    )


def test_fit_model_cleans_up_broadcast_files(spark, odd_dir):
    files_before = set(os.listdir(spark.sparkContext._temp_dir))
    training.fit_model(Tables(spark, odd_dir).ratings, Settings(rank=3, iterations=3))
    assert set(os.listdir(spark.sparkContext._temp_dir)) <= files_before


@pytest.mark.parametrize(
    "job", [serving.approx_similar_users, serving.user_taste_segments]
)
def test_user_jobs_do_not_require_movie_factors(spark, tmp_path, job):
    assert not job(
        spark, write_tables({"user_factors": odd_tables()["user_factors"]}, tmp_path)
    ).isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "someone else's").mkdir()
    with storage.scratch_scope(spark):
        assert all(
            str(tmp_path) in path
            for path in storage.materialize(spark.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(cluster_session)
