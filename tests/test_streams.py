"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import json
import os
import shutil
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error
from reelrank.sources.storage import exists, create_small_df
from reelrank.streaming import ingest, ingest_sql, monitoring
from reelrank.streaming.merged_table import MergedTable
from reelrank.streaming.routes import RATINGS, ROUTES, USERS
from reelrank.streaming.routes_sql import ON_TIME_MESSAGES, VALID_MESSAGES
from reelrank.streaming.runner import FeedConfig, StreamRun
from tests.comparing import run_query, collect_rows
from tests.odd_tables import odd_tables, table, write_tables


@contextmanager
def crash_after_merging(name=""):
    """Fail a job after it merges a batch into any table (or the named one), but before the checkpoint commit."""
    original_apply = MergedTable.apply

    def apply_and_crash(merged_table, *args):
        original_apply(merged_table, *args)
        if merged_table.path.endswith(name):
            raise RuntimeError("crashed before the checkpoint")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(MergedTable, "apply", apply_and_crash)
        yield


@pytest.fixture
def arrive(tmp_path):
    """Provide a function that writes the even or odd rows of each stream source and returns the data directory."""
    sources = {
        name: rows
        for name, rows in odd_tables().items()
        if name.endswith(("_topic", "_requests"))
    }
    write_tables(
        {name: rows for name, rows in odd_tables().items() if name not in sources},
        tmp_path / "data",
    )

    def write_batch(parity, names=tuple(sources)):
        batch_tables = {
            name: sources[name].take(pa.array(range(parity, len(sources[name]), 2)))
            for name in names
        }
        return write_tables(batch_tables, tmp_path / "data", n_files=1)

    return write_batch


def test_all_routes_resume_from_checkpoints(spark, odd_dir, arrive, tmp_path):
    output_dir = str(tmp_path / "output")
    first_run_counts = {
        row.index_name: row.n_added
        for row in ingest.run_ingest(spark, arrive(0), output_dir).collect()
    }
    data_dir = arrive(1)
    full_audit = sorted(run_query(odd_dir, ingest_sql.INDEX_AUDIT))
    expected = [(*row[:4], row[1] - first_run_counts[row[0]]) for row in full_audit]
    assert (
        sorted(collect_rows(ingest.run_ingest(spark, data_dir, output_dir, audit=True)))
        == expected
    )
    assert sorted(
        collect_rows(ingest.run_ingest(spark, data_dir, output_dir, audit=True))
    ) == [(*row[:4], 0) for row in full_audit]


def test_each_route_supports_console_preview(spark, odd_dir, tmp_path):
    ingest.run_ingest(spark, odd_dir, str(tmp_path), preview_rows=2)
    assert all(
        (tmp_path / "checkpoints" / f"{route.index}_preview" / "commits" / "0").exists()
        for route in ROUTES
    )


def test_query_failure_fails_run_and_stops_other_queries(spark, odd_dir):
    with pytest.raises(StreamingQueryException, match="sink is down"):
        with StreamRun(spark, odd_dir, feed=FeedConfig(every="1 second")) as run:
            healthy_query = run.append(run.rows(USERS), USERS.index)
            run.append(
                run.rows(RATINGS).filter(isnull(raise_error("sink is down"))),
                RATINGS.index,
            )
    assert not healthy_query.isActive


def test_missing_index_raises_and_is_not_created(spark, odd_dir, tmp_path):
    for route in ROUTES[:-1]:
        (tmp_path / route.index).mkdir()
    with pytest.raises(FileNotFoundError, match=ROUTES[-1].index):
        ingest.stream_broker_to_search_index(spark, odd_dir, str(tmp_path))
    assert not (tmp_path / ROUTES[-1].index).exists() and not spark.streams.active

    (tmp_path / ROUTES[-1].index).mkdir()
    actual = collect_rows(
        ingest.stream_broker_to_search_index(spark, odd_dir, str(tmp_path))
    )
    assert sorted(actual) == sorted(run_query(odd_dir, ingest_sql.RUN_INGEST))


@pytest.mark.parametrize("preview_rows", [0, "no number"])
def test_index_is_populated_when_preview_is_disabled_or_fails(
    spark, odd_dir, preview_rows
):
    sink_counts = dict(
        collect_rows(
            ingest.stream_fan_out(spark, odd_dir, preview_rows=preview_rows).select(
                "sink", "n_rows"
            )
        )
    )
    assert sink_counts == {"index": len(odd_tables()["ratings_topic"]), "preview": 0}


def test_ratings_rejected_by_event_time_are_quarantined(spark, odd_dir, tmp_path):
    monitoring.stream_hourly_ratings(spark, odd_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "untimely_ratings")).select(
        "msg_offset"
    )
    expected = run_query(
        odd_dir,
        f"SELECT msg_offset FROM (FROM {VALID_MESSAGES} EXCEPT FROM {ON_TIME_MESSAGES})",
    )
    assert sorted(collect_rows(quarantined_df)) == sorted(expected) != []


def test_compaction_preserves_rows_and_deletes_only_current_run_dirs(spark, tmp_path):
    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        return MergedTable(
            spark, str(tmp_path), "key long, n long", sum_by_key, max_parts=2
        )

    assert open_table().read().isEmpty()
    open_table().seed(create_small_df(spark, [(0, 100)], "key long, n long"))
    previous_run_dirs = set(tmp_path.iterdir())
    merged_table = open_table()
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 6]:
        merged_table.apply(
            create_small_df(spark, [(0, 1), (batch_id % 3 + 1, 1)], "key long, n long"),
            batch_id,
        )
    assert dict(collect_rows(open_table().read())) == {0: 107, 1: 3, 2: 2, 3: 2}
    assert (
        previous_run_dirs < set(tmp_path.iterdir())
        and len(list(tmp_path.iterdir())) <= 6
    )
    with pytest.raises(RuntimeError, match="its stream is at batch 0"):
        merged_table.holds(0)
    active_files = open_table().read().inputFiles()
    stale_dirs = {
        str(path)
        for path in tmp_path.iterdir()
        if not any(str(path) in file for file in active_files)
    }
    assert set(open_table().superseded()) == stale_dirs != set()
