"""Decode topics and append them to indexes. Unless a job says otherwise, each message yields a row, even if invalid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from reelrank.functions.ratings import is_valid
from reelrank.operators.catalog import (
    denormalize_ratings,
    enrich_with_attributes,
    with_release_dates,
)
from reelrank.operators.hot_keys import deduplicate_stream
from reelrank.sources.storage import create_small_df, union_all
from reelrank.sources.tables import Output, Tables
from reelrank.sources.topics import FolderTopics, get_log_table_name, to_messages
from reelrank.streaming.indexes import FolderIndexes, ElasticsearchIndexes
from reelrank.streaming.routes import COMBINED, MOVIES, RATINGS, ROUTES, USERS, Route
from reelrank.streaming.runner import FeedConfig, StreamRun

_TOTALS = {
    "n_rows": "count(*)",
    "n_rated": "count(rating)",
    "rating_sum": "coalesce(sum(rating), 0)",
}


def stream_users_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Append the users topic to ``users_index``."""
    return _ingest(StreamRun(spark, data_dir, output_dir, feed), USERS)


def stream_movies_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Append the movies topic, with release dates parsed, to ``movies_index``."""
    return _ingest(StreamRun(spark, data_dir, output_dir, feed), MOVIES)


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Append the ratings topic to ``ratings_index``."""
    return _ingest(StreamRun(spark, data_dir, output_dir, feed), RATINGS)


def stream_combined_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Append the denormalized ratings topic to ``combined_collection_index``."""
    return _ingest(StreamRun(spark, data_dir, output_dir, feed), COMBINED)


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    preview_rows: int = 0,
    audit: bool = False,
) -> DataFrame:
    """Run all four ingest routes concurrently, each with its own checkpoint, and return row counts per index.

    Of the ``n_added`` rows, ``n_blank`` are all-null rows from unparseable messages. The run fails if any route fails.
    ``preview_rows`` also prints the first rows of each batch. With ``audit``, read the indexes back in full and return
    their total, all-null and distinct row counts instead, plus the number added by this run as ``n_added_last``.
    """
    run = StreamRun(spark, data_dir, output_dir, feed)
    added_counts = _ingest_all(run, preview_rows)
    return (
        union_all(_audit_index(run, route.index) for route in ROUTES)
        if audit
        else added_counts
    )


def stream_broker_to_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    search_nodes: str | None = None,
    search_options: Mapping[str, str] | None = None,
    preview_rows: int = 0,
) -> DataFrame:
    """Ingest all four routes into existing indexes and return the added row counts. Indexes are never created.

    Writes to Elasticsearch if ``search_nodes`` is set, otherwise to subdirectories of the output directory.
    """
    output_root = Output(spark, output_dir).folder
    if search_nodes:
        indexes = ElasticsearchIndexes(search_nodes, search_options or {})
    else:
        indexes = FolderIndexes(output_root)
        for route in ROUTES:
            indexes.require(spark, route.index)
    return _ingest_all(
        StreamRun(spark, data_dir, output_root, feed, indexes), preview_rows
    )


def tables_to_combined_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: denormalize the tables, publish the rows as messages and ingest them.

    Topics and indexes are append-only, so rerunning with the same output directory duplicates every row.
    """
    tables = Tables(spark, data_dir)
    output_root = Output(spark, output_dir).folder
    FolderTopics(output_root).publish(
        to_messages(denormalize_ratings(tables.ratings, tables.catalog, tables.users)),
        COMBINED.topic,
    )
    return stream_combined_ingest(spark, output_root, output_root)


def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    preview_rows: int = 5,
) -> DataFrame:
    """Write the ratings to both their index and a console preview, and return the totals for each sink.

    The preview runs as a separate query, so it cannot block or fail the index write. Set ``preview_rows=0`` to disable
    it.
    """

    def compute_totals(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"{agg_expr} AS {name}" for name, agg_expr in _TOTALS.items())
        )

    def merge_totals(rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in _TOTALS)
        )

    def preview_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.show(preview_rows)
        preview_totals.apply(compute_totals(batch_df), batch_id)

    with StreamRun(spark, data_dir, output_dir, feed) as run:
        preview_totals = run.table(
            "preview_totals",
            ", ".join(f"{name} long" for name in _TOTALS),
            merge_totals,
        )
        ratings = run.rows(RATINGS)
        run.append(ratings, RATINGS.index)
        if preview_rows:
            run.for_each_batch(ratings, "preview", preview_batch, essential=False)
    totals_by_sink = {
        "index": compute_totals(run.stored(RATINGS.index)),
        "preview": merge_totals(preview_totals.read()),
    }
    return union_all(
        totals.select(lit(sink).alias("sink"), "*")
        for sink, totals in totals_by_sink.items()
    )


def stream_message_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Write invalid messages from all topics to ``quarantine``, keeping their payloads for repair and replay."""
    with StreamRun(spark, data_dir, output_dir, feed) as run:
        invalid_by_topic = {
            get_log_table_name(route.topic): route.faults(run.messages(route))
            for route in ROUTES
        }
        run.append(
            union_all(
                df.withColumn("topic", lit(topic))
                for topic, df in invalid_by_topic.items()
            ),
            "quarantine",
        )
    return run.stored("quarantine").select("topic", "msg_offset", "reason")


def stream_enrich_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Join streamed ratings to the static users and catalog tables, and append the enriched rows to an index."""
    with StreamRun(spark, data_dir, output_dir, feed) as run:
        catalog = with_release_dates(run.tables.catalog)
        enriched = enrich_with_attributes(
            run.rows(RATINGS, "msg_offset"), catalog, run.tables.users
        )
        run.append(
            enriched.select("msg_offset", *COMBINED.schema.names),
            "enriched_ratings_index",
        )
    return run.stored("enriched_ratings_index")


def stream_dedup_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Deduplicate and index valid ratings, regardless of how often or how late duplicates arrive."""
    with StreamRun(spark, data_dir, output_dir, feed) as run:
        ratings = run.rows(RATINGS).filter(is_valid())
        run.append(
            deduplicate_stream(ratings, ratings.columns), "distinct_ratings_index"
        )
    return run.stored("distinct_ratings_index")


def _ingest(run: StreamRun, route: Route) -> DataFrame:
    with run:
        run.append(run.rows(route), route.index)
    return run.stored(route.index)


def _ingest_all(run: StreamRun, preview_rows: int) -> DataFrame:
    """Ingest all routes, collecting row counts with ``observe`` to avoid reading the indexes back."""
    with run:
        for route in ROUTES:
            stream_df = run.rows(route)
            metrics = count("*").alias("n_added"), count_if(_is_blank(stream_df)).alias(
                "n_blank"
            )
            run.append(stream_df.observe(route.index, *metrics), route.index)
            if preview_rows:
                run.preview(stream_df, f"{route.index}_preview", preview_rows)
    added_counts = [
        (
            route.index,
            *(run.observed[route.index][name] for name in ("n_added", "n_blank")),
        )
        for route in ROUTES
    ]
    return create_small_df(
        run.spark, added_counts, "index_name string, n_added long, n_blank long"
    )


def _is_blank(rows: DataFrame) -> Column:
    return expr(" AND ".join(f"{name} IS NULL" for name in rows.columns))


def _audit_index(run: StreamRun, index: str) -> DataFrame:
    index_df = run.stored(index)
    return (
        index_df.groupBy(index_df.columns)
        .count()
        .withColumn("is_blank", _is_blank(index_df))
        .selectExpr(
            f"'{index}' AS index_name",
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(count) FILTER (WHERE is_blank), 0) AS n_blank",
            "count(*) AS n_distinct",
            f"bigint({run.observed[index]['n_added']}) AS n_added_last",
        )
    )
