"""Deliver the stored tables downstream as a catalog, a denormalized table, paginated rows, JSON files or messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank import schemas
from reelrank.operators import catalog
from reelrank.operators.numbering import MIDDLE, page
from reelrank.operators.splits import FILE_ORDER
from reelrank.session import run_concurrently
from reelrank.sources.records import export_records
from reelrank.sources.storage import create_small_df, choose_text_compression, union_all
from reelrank.sources.tables import Output, Tables
from reelrank.sources.topics import FolderTopics, KafkaTopics, to_messages
from reelrank.streaming.routes import ROUTES


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with their genre flags converted to an array of labels."""
    return Tables(spark, data_dir).catalog


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings with the movie catalog, keeping ratings from unregistered users."""
    tables = Tables(spark, data_dir)
    return catalog.join_ratings_with_movies(
        tables.ratings.drop("file_pos"), tables.catalog
    )


def combined_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized ``combined`` table: each rating with its movie and user attributes."""
    return Output(spark, output_dir).store(
        _build_datasets(Tables(spark, data_dir))["combined"], "combined"
    )


def ratings_page(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int | str | None = MIDDLE,
    limit: int = 10,
) -> DataFrame:
    """Return a page of ratings in file order, by default from the middle of the table.

    ``offset`` is zero-based. With ``offset=None``, all rows are returned and ``limit`` is ignored.
    """
    return page(Tables(spark, data_dir).ratings, FILE_ORDER, offset, limit).drop(
        "file_pos"
    )


def export_json_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Export users, movies, ratings and the combined table as JSON Lines, and return a manifest.

    Each dataset is written to ``json/<dataset>``. The manifest lists record counts and per-field null counts.
    ``compression`` is a Spark codec such as ``none`` or ``gzip``. If omitted, large exports are gzipped.
    """
    datasets = _build_export_datasets(Tables(spark, data_dir))
    output = Output(spark, output_dir)
    row_counts = (datasets[name].count() for name in ("users", "movies", "ratings"))
    codec = compression or choose_text_compression(spark, max(row_counts))
    export_tasks = [
        partial(export_records, df, output.path(f"json/{name}"), codec)
        for name, df in datasets.items()
    ]
    manifest = [
        (name, *field)
        for name, fields in zip(datasets, run_concurrently(spark, export_tasks))
        for field in fields
    ]
    return create_small_df(
        spark, manifest, "dataset string, field string, n_records long, n_null long"
    )


def publish_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brokers: str | None = None,
) -> DataFrame:
    """Publish every row of the four datasets as an unkeyed JSON message, and return the messages.

    Messages are sent to Kafka if ``brokers`` is set. Otherwise they are appended to topic logs in the output
    directory, which the streaming jobs can read.
    """
    datasets = _build_export_datasets(Tables(spark, data_dir))
    sink = (
        KafkaTopics(brokers)
        if brokers
        else FolderTopics(Output(spark, output_dir).folder)
    )
    publish_tasks = [
        partial(sink.publish, to_messages(datasets[route.name]), route.topic)
        for route in ROUTES
    ]
    published = zip(ROUTES, run_concurrently(spark, publish_tasks))
    return union_all(
        messages.select(lit(route.topic).alias("topic"), "*")
        for route, messages in published
    )


def _build_datasets(tables: Tables) -> dict[str, DataFrame]:
    users = tables.users
    movies = tables.catalog
    ratings = tables.ratings.select(schemas.RATING_RECORD.names)
    return {
        "users": users,
        "movies": movies,
        "ratings": ratings,
        "combined": catalog.denormalize_ratings(ratings, movies, users),
    }


def _build_export_datasets(tables: Tables) -> dict[str, DataFrame]:
    """Build the datasets, sorting ``combined`` by movie within partitions so repeated movie text compresses well."""
    datasets = _build_datasets(tables)
    return datasets | {
        "combined": datasets["combined"].sortWithinPartitions("movie_id")
    }
