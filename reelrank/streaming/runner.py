"""Start a job's streaming queries and manage their lifecycle as a group."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.sources.tables import Output, Tables, table_path
from reelrank.sources.topics import FolderTopics, KafkaTopics, read_table_stream
from reelrank.streaming.indexes import FolderIndexes, Indexes
from reelrank.streaming.merged_table import MergeFunction, MergedTable
from reelrank.streaming.routes import Route

_POLL_SECONDS = 1


@dataclass(frozen=True)
class FeedConfig:
    """Source and trigger settings for a streaming job.

    ``brokers`` selects a Kafka cluster; if unset, topics are read from logs in the data directory. ``every`` is the
    trigger interval, such as "1 minute"; if unset, the job stops once caught up. ``options`` are passed to the source.
    """

    brokers: str | None = None
    every: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


class StreamRun:
    """Context manager for one run of a streaming job.

    On exit, waits for the queries started in the block. If an essential query fails or the block raises, the remaining
    queries are stopped and the error propagates. Each query has its own checkpoint in the output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        feed: FeedConfig = FeedConfig(),
        indexes: Indexes | None = None,
    ):
        self.spark, self.feed = spark, feed
        self.tables = Tables(spark, data_dir)
        self.output = Output(spark, output_dir)
        self.indexes = indexes or FolderIndexes(self.output.folder)
        self._topics = (
            KafkaTopics(feed.brokers, feed.options)
            if feed.brokers
            else FolderTopics(data_dir, feed.options)
        )
        self._queries: list[tuple[StreamingQuery, bool]] = []
        self._index_schemas: dict[str, StructType] = {}
        # Totals of the named ``observe`` metrics for this run, and the ID of the last batch included in each.
        self.observed: defaultdict[str, Counter] = defaultdict(Counter)
        self._last_observed: dict[str, int] = {}

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def messages(self, route: Route) -> DataFrame:
        return self._topics.read(self.spark, route.topic)

    def rows(self, route: Route, *keep_cols: str) -> DataFrame:
        """Return a route's decoded stream, including the message columns in ``keep_cols``."""
        return route.decode(self.messages(route), *keep_cols)

    def search_requests(self) -> DataFrame:
        path = table_path(self.tables.folder, "search_requests")
        return read_table_stream(
            self.spark, path, schemas.SEARCH_REQUESTS, self.feed.options
        )

    def table(
        self, name: str, schema: StructType | str, merge: MergeFunction
    ) -> MergedTable:
        return MergedTable(self.spark, self.output.path(name), schema, merge)

    def append(self, stream_df: DataFrame, index: str) -> StreamingQuery:
        """Start appending a stream to an index."""
        self._index_schemas[index] = stream_df.schema
        return self._start(self.indexes.writer(stream_df, index), index)

    def preview(self, stream_df: DataFrame, name: str, n_rows: int) -> StreamingQuery:
        """Start printing the first rows of each micro-batch. A failure in this query does not fail the run."""
        return self._start(
            stream_df.writeStream.format("console").option("numRows", n_rows),
            name,
            essential=False,
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        batch_fn: Callable[[DataFrame, int], None],
        essential: bool = True,
    ) -> StreamingQuery:
        """Start calling ``batch_fn`` with each micro-batch and its ID. Only an ``essential`` query can fail the run."""
        return self._start(
            stream_df.writeStream.foreachBatch(batch_fn), name, essential
        )

    def stored(self, index: str) -> DataFrame:
        """Read the full contents of an index that this run appended to."""
        return self.indexes.read(self.spark, index, self._index_schemas[index])

    def wait(self) -> None:
        """Wait for all queries to terminate, or raise the error of the first essential query that fails."""
        while True:
            active_queries = [query for query, _ in self._queries if query.isActive]
            for query, essential in self._queries:
                if essential and query not in active_queries:
                    query.awaitTermination()
            self._add_up_metrics()
            if not active_queries:
                return
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(_POLL_SECONDS)

    def stop(self) -> None:
        for query, _ in self._queries:
            query.stop()

    def _add_up_metrics(self) -> None:
        """Accumulate observed metrics. Called on every poll, because queries retain only their recent progress."""
        for query, _ in self._queries:
            for progress in query.recentProgress:
                for name, metrics in progress.observedMetrics.items():
                    if progress.batchId > self._last_observed.get(name, -1):
                        self._last_observed[name] = progress.batchId
                        self.observed[name].update(metrics.asDict())

    def _start(
        self, writer: DataStreamWriter, name: str, essential: bool = True
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.feed.every}
            if self.feed.every
            else {"availableNow": True}
        )
        checkpoint = self.output.path(f"checkpoints/{name}")
        query = (
            writer.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
        self._queries.append((query, essential))
        return query
