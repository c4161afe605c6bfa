"""Append sinks for decoded rows: Parquet directories or Elasticsearch indexes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelrank.sources import storage


@dataclass(frozen=True)
class FolderIndexes:
    """Indexes stored as Parquet directories. The file sink's metadata log guarantees exactly-once writes."""

    folder: str

    def path(self, index: str) -> str:
        return f"{self.folder}/{index}"

    def require(self, spark: SparkSession, index: str) -> None:
        if not storage.is_directory(spark, self.path(index)):
            raise FileNotFoundError(
                f"The index {self.path(index)} does not exist, and this job creates none"
            )

    def writer(self, df: DataFrame, index: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.path(index))

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        """Read the index, returning an empty DataFrame if it does not exist yet."""
        return spark.read.schema(schema).parquet(
            *storage.glob_paths(spark, self.path(index))
        )


@dataclass(frozen=True)
class ElasticsearchIndexes:
    """Existing Elasticsearch indexes. A missing index fails the job rather than being created with a dynamic mapping.

    Documents have no ID, so a batch replayed after a failure is indexed again. ``options`` are passed to the connector;
    set ``es.mapping.id`` to make replays idempotent when rows have a key. Unless ``es.nodes.wan.only`` is ``false``,
    only ``nodes`` are contacted, as required for clusters in a container or behind a proxy.
    """

    nodes: str
    options: Mapping[str, str] = field(default_factory=dict)

    FORMAT = "org.elasticsearch.spark.sql"

    def connection(self, index: str) -> dict[str, str]:
        node_options = {"es.nodes": self.nodes, "es.nodes.wan.only": "true"}
        return {
            **node_options,
            **self.options,
            "es.resource": index,
            "es.index.auto.create": "false",
        }

    def writer(self, df: DataFrame, index: str) -> DataStreamWriter:
        return df.writeStream.format(self.FORMAT).options(**self.connection(index))

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        options = {"es.read.field.as.array.include": "genres", **self.connection(index)}
        return (
            spark.read.format(self.FORMAT)
            .options(**options)
            .load()
            .select(schema.names)
        )


Indexes = FolderIndexes | ElasticsearchIndexes
