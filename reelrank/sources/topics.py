"""Message topics backed by a directory or a Kafka cluster.

Both backends are read as a stream of ``msg_offset``, ``msg_time`` and ``payload``, so every job can run on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.functions.messages import encode_json
from reelrank.sources import storage
from reelrank.sources.tables import table_path

# Overrides for topics whose log table name differs from the topic name.
_LOG_NAMES = {"combined_collection_topic": "combined_topic"}
_ID_COLUMNS = ("user_id", "movie_id")
_KAFKA_PARTITION_BITS = 16


def get_log_table_name(topic: str) -> str:
    """Return the name of the table that stores a file-backed topic's messages."""
    return _LOG_NAMES.get(topic, topic)


def to_messages(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message with a null key, keeping the ID columns for traceability."""
    id_cols = [
        col(name) if name in df.columns else lit(None).cast("long").alias(name)
        for name in _ID_COLUMNS
    ]
    return df.select(
        expr("string(NULL) AS message_key"),
        *id_cols,
        encode_json(df.columns).alias("payload"),
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table as a stream. The file source rejects single-file paths, so they are converted to globs."""
    if not storage.is_directory(spark, path):
        if not storage.exists(spark, path):
            raise FileNotFoundError(path)
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class FolderTopics:
    """Topics as append-only Parquet logs. ``options`` are passed to the file source, e.g. ``maxFilesPerTrigger``."""

    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, topic: str) -> str:
        return table_path(self.folder, get_log_table_name(topic))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return read_table_stream(spark, self.path(topic), schemas.TOPIC, self.options)

    def publish(self, messages_df: DataFrame, topic: str) -> DataFrame:
        """Append messages after the log's last offset and return them as stored. Not safe for concurrent publishers."""
        spark = messages_df.sparkSession
        path = self.path(topic)
        start_offset = 0
        if storage.exists(spark, path):
            start_offset = (
                spark.read.schema(schemas.TOPIC)
                .parquet(path)
                .agg(F.max("msg_offset") + 1)
                .first()[0]
                or 0
            )
        log_df = messages_df.withColumns(
            {
                "msg_offset": monotonically_increasing_id() + start_offset,
                "msg_time": current_timestamp(),
                "payload": col("payload").cast("binary"),
            }
        )
        log_df.write.mode("append").parquet(path, compression="zstd")
        stored_df = (
            spark.read.schema(log_df.schema)
            .parquet(path)
            .filter(col("msg_offset") >= start_offset)
        )
        return stored_df.withColumn("payload", col("payload").cast("string")).select(
            messages_df.columns
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or credentials."""

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    FORMAT = "kafka"

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read from the earliest offset, so messages bulk-published before the first run are not skipped.

        Kafka offsets are per partition. ``msg_offset`` interleaves them, so it is unique within the topic and
        preserves the order within each partition, which is the only ordering Kafka guarantees.
        """
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        records_df = spark.readStream.format(self.FORMAT).options(**options).load()
        return records_df.selectExpr(
            f"shiftleft(`offset`, {_KAFKA_PARTITION_BITS}) + `partition` AS msg_offset",
            "`timestamp` AS msg_time",
            "value AS payload",
        )

    def publish(self, messages_df: DataFrame, topic: str) -> DataFrame:
        """Publish the messages in parallel from the executors, and return them."""
        records_df = messages_df.selectExpr("message_key AS key", "payload AS value")
        records_df.write.format(self.FORMAT).mode("append").options(
            **self._connection(), topic=topic
        ).save()
        return messages_df


Topics = FolderTopics | KafkaTopics
