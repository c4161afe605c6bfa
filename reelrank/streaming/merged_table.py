"""A persistent keyed table with exactly-once micro-batch merges."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources import storage

MergeFunction = Callable[[DataFrame], DataFrame]

_SEED_STEP = 0
_PART_NAME = re.compile(r"/steps-(\d+)-(\d+)/_DONE$")


class _Part(NamedTuple):
    """The inclusive range of steps merged into a part. Step 0 is the seed, and step ``n + 1`` is batch ``n``."""

    first: int
    last: int


class MergedTable:
    """A merge-on-read Parquet table whose ``merge`` function reduces the data to one row per key.

    ``merge`` must preserve the columns and be associative and commutative, like max or sum. Each batch then writes
    only its own rows, regardless of table size, and :meth:`read` merges the parts. Once there are more than
    ``max_parts`` parts, recent ones of similar size are compacted, which keeps write amplification logarithmic.
    A part is committed once its marker is written, and a batch that is already committed is skipped.
    The marker records the streaming query ID, because batch IDs are only meaningful within one checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction,
        max_parts: int = 12,
    ):
        self._spark = spark
        self.path = path
        self._merge = merge
        self._max_parts = max_parts
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._own = storage.DirectoryManager(spark)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows of a new table. Do nothing if the table already exists."""
        if not self._parts():
            self._write(df, _Part(_SEED_STEP, _SEED_STEP))

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Only the latest can be replayed, unless the checkpoint was lost."""
        latest_part = max(self._parts(), default=_Part(_SEED_STEP, _SEED_STEP))
        last_batch_id = latest_part.last - 1
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_batch_id}, but its stream is at batch {batch_id}"
            )
        writer_id = (
            storage.read_text(self._spark, f"{self._folder(latest_part)}/_DONE")
            if last_batch_id >= 0
            else ""
        )
        if writer_id not in ("", self._stream_id()):
            raise RuntimeError(
                f"{self.path} was filled by stream {writer_id}, whose checkpoint this one does not have"
            )
        return batch_id == last_batch_id

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch unless it is already committed, then compact if needed."""
        if not self.holds(batch_id):
            self._write(changes, _Part(batch_id + 1, batch_id + 1))
        if len(parts := self._parts()) > self._max_parts:
            self._compact(parts)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._parts()
        return self._merge(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def superseded(self) -> list[str]:
        """Return the directories of committed parts replaced by compaction, which new readers will not open.

        A run deletes only the directories it created. The storage owner is responsible for expiring the rest.
        """
        return [
            self._folder(part)
            for part in sorted(set(self._finished()) - set(self._parts()))
        ]

    def _stream_id(self) -> str:
        """Return the checkpointed ID of the calling query, or an empty string outside a streaming query."""
        return self._spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""

    def _finished(self) -> list[_Part]:
        markers = storage.glob_paths(self._spark, f"{self.path}/steps-*/_DONE")
        return [
            _Part(*map(int, _PART_NAME.search(marker).groups())) for marker in markers
        ]

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/steps-{part.first:09d}-{part.last:09d}"

    def _parts(self) -> list[_Part]:
        """Return the committed parts that compaction has not replaced, oldest first."""
        active_parts = []
        for part in sorted(self._finished(), key=lambda part: (part.first, -part.last)):
            if not active_parts or part.last > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _rows(self, parts: list[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._folder, parts))

    def _write(self, df: DataFrame, part: _Part) -> None:
        part_dir = self._own.make(self._folder(part))
        self._merge(df.to(self._schema)).to(self._schema).write.mode(
            "overwrite"
        ).parquet(part_dir)
        storage.write_text(self._spark, f"{part_dir}/_DONE", self._stream_id())

    def _compact(self, parts: list[_Part]) -> None:
        # Parts replaced by the previous compaction are only deleted now, giving in-flight readers time to finish.
        self._own.keep_only(map(self._folder, parts))
        sizes = [
            storage.size_in_bytes(self._spark, self._folder(part)) for part in parts
        ]
        start_idx = len(parts) - 2
        while start_idx > 0 and sizes[start_idx - 1] <= sum(sizes[start_idx:]):
            start_idx -= 1
        self._write(
            self._rows(parts[start_idx:]), _Part(parts[start_idx].first, parts[-1].last)
        )
