"""Skew handling for stateful streams, where Spark neither splits hot keys nor combines rows before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, inline, lit, pmod, struct

from reelrank.session import BROADCAST_ROWS

_NUM_SALT_BUCKETS = 32


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a stored lookup table, broadcasting it if small enough and otherwise salting the key by ``salt_by``."""
    if lookup.count() <= BROADCAST_ROWS.of(lookup.sparkSession):
        return df.join(broadcast(lookup), join_key, "left")
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key, no matter how late its duplicates arrive.

    Keys stay in the state store indefinitely, so each row costs one lookup rather than a scan of earlier rows. Exact
    duplicates are first dropped within each Arrow batch, before the shuffle, so that a heavily repeated row does not
    overload the task that owns its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare per-key aggregates to be joined back to a table with skewed keys.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join. An aggregate is already
    partitioned by its key, so it is passed through a generator to hide that partitioning from the planner.
    """
    return aggregated.select(inline(array(struct("*"))))
