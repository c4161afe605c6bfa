"""Export tables as JSON Lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from reelrank.functions.messages import KEEP_NULLS_OPTIONS


class FieldCount(NamedTuple):
    field: str
    n_records: int
    n_null: int


def export_records(
    rows: DataFrame, path: str, compression: str = "none"
) -> list[FieldCount]:
    """Write one JSON object per row, including null fields, and overwrite any previous export.

    Returns record and null counts for each field. These are observed during the write to avoid a second pass.
    """
    observation = Observation()
    non_null_counts = [count(field).alias(field) for field in rows.columns]
    observed_df = rows.observe(observation, count("*").alias("*"), *non_null_counts)
    observed_df.write.mode("overwrite").options(**KEEP_NULLS_OPTIONS).json(
        path, compression=compression
    )
    counts = observation.get
    return [
        FieldCount(field, counts["*"], counts["*"] - counts[field])
        for field in rows.columns
    ]
