"""The four ingest routes, each defining a source topic, a target index and how messages are decoded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.functions.messages import (
    decode_json,
    flatten_record,
    is_json_object,
    normalize_json_payload,
)
from reelrank.functions.ratings import has_valid_stars
from reelrank.operators.catalog import with_release_dates


@dataclass(frozen=True)
class Route:
    """The source topic and target index of the dataset ``name``. ``schema`` lists the fields to decode."""

    name: str
    topic: str
    index: str
    schema: StructType

    def decode(self, messages: DataFrame, *keep_cols: str) -> DataFrame:
        """Decode each batch or streaming message into a typed row, with the message's ``keep_cols`` first."""
        payloads = messages.select(*keep_cols, normalize_json_payload().alias("text"))
        return with_release_dates(
            payloads.select(
                *keep_cols, flatten_record(decode_json(col("text"), self.schema))
            )
        )

    def faults(self, messages: DataFrame) -> DataFrame:
        """Return the invalid messages unchanged, with the first failed check as ``reason``."""
        validation_schema = StructType(
            [
                field
                for field in self.schema
                if field.name in ("user_id", "movie_id", "rating")
            ]
        )
        is_missing_id = expr(
            " OR ".join(
                f"{name} IS NULL"
                for name in validation_schema.names
                if name != "rating"
            )
        )
        # Non-object payloads never have IDs, so only the few messages with a missing ID are parsed again.
        reason = when(
            is_missing_id,
            when(is_json_object(normalize_json_payload()), "missing_id").otherwise(
                "not_object"
            ),
        )
        if "rating" in validation_schema.names:
            reason = reason.when(~has_valid_stars(), "bad_rating")
        decoded = messages.select(
            "*",
            flatten_record(decode_json(normalize_json_payload(), validation_schema)),
        )
        return decoded.select(*messages.columns, reason.alias("reason")).filter(
            "reason IS NOT NULL"
        )


USERS = Route("users", "users_topic", "users_index", schemas.USERS)
MOVIES = Route("movies", "movies_topic", "movies_index", schemas.MOVIE_MESSAGE)
RATINGS = Route("ratings", "ratings_topic", "ratings_index", schemas.RATING_RECORD)
COMBINED = Route(
    "combined",
    "combined_collection_topic",
    "combined_collection_index",
    schemas.COMBINED_MESSAGE,
)
ROUTES = (USERS, MOVIES, RATINGS, COMBINED)
