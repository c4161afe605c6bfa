"""Predicates for validating and filtering ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, unix_seconds

from reelrank.functions.dates import SECONDS_PER_DAY

VALID_STARS = range(1, 6)
MIN_LIKED_RATING = 4


def has_ids() -> Column:
    return expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def has_valid_stars() -> Column:
    """Check whether the rating is 1 to 5 stars. Never returns null."""
    return expr(
        f"rating IS NOT NULL AND rating >= {VALID_STARS[0]} AND rating <= {VALID_STARS[-1]}"
    )


def is_valid() -> Column:
    """Check whether a rating has both ids and 1 to 5 stars."""
    return has_ids() & has_valid_stars()


def is_liked() -> Column:
    """Check for a valid rating of 4 or 5, which marks the user as a fan of the movie."""
    return is_valid() & (col("rating") >= MIN_LIKED_RATING)


def is_within_time_tolerance(tolerance_seconds: int = SECONDS_PER_DAY) -> Column:
    """Check whether a streamed rating's event time is non-null and within ``tolerance_seconds`` of its arrival time."""
    arrival_time = unix_seconds("msg_time")
    event_time = col("unix_timestamp")
    return event_time.isNotNull() & event_time.between(
        arrival_time - tolerance_seconds, arrival_time + tolerance_seconds
    )
