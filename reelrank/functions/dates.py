"""Date and time expressions. Results never depend on the session's time zone or parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    trunc,
    try_to_date,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 9_999_999_999

# Release dates look like 07-Mar-1994; the day may be a single digit and the month is case-insensitive.
RELEASE_DATE_FORMAT = "d-MMM-yyyy"
_RELEASE_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"


def parse_release_date(col_name: str = "release_date") -> Column:
    """Parse a release date, returning null for other formats and invalid dates.

    The format is validated first because Spark raises, even in ``try_to_date``, on strings that only its more lenient
    legacy parser would accept.
    """
    return when(
        col(col_name).rlike(_RELEASE_DATE_PATTERN),
        try_to_date(col_name, RELEASE_DATE_FORMAT),
    )


def is_epoch_seconds(col_name: str = "unix_timestamp") -> Column:
    """Check for plausible epoch seconds, rejecting zero (an unset clock) and millisecond timestamps."""
    return col(col_name).between(1, MAX_EPOCH_SECONDS)


def floor_to_interval(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(epoch_seconds), "month")
