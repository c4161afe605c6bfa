"""Normalize free-form profile fields into reporting categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, lower, nullif, trim, when

UNKNOWN = "unknown"
MAX_AGE = 119


def normalize_occupation(default: str = UNKNOWN) -> Column:
    """Trim and lowercase the occupation, returning ``default`` if it is null or blank."""
    return coalesce(nullif(lower(trim("occupation")), lit("")), lit(default))


def normalize_sex() -> Column:
    """Normalize ``sex`` to ``M``, ``F`` or ``unknown``."""
    sex = trim("sex")
    return (
        when(sex.isin("M", "m"), "M").when(sex.isin("F", "f"), "F").otherwise(UNKNOWN)
    )


def age_band() -> Column:
    """Bucket age by decade, such as ``20s``. Missing or implausible ages map to ``unknown``."""
    return when(
        col("age").between(1, MAX_AGE), expr("concat(age - age % 10, 's')")
    ).otherwise(UNKNOWN)


def has_complete_profile() -> Column:
    """Check whether all four profile fields are populated.

    Blank strings count as missing; an implausible age or the occupation ``none`` counts as populated.
    """
    return expr(
        "age IS NOT NULL AND trim(sex) != '' AND trim(occupation) != '' AND trim(zip_code) != ''"
    )
