"""Lookup tables as literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType


def array_literal(values: list, data_type: ArrayType | str) -> Column:
    """Build a single array literal from a possibly nested list. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
