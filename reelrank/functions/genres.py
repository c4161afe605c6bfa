"""Conversions between genre flag columns, label arrays and bitmasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelrank.schemas import GENRES


def all_genre_labels() -> Column:
    """Return an array of all genre labels, in flag order."""
    return expr(f"array({', '.join(repr(label) for label in GENRES.values())})")


def flags_to_labels() -> Column:
    """Return the labels of flags equal to 1, in flag order. Any other value, including null, is treated as unset."""
    label_exprs = ", ".join(
        f"if({flag} = 1, {label!r}, NULL)" for flag, label in GENRES.items()
    )
    return expr(f"array_compact(array({label_exprs}))")


def labels_to_mask(col_name: str = "genres") -> Column:
    """Encode a label array as a bitmask, where bit ``i`` is set if the array contains the label of flag ``i``."""
    bit_exprs = (
        f"if(array_contains({col_name}, {label!r}), {1 << i}, 0)"
        for i, label in enumerate(GENRES.values())
    )
    return expr(" | ".join(bit_exprs))
