"""Column expression helpers for text and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    get,
    lit,
    log2,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_LOW_BITS = 31
_LOW_MASK = (1 << _LOW_BITS) - 1


def split_into_words(text: Column) -> Column:
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), lambda x: func(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. Both arguments should be cheap to evaluate."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)


def pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    """Pack 32 hash bits (high) and an array position (low) into a non-negative long.

    Longs sort much faster than structs.
    """
    return shiftleft(shiftrightunsigned(hash_value, 32), _LOW_BITS).bitwiseOR(position)


def hash_of(tag: Column) -> Column:
    """Clear the position bits of a :func:`pack_hash_and_position` value, giving the smallest value with that hash."""
    return tag.bitwiseAND(~_LOW_MASK)


def unpack_position(tag: Column) -> Column:
    return tag.bitwiseAND(_LOW_MASK).cast("int")
