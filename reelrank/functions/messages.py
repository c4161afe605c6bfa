"""JSON message serialization and deserialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType, StructType

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# The _NEXT_* patterns match the next unquoted token outside any JSON string. Group 1 captures everything before it.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NAN_PATTERN = rf'\G((?:[^"N]++|{_JSON_STRING_PATTERN})*+)NaN'
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}|-?\d++(?![.eE]))*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_FLOAT_PRECHECK_PATTERN = r":\s*+-?\d++[.eE]"
_NON_BRACE_PATTERN = rf'{_JSON_STRING_PATTERN}|[^{{}}"]++'


def encode_json(fields: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object, keeping null fields."""
    return to_json(struct(*fields), KEEP_NULLS_OPTIONS)


def normalize_json_payload(col_name: str = "payload") -> Column:
    """Convert payload bytes to standard JSON text, or null if the root object is truncated or has trailing data.

    Python producers emit an unquoted ``NaN`` for missing strings. It is replaced with ``null`` here because, once
    parsed, it would be indistinguishable from the literal title "NaN".
    """
    text = col(col_name).cast("string")
    normalized = when(
        text.contains("NaN"), regexp_replace(text, _NEXT_NAN_PATTERN, "$1null")
    ).otherwise(text)
    return when(
        (text.endswith("}") | text.rlike(r"\}\s++\z"))
        & ~_root_object_closes_early(text),
        normalized,
    )


def _root_object_closes_early(text: Column) -> Column:
    """Check whether the root object closes before the last brace. The parser would silently ignore the rest."""

    def update_depth(depth: Column, brace: Column) -> Column:
        return (
            when(depth == 0, depth).when(brace == "{", depth + 1).otherwise(depth - 1)
        )

    inner_braces = regexp_extract_all(
        regexp_replace(text, _NON_BRACE_PATTERN, ""), lit("(?<=.).(?=.)"), 0
    )
    has_multiple_closing_braces = substring_index(text, "}", 2) != text
    return has_multiple_closing_braces & (
        aggregate(inner_braces, lit(1), update_depth) == 0
    )


def decode_json(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of the schema's integer and string fields.

    A type mismatch nulls only that field; malformed JSON nulls all fields. Numbers in string fields are preserved
    verbatim. Spark would reformat floats, so they are quoted before parsing.
    """
    if not all(isinstance(field.dataType, IntegralType) for field in schema):
        text = when(
            text.rlike(_FLOAT_PRECHECK_PATTERN),
            regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"'),
        ).otherwise(text)
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def flatten_record(record: Column) -> Column:
    """Expand a struct's fields into top-level columns.

    Uses a generator to block predicate pushdown. With ``record.*``, the optimizer would inline the struct expression
    into every filter and parse each message once per field.
    """
    return inline(array(record))


def is_json_object(text: Column) -> Column:
    """Check whether the text is a complete JSON object, using the same parser as :func:`decode_json`."""
    parsed = from_json(
        text,
        "broken string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"},
    )
    return parsed.eqNullSafe(expr("named_struct('broken', string(NULL))"))
