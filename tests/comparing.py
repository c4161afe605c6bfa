"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the query named after the job in its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert [_DUCKDB_TYPES[dtype] for _, dtype in result.dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert_same_rows(collect_rows(result), expected.fetchall())


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_vectors(df: DataFrame) -> dict[int, np.ndarray]:
    """Collect the ``features`` vectors into a dict keyed by the ID in the first column."""
    return {
        key: np.array(features)
        for key, features in collect_rows(df.select(df.columns[0], "features"))
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
