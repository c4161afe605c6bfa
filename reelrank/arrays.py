"""Conversions between Arrow batches and NumPy arrays inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)

ArrowColumn = pa.Array | pa.ChunkedArray


def _whole(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists are treated as empty."""
    list_array = _whole(column)
    return list_array.flatten().to_numpy(), list_array.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix."""
    values, lengths = flatten_list_column(column)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert matrix rows to a binary column. Spark copies binary values in bulk, but lists element by element."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), [None, data]).cast(
        pa.binary()
    )


def binary_array_to_matrix(column: ArrowColumn, n_cols: int) -> np.ndarray:
    """Invert :func:`matrix_to_binary_array` for rows of ``n_cols`` float64 values."""
    binary_array = _whole(column).cast(pa.binary(n_cols * 8))
    values = np.frombuffer(
        binary_array.buffers()[1],
        np.float64,
        len(binary_array) * n_cols,
        binary_array.offset * n_cols * 8,
    )
    return values.reshape(-1, n_cols)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(
        np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]])
    )
    return starts, np.diff(starts, append=len(keys))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
