"""Caching and Arrow helpers for code that runs in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from reelrank.arrays import register_pickle_by_value

register_pickle_by_value(__name__)

T = TypeVar("T")

_MEMO_ENTRIES = 600_000
_LONGEST_REMEMBERED = 40


class WorkerSingleton(Generic[T]):
    """An object built lazily once per worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., T], *arguments: object
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class CachedWordMapper:
    """Applies an expensive batch function to a column of words, using a bounded cache.

    Words are deduplicated within each batch, and only cache misses are passed to the function.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence], result_type: pa.DataType
    ):
        self._compute = compute
        self._result_type = result_type
        self._known: dict[bytes, object] = {}

    def map(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.binary()).dictionary_encode()
        distinct_words = to_list(encoded.dictionary)
        results = list(map(self._known.get, distinct_words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indices) > _MEMO_ENTRIES:
            self._known.clear()
        uncached_words = [distinct_words[index] for index in miss_indices]
        for index, word, result in zip(
            miss_indices, uncached_words, self._compute(uncached_words), strict=True
        ):
            results[index] = result
            if len(word) <= _LONGEST_REMEMBERED:
                self._known[word] = result
        return pa.array(results, self._result_type).take(encoded.indices)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_list(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_binary_column(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    itemsize = np.dtype(dtype).itemsize
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(
        data_buffer or b"", dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
    )
    return values, (offsets - offsets[0]) // itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from flattened values and row offsets. Inverse of :func:`unpack_binary_column`."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def concat_binary_rows(column: pa.Array, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate consecutive rows of a binary column within the groups delimited by ``group_offsets``."""
    values, offsets = unpack_binary_column(column)
    return pack_binary_column(values, offsets[group_offsets])


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
