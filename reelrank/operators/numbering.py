"""Distributed row numbering that avoids a window over a whole table or a whole group.

The sort key is sampled to partition the table into ranges of roughly equal size. Each range is numbered independently,
then offset by the number of preceding rows. Only the sampled bounds and one count per range are collected to the driver.
Skew needs no special handling: a group that holds a third of the table spans a third of the ranges.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelrank.functions.constants import array_literal
from reelrank.session import BLOCK_ROWS

MIDDLE = "middle"

_RANGE_COLUMN = "_range"
_FIRST_PAGES_PER_BLOCK = 100
_MAX_RANGES = 1 << 16
_RANGES_PER_CORE = 4
_MIN_ROWS_PER_RANGE = 10_000
_SAMPLES_PER_RANGE = 20


class RowNumberer:
    """Assigns 1-based row numbers by ascending ``order_by``, nulls first, restarting for each value of ``within``.

    The columns must be integers or strings, and ``order_by`` must be unique within a group. The input is read several
    times, so it should be a stored table or a cheap, deterministic view of one.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], within: str | None = None
    ):
        self._rows = rows
        self._order, self._within = list(order_by), within
        self._key = [within, *order_by] if within else list(order_by)
        self.n_rows = rows.count()

    def numbered(self, output_col: str) -> DataFrame:
        """Return all rows with their row number in ``output_col``."""
        return self._number(self._ranged, output_col)

    def between(self, first: int, last: int, output_col: str) -> DataFrame:
        """Return rows ``first`` to ``last`` inclusive, reading and sorting only the ranges that contain them."""
        rows = self._ranged.filter(self._ranges_holding(first, last))
        return self._number(rows, output_col).filter(
            col(output_col).between(first, last)
        )

    def keys_at(self, row_numbers: Sequence[int]) -> dict[int, Row]:
        """Collect the sort keys for a small set of row numbers. Out-of-range numbers are omitted."""
        predicate = lit(False)
        for row_number in row_numbers:
            predicate |= self._ranges_holding(row_number, row_number)
        matched = self._number(self._ranged.filter(predicate), "_number").filter(
            col("_number").isin(list(row_numbers))
        )
        return dict(matched.select("_number", struct(*self._order)).collect())

    @cached_property
    def _bounds(self) -> list[Row]:
        """The lower bound of every range except the first. The number of ranges is a power of two."""
        spark = self._rows.sparkSession
        parallelism = _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
        target_ranges = max(
            1,
            self.n_rows / BLOCK_ROWS.of(spark),
            min(parallelism, self.n_rows / _MIN_ROWS_PER_RANGE),
        )
        n_ranges = 1 << math.ceil(math.log2(min(target_ranges, _MAX_RANGES)))
        if n_ranges == 1:
            return []
        stride = max(1, self.n_rows // (n_ranges * _SAMPLES_PER_RANGE))
        sample = (
            self._rows.select(self._key)
            .filter(xxhash64(*self._key) % stride == 0)
            .collect()
        )
        sample.sort(key=lambda key: [(value is not None, value) for value in key])
        return [
            sample[index * len(sample) // n_ranges]
            for index in range(1, n_ranges if sample else 0)
        ]

    @cached_property
    def _bound_columns(self) -> list[Column]:
        array_types = {
            name: ArrayType(self._rows.schema[name].dataType) for name in self._key
        }
        return [
            array_literal([bound[name] for bound in self._bounds], dtype)
            for name, dtype in array_types.items()
        ]

    def _bound_at(self, index: Column) -> list[Column]:
        """Return the key columns of the bound at ``index``, or nulls if the index is out of range."""
        return [get(values, index) for values in self._bound_columns]

    def _reaches(self, bound: Sequence[Column]) -> Column:
        """Build the predicate ``key >= bound``, expanded by column so that constant bounds allow data skipping."""
        predicate = None
        for name, value in reversed(list(zip(self._key, bound))):
            at_least = (isnotnull(name) & (col(name) >= value)) | value.isNull()
            predicate = (
                at_least
                if predicate is None
                else at_least & (~col(name).eqNullSafe(value) | predicate)
            )
        return predicate

    @cached_property
    def _is_split(self) -> Column:
        """Whether a row's group spans at least one full range. Smaller groups are not split and are assigned range 0."""
        if not self._within:
            return lit(True)
        large_groups = {
            lower[0] for lower, upper in pairwise(self._bounds) if lower[0] == upper[0]
        }
        group = col(self._within)
        return group.isin(large_groups - {None}) | (
            group.isNull() & lit(None in large_groups)
        )

    @cached_property
    def _ranged(self) -> DataFrame:
        """The input rows with their range index, found by binary search over the bounds."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                self._reaches(self._bound_at(index + step)), index + step
            ).otherwise(index)

        steps = array_literal(
            [1 << level for level in reversed(range(len(self._bounds).bit_length()))],
            "array<int>",
        )
        range_index = aggregate(steps, lit(-1), advance) + 1
        return self._rows.withColumn(
            _RANGE_COLUMN, when(self._is_split, range_index).otherwise(0)
        )

    def _in_group_of(self, index: Column) -> Column:
        return (
            col(self._within).eqNullSafe(self._bound_at(index)[0])
            if self._within
            else lit(True)
        )

    @cached_property
    def _carried(self) -> list[int]:
        """The row offset of each range: the number of rows that its first group has in earlier ranges."""
        offsets = [0]
        if self._bounds:
            by_range = self._ranged.filter(self._is_split).groupBy(_RANGE_COLUMN)
            carryover_counts = dict(
                by_range.agg(count_if(self._in_group_of(col(_RANGE_COLUMN)))).collect()
            )
            for index, bound in enumerate(self._bounds):
                same_group = not self._within or bound[0] == self._bounds[index - 1][0]
                offsets.append(
                    carryover_counts.get(index, 0) + (offsets[-1] if same_group else 0)
                )
        return offsets

    def _number(self, df: DataFrame, output_col: str) -> DataFrame:
        range_offset = array_literal(self._carried, "array<bigint>")[col(_RANGE_COLUMN)]
        offset = when(
            self._in_group_of(col(_RANGE_COLUMN) - 1), range_offset
        ).otherwise(0)
        window = Window.partitionBy(
            [self._within, _RANGE_COLUMN] if self._within else _RANGE_COLUMN
        )
        return df.withColumn(
            output_col, offset + F.row_number().over(window.orderBy(self._order))
        ).drop(_RANGE_COLUMN)

    def _ranges_holding(self, first: int, last: int) -> Column:
        """Build a predicate that selects the full ranges containing row numbers ``first`` to ``last``."""
        if self._within:
            raise ValueError(
                "Rows can be looked up by number only when the whole table is numbered as one"
            )
        first_range, last_range = (
            max(0, bisect_left(self._carried, row_number) - 1)
            for row_number in (first, last)
        )
        predicate = lit(True)
        if first_range > 0:
            predicate &= self._reaches(
                [lit(value) for value in self._bounds[first_range - 1]]
            )
        if last_range < len(self._bounds):
            predicate &= ~self._reaches(
                [lit(value) for value in self._bounds[last_range]]
            )
        return predicate


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number across the whole table."""
    return RowNumberer(rows, order_by).numbered(output_col)


def page(
    rows: DataFrame,
    order_by: Sequence[str],
    offset: int | str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return ``limit`` rows starting at ``offset``, with their 0-based ``position``.

    The offset may also be ``MIDDLE``. If it is ``None``, all rows are returned regardless of ``limit``.

    ``orderBy().offset()`` holds every preceding row in one task, so only the first pages are fetched that way. Deeper
    pages sort only the ranges that contain them.
    """
    numeric_offset = 0 if offset in (None, MIDDLE) else offset
    if limit < 0 or numeric_offset < 0:
        raise ValueError(
            f"offset and limit must not be negative, got {offset} and {limit}"
        )
    if offset is None:
        result = with_global_row_number(rows, order_by)
    elif (
        offset != MIDDLE
        and offset + limit <= BLOCK_ROWS.of(rows.sparkSession) // _FIRST_PAGES_PER_BLOCK
    ):
        first_rows = rows.orderBy(*order_by).limit(offset + limit)
        result = first_rows.withColumn(
            "position", F.row_number().over(Window.orderBy(*order_by))
        )
        result = result.filter(col("position") > offset)
    else:
        numberer = RowNumberer(rows, order_by)
        offset = numberer.n_rows // 2 if offset == MIDDLE else offset
        result = numberer.between(offset + 1, offset + limit, "position")
    return result.select((col("position") - 1).alias("position"), *rows.columns)
