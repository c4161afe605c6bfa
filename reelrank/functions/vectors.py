"""Vector arithmetic on fixed-length array columns.

Sums are unrolled so that, unlike ``aggregate`` over ``zip_with``, they stay inside whole-stage code generation. They
are evaluated left to right in double precision, matching the vector search, so results are bit-identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product, or null if either vector is null."""
    return expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(dim))
    )


def squared_distance(left: str, right: str, dim: int) -> Column:
    return expr(
        " + ".join(
            f"pow(double({left}[{i}]) - double({right}[{i}]), 2)" for i in range(dim)
        )
    )


def mean_vector(col_name: str, dim: int) -> Column:
    """Aggregate a vector column into its element-wise mean."""
    return expr(f"array({', '.join(f'avg({col_name}[{i}])' for i in range(dim))})")
