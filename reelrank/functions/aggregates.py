"""Aggregate expressions for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt


def rating_count_and_sum() -> list[Column]:
    """Return the ``n_ratings`` and ``total`` aggregates, which unlike a mean can be re-aggregated."""
    return [count("*").alias("n_ratings"), F.sum("rating").alias("total")]


def mean_rating() -> Column:
    """Compute the mean rating from the columns produced by :func:`rating_count_and_sum`."""
    return expr("total / n_ratings AS mean_rating")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error over rows with a prediction, or null if there are none."""
    prediction_col = col(prediction) if isinstance(prediction, str) else prediction
    return sqrt(avg(F.pow(col("rating") - prediction_col, 2)))
