"""Cold-start predictions for users without ratings, based on sex, age band, occupation and movie genres.

Each attribute value, such as a particular occupation, has an intercept and one coefficient per genre. A user's vector
is the sum of these effects over their attribute values. The effects are fitted by ridge regression and returned as a
factor model in which a movie's vector holds its genre flags and a constant 1.

The regression is solved by backfitting. With the other attributes held fixed, the values of one attribute are
independent, so each row of its effects table is fitted separately, regardless of the attribute's cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelrank.arrays import register_pickle_by_value, matrix_to_list_array
from reelrank.functions.aggregates import rating_count_and_sum, sum_columns
from reelrank.functions.genres import labels_to_mask
from reelrank.functions.profiles import age_band, normalize_occupation, normalize_sex
from reelrank.functions.ratings import VALID_STARS, is_valid
from reelrank.functions.vectors import dot
from reelrank.model.factors import FactorModel, Settings
from reelrank.schemas import GENRES
from reelrank.sources.storage import materialize

register_pickle_by_value(__name__)

_RANK = len(GENRES) + 1
_FLAG_VECTOR_SQL = (
    f"array({', '.join(f'double(getbit(flags, {bit}))' for bit in range(_RANK))})"
)


def fit_cold_start(
    ratings: DataFrame,
    users: DataFrame,
    catalog: DataFrame,
    reg_param: float = 100,
    n_iterations: int = 2,
) -> FactorModel:
    """Fit a model on the valid ratings that covers all users and movies, including those with no ratings.

    Each effect is shrunk towards zero as if ``reg_param`` additional ratings had shown no effect. Attribute values
    with no ratings have zero effect.
    """
    attributes = {
        "sex": normalize_sex(),
        "age": age_band(),
        "occupation": normalize_occupation(),
    }
    profiles = users.select(
        "user_id", *(column.alias(name) for name, column in attributes.items())
    )
    movies = catalog.select(
        "movie_id", (labels_to_mask() + (1 << len(GENRES))).alias("flags")
    )
    enriched_ratings = (
        ratings.filter(is_valid()).join(profiles, "user_id").join(movies, "movie_id")
    )
    rating_stats = materialize(
        enriched_ratings.groupBy(*attributes, "flags").agg(*rating_count_and_sum())
    )
    mean = rating_stats.selectExpr("sum(total) / sum(n_ratings)").first()[0] or float(
        np.mean(VALID_STARS)
    )

    effects: dict[str, DataFrame] = {}
    for attribute in n_iterations * list(attributes):
        effects.pop(attribute, None)
        features_df = _with_profile_features(rating_stats, effects, mean).withColumn(
            "genres", expr(_FLAG_VECTOR_SQL)
        )
        residual = col("total") - col("n_ratings") * dot("features", "genres", _RANK)
        effects[attribute] = materialize(
            _fit_effects(
                features_df.withColumn("total", residual), attribute, reg_param
            )
        )
    return FactorModel(
        materialize(
            _with_profile_features(profiles, effects, mean).select(
                "user_id", "features"
            )
        ),
        movies.selectExpr("movie_id", f"{_FLAG_VECTOR_SQL} AS features"),
        Settings(rank=_RANK),
    )


def _with_profile_features(
    profiles: DataFrame, effects: Mapping[str, DataFrame], mean: float
) -> DataFrame:
    """Add ``features``: the sum of each row's attribute effects, with the mean rating added to the intercept."""
    for attribute, effects_df in effects.items():
        profiles = profiles.join(
            effects_df.toDF(attribute, f"{attribute}_effects"), attribute, "left"
        )
    feature_exprs = (
        " + ".join(
            [
                f"{base}D",
                *(
                    f"coalesce({attribute}_effects[{index}], 0)"
                    for attribute in effects
                ),
            ]
        )
        for index, base in enumerate([0.0] * (_RANK - 1) + [mean])
    )
    return profiles.withColumn("features", expr(f"array({', '.join(feature_exprs)})"))


def _fit_effects(
    rating_stats: DataFrame, attribute: str, reg_param: float
) -> DataFrame:
    """Fit a ridge regression of ``total`` on the genre flags for each attribute value.

    Group size is bounded: even the most frequent value has only one row per genre combination.
    """

    def solve_ridge(group: pa.Table) -> pa.Table:
        flags, counts, totals = (
            group[name].to_numpy() for name in ("flags", "n_ratings", "total")
        )
        genres = (flags[:, None] >> np.arange(_RANK) & 1).astype(float)
        effects = np.linalg.solve(
            genres.T * counts @ genres + reg_param * np.eye(_RANK), totals @ genres
        )
        return pa.table(
            {
                attribute: group[attribute][:1],
                "effects": matrix_to_list_array(effects[None]),
            }
        )

    genre_stats = rating_stats.groupBy(attribute, "flags").agg(
        *sum_columns("n_ratings", "total")
    )
    return genre_stats.groupBy(attribute).applyInArrow(
        solve_ridge, f"{attribute} string, effects array<double>"
    )
