"""Latent factor model that predicts a rating as the dot product of a user vector and a movie vector."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from reelrank import schemas
from reelrank.functions.vectors import dot
from reelrank.model.search import VectorTable, find_top_movies, find_top_users
from reelrank.session import run_concurrently
from reelrank.sources import storage
from reelrank.sources.tables import Tables, table_path

# Subdirectory of a job's output folder where its model is saved.
MODEL_DIR = "model"

_SETTINGS_FILE = "settings.json"
_FACTOR_TABLE_SCHEMAS = {
    "user_factors": schemas.USER_FACTORS,
    "movie_factors": schemas.MOVIE_FACTORS,
}


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. Each vector's L2 penalty is weighted by ``regularisation`` times its rating count."""

    rank: int = 20
    iterations: int = 10
    regularisation: float = 0.05
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive, got {self}"
            )


class FactorModel:
    """A model backed by two factor tables: ``users`` (user_id, features) and ``movies`` (movie_id, features).

    Predictions are not clamped to the rating scale. All rankings break ties by ascending id.
    """

    def __init__(
        self, users: DataFrame, movies: DataFrame, settings: Settings | None = None
    ):
        self.users, self.movies = users, movies
        self._settings = settings

    @cached_property
    def settings(self) -> Settings:
        """The model's settings. Falls back to the defaults, with the rank inferred from the movie vectors."""
        if self._settings is not None:
            return self._settings
        size_row = self.movies.select(size("features")).first()
        return Settings(rank=size_row[0]) if size_row else Settings()

    @cached_property
    def user_vectors(self) -> VectorTable:
        return VectorTable(self.users, "user_id")

    @cached_property
    def movie_vectors(self) -> VectorTable:
        return VectorTable(self.movies, "movie_id")

    def for_users(self, user_ids: DataFrame) -> FactorModel:
        """Return a model restricted to the users in the ``user_id`` column of ``user_ids``."""
        return FactorModel(
            _filter_by_ids(self.users, user_ids, "user_id"), self.movies, self.settings
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``cold_user`` and ``cold_movie`` flags for missing vectors, and ``prediction`` (null if either is set)."""
        return self.with_vectors(pairs, "left").select(
            *pairs.columns,
            expr("user_features IS NULL AS cold_user"),
            expr("movie_features IS NULL AS cold_movie"),
            "prediction",
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, dropping the rows whose user or movie has no vector."""
        return self.with_vectors(pairs).select(*pairs.columns, "prediction")

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_features`` and ``movie_features`` to ``pairs`` and add their dot product as ``prediction``."""
        return (
            pairs.join(
                self.users.selectExpr("user_id", "features AS user_features"),
                "user_id",
                how,
            )
            .join(
                self.movies.selectExpr("movie_id", "features AS movie_features"),
                "movie_id",
                how,
            )
            .withColumn(
                "prediction", dot("user_features", "movie_features", self.settings.rank)
            )
        )

    def top_movies(
        self, k: int, users: DataFrame | None = None, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` movies for all users, or the known ones in ``users``, omitting pairs in ``exclude``."""
        queries = (
            self.user_vectors
            if users is None
            else VectorTable(_filter_by_ids(self.users, users, "user_id"), "user_id")
        )
        excluded_pairs = (
            None
            if exclude is None
            else exclude.selectExpr("user_id AS id", "movie_id AS target_id")
        )
        return find_top_movies(queries, self.movie_vectors, k, excluded_pairs).toDF(
            "user_id", "rank", "movie_id", "prediction"
        )

    def top_users(self, k: int, movies: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` users by predicted rating for all movies, or the known ones in ``movies``."""
        queries = (
            self.movie_vectors
            if movies is None
            else VectorTable(
                _filter_by_ids(self.movies, movies, "movie_id"), "movie_id"
            )
        )
        return find_top_users(queries, self.user_vectors, k).toDF(
            "movie_id", "rank", "user_id", "prediction"
        )


def _filter_by_ids(vectors: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return vectors.join(ids.select(key).distinct(), key)


def check_model_destination(
    spark: SparkSession, model_dir: str, overwrite: bool = False
) -> str:
    """Return ``model_dir``, or raise if it exists and ``overwrite`` is false, since its model may be being served."""
    if not overwrite and storage.exists(spark, model_dir):
        raise FileExistsError(
            f"{model_dir} exists already; pass overwrite=True to replace the model in it"
        )
    return model_dir


def save_model(
    model: FactorModel, model_dir: str, overwrite: bool = False
) -> FactorModel:
    """Write both factor tables and then the settings to ``model_dir``, and return the saved model."""
    spark = model.users.sparkSession
    check_model_destination(spark, model_dir, overwrite)
    if storage.reads_from(model.users, table_path(model_dir, "user_factors")):
        raise ValueError(
            f"Cannot save a model in {model_dir}, which its own vectors are read from"
        )
    writes = [
        partial(storage.store, factors.to(schema), table_path(model_dir, name))
        for factors, (name, schema) in zip(
            (model.users, model.movies), _FACTOR_TABLE_SCHEMAS.items()
        )
    ]
    users, movies = run_concurrently(spark, writes)
    storage.write_text(
        spark, f"{model_dir}/{_SETTINGS_FILE}", json.dumps(asdict(model.settings))
    )
    return FactorModel(users, movies, model.settings)


def load_model(spark: SparkSession, model_dir: str) -> FactorModel:
    """Load the output of :func:`save_model`, a directory with only the two factor tables, or an MLlib ``ALSModel``."""
    tables = Tables(spark, model_dir)
    if storage.exists(spark, f"{model_dir}/itemFactors"):
        als_model = ALSModel.load(model_dir)
        return FactorModel(
            als_model.userFactors.selectExpr("bigint(id) AS user_id", "features"),
            als_model.itemFactors.selectExpr("bigint(id) AS movie_id", "features"),
            Settings(rank=als_model.rank),
        )
    settings = None
    if storage.exists(spark, settings_path := f"{model_dir}/{_SETTINGS_FILE}"):
        settings = Settings(**json.loads(storage.read_text(spark, settings_path)))
    return FactorModel(
        *(tables.read(name, schema) for name, schema in _FACTOR_TABLE_SCHEMAS.items()),
        settings,
    )


def load_user_vectors(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load a saved model's user factors, for jobs that do not need the movie factors."""
    if storage.exists(spark, f"{model_dir}/userFactors"):
        return load_model(spark, model_dir).users
    return Tables(spark, model_dir).read("user_factors", schemas.USER_FACTORS)


def load_movie_vectors(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load a saved model's movie factors, for jobs that do not need the user factors."""
    if storage.exists(spark, f"{model_dir}/itemFactors"):
        return load_model(spark, model_dir).movies
    return Tables(spark, model_dir).read(
        "movie_factors", _FACTOR_TABLE_SCHEMAS["movie_factors"]
    )
