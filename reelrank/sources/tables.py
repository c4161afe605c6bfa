"""Job input and output directories. Both contain tables named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.operators.catalog import prepare_movies
from reelrank.session import apply_defaults
from reelrank.sources import storage


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


class Tables:
    """The input tables of a job, each read with its declared schema.

    Every job uses this class first, so it also applies the library's SQL defaults to externally created sessions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))

    @property
    def ratings(self) -> DataFrame:
        return self.read("ratings", schemas.RATINGS)

    @property
    def users(self) -> DataFrame:
        return self.read("users", schemas.USERS)

    @property
    def movies(self) -> DataFrame:
        return self.read("movies", schemas.MOVIES)

    @property
    def catalog(self) -> DataFrame:
        """Movies with genre arrays, read from the file loader's ``catalog`` table or else derived from ``movies``."""
        if storage.exists(self.spark, table_path(self.folder, "catalog")):
            return self.read("catalog", schemas.CATALOG)
        return prepare_movies(self.movies)

    @property
    def search_requests(self) -> DataFrame:
        return self.read("search_requests", schemas.SEARCH_REQUESTS)

    @property
    def file_lines(self) -> DataFrame:
        return self.read("file_lines", schemas.FILE_LINES)

    @property
    def vocab_lines(self) -> DataFrame:
        return self.read("vocab_lines", schemas.VOCAB_LINES)


class Output:
    """The output directory of a job. Defaults to a scratch directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = folder or storage.create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the named table, overwriting any existing one, and return a DataFrame that reads it back."""
        return storage.store(df, table_path(self.folder, name), partition_by)
