"""Build the movie catalogue and the denormalized table of ratings with movie and user attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, explode, regexp_extract

from reelrank import schemas
from reelrank.functions.dates import parse_release_date
from reelrank.functions.genres import all_genre_labels, flags_to_labels

# Matches a line of the genre lookup: a display name, a pipe and the index of the genre's flag.
_GENRE_LINE_PATTERN = r"\A([^|]*)\|([0-9]+)\z"


def prepare_movies(movies: DataFrame) -> DataFrame:
    """Replace the genre flags with ``genres``, an array of labels that is empty when no flag is set."""
    return movies.withColumn("genres", flags_to_labels()).select(schemas.CATALOG.names)


def with_release_dates(df: DataFrame) -> DataFrame:
    """Parse the ``release_date`` string column as a date, if present."""
    return (
        df.withColumn("release_date", parse_release_date())
        if "release_date" in df.columns
        else df
    )


def explode_movie_genres(catalog: DataFrame) -> DataFrame:
    """Return one (``movie_id``, ``genre``) row for each genre of each movie."""
    return catalog.select("movie_id", explode("genres").alias("genre"))


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title``, which is null for movies missing from the catalogue."""
    return df.join(catalog.select("movie_id", "title"), "movie_id", "left")


def join_ratings_with_movies(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join ratings with their movie attributes, dropping ratings of unknown movies."""
    return ratings.join(catalog, "movie_id")


def enrich_with_attributes(
    ratings: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich batch or streaming ratings with user and movie attributes.

    Users are joined first because that join needs a shuffle once the table is large, and the ratings are cheaper to
    shuffle before titles and URLs are added. Adaptive query execution splits partitions skewed by very active users.
    """
    return join_ratings_with_movies(ratings.join(users, "user_id"), catalog)


def denormalize_ratings(
    ratings: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the combined collection: one denormalized row per rating whose user and movie are both known."""
    return enrich_with_attributes(ratings, catalog, users).select(
        schemas.COMBINED.names
    )


def count_vocabulary_usage(
    vocab_lines: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the movies or users that reference each distinct entry of the genre and occupation lookups."""
    entries = (
        vocab_lines.filter("trim(line_text) != ''")
        .selectExpr("file_kind AS vocabulary", "line_text")
        .distinct()
    )
    genres = entries.filter(
        (col("vocabulary") == "genres") & col("line_text").rlike(_GENRE_LINE_PATTERN)
    ).select(
        "vocabulary",
        regexp_extract("line_text", _GENRE_LINE_PATTERN, 1).alias("name"),
        regexp_extract("line_text", _GENRE_LINE_PATTERN, 2)
        .try_cast("int")
        .alias("genre_id"),
    )
    occupations = entries.filter("vocabulary = 'occupations'").withColumnRenamed(
        "line_text", "name"
    )

    flag_index = (array_position(all_genre_labels(), col("genre")) - 1).cast("int")
    genre_counts = (
        explode_movie_genres(catalog).groupBy(flag_index.alias("genre_id")).count()
    )
    occupation_counts = users.groupBy(col("occupation").alias("name")).count()
    return (
        genres.join(genre_counts, "genre_id", "left")
        .unionByName(
            occupations.join(occupation_counts, "name", "left"),
            allowMissingColumns=True,
        )
        .selectExpr("vocabulary", "name", "genre_id", "coalesce(count, 0) AS n_uses")
    )
