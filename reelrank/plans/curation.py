"""Build curated datasets from the source tables: deduplicated movies and shareable dataset releases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from reelrank import schemas
from reelrank.functions.genres import flags_to_labels
from reelrank.functions.ratings import is_valid
from reelrank.operators.cleaning import eligible_ratings, get_latest_ratings
from reelrank.operators.films import film_ids, merge_movies
from reelrank.operators.numbering import with_global_row_number
from reelrank.session import run_concurrently
from reelrank.sources import delimited, storage
from reelrank.sources.tables import Output, Tables


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate movies and their ratings, and return each movie ID with a summary of its canonical film.

    Writes the ``film_ids`` mapping, plus ``movies`` and ``ratings`` with canonical IDs and the input schemas. Only a
    user's latest valid rating across all of a film's IDs is kept.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    if storage.reads_from(tables.movies, output.path("movies.parquet")):
        raise ValueError(
            "The merged tables cannot replace the ones that they are made from"
        )
    id_mapping = output.store(film_ids(tables.movies), "film_ids")
    films = output.store(merge_movies(tables.movies, id_mapping), "movies")
    remapped = (
        tables.ratings.filter(is_valid())
        .join(id_mapping, "movie_id")
        .withColumn("movie_id", col("film_id"))
    )
    latest_ratings = output.store(
        get_latest_ratings(remapped).select(schemas.RATINGS.names), "ratings"
    )

    rating_stats = latest_ratings.groupBy("movie_id").agg(
        count("*").alias("n_votes"), avg("rating").alias("mean_rating")
    )
    film_summary = films.join(rating_stats, "movie_id", "left").select(
        col("movie_id").alias("film_id"),
        flags_to_labels().alias("genres"),
        expr("coalesce(n_votes, 0) AS n_votes"),
        "mean_rating",
    )
    return id_mapping.join(film_summary, "film_id").select(
        "movie_id", "film_id", "n_ids", "genres", "n_votes", "mean_rating"
    )


def build_dataset_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Write a cleaned, renumbered dataset as delimited files, and return the ratings read back from them.

    Keeps the latest rating per user-movie pair, for users with a complete profile and at least ``min_ratings`` rated
    catalog movies. Users and movies are renumbered from 1 in ID order, and the ratings are shuffled. The user, movie
    and rating files and ``info.txt`` are written to ``release``. Mappings to the original IDs are stored outside it.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    if storage.exists(spark, output.path("release")):
        raise FileExistsError(
            f"{output.folder} holds a release already, which others may be working with"
        )
    latest_ratings = get_latest_ratings(tables.ratings.filter(is_valid())).join(
        tables.movies, "movie_id", "left_semi"
    )
    eligible = storage.materialize(
        eligible_ratings(storage.materialize(latest_ratings), tables.users, min_ratings)
    )

    def write_id_mapping(entity: str) -> DataFrame:
        ids = storage.materialize(eligible.select(f"{entity}_id").distinct())
        return output.store(
            with_global_row_number(ids, ids.columns, f"{entity}_no"),
            f"{entity}_numbers",
        )

    id_mappings = dict(
        zip(
            ("user", "movie"),
            run_concurrently(
                spark,
                [partial(write_id_mapping, "user"), partial(write_id_mapping, "movie")],
            ),
        )
    )

    def remap_ids(rows: DataFrame, *entities: str) -> DataFrame:
        for entity in entities:
            rows = rows.join(id_mappings[entity], f"{entity}_id").withColumn(
                f"{entity}_id", col(f"{entity}_no")
            )
        return rows

    shuffle_key = xxhash64(lit(seed), "file_pos")
    exports = [
        (remap_ids(tables.users, "user"), delimited.USER_FILES),
        (remap_ids(tables.movies, "movie"), delimited.MOVIE_FILES),
        (
            remap_ids(eligible, "user", "movie")
            .repartition(shuffle_key)
            .sortWithinPartitions(shuffle_key),
            delimited.RATING_FILES,
        ),
    ]
    users, movies, ratings = run_concurrently(
        spark, [partial(_write_and_reload, *export, output) for export in exports]
    )
    dfs_to_count = {
        "users": id_mappings["user"],
        "items": id_mappings["movie"],
        "ratings": eligible,
    }
    info = "".join(f"{df.count()} {name}\n" for name, df in dfs_to_count.items())
    storage.write_text(spark, output.path("release/info.txt"), info)

    user_lookup = users.selectExpr("user_id AS user_no", "occupation").join(
        id_mappings["user"], "user_no"
    )
    movie_lookup = movies.selectExpr("movie_id AS movie_no", "title").join(
        id_mappings["movie"], "movie_no"
    )
    release_ratings = ratings.withColumnsRenamed(
        {"user_id": "user_no", "movie_id": "movie_no"}
    )
    enriched = release_ratings.join(user_lookup, "user_no").join(
        movie_lookup, "movie_no"
    )
    return enriched.select(
        "user_no", "movie_no", *schemas.RATING_RECORD.names, "occupation", "title"
    )


def _write_and_reload(
    rows: DataFrame, layout: delimited.Layout, output: Output
) -> DataFrame:
    """Write ``rows`` as delimited files, read them back, and return the rows the parser accepts."""
    path = output.path(f"release/{layout.kind}")
    delimited.write_lines(rows, layout, path)
    return delimited.parse_lines(
        delimited.read_lines(rows.sparkSession, path), layout
    ).accepted
