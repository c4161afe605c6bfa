"""Edge case tests for transformation rules, with hand-computed expected values."""

import math
from datetime import date

from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.functions.aggregates import rmse
from reelrank.functions.dates import parse_release_date, utc_month
from reelrank.functions.genres import flags_to_labels
from reelrank.functions.profiles import age_band, normalize_occupation, normalize_sex
from reelrank.operators.cleaning import check_ratings
from reelrank.sources.storage import create_small_df
from reelrank.streaming.monitoring import join_sessions
from tests.comparing import collect_rows


def assert_expression_results(spark, schema, expression, expected):
    input_df = create_small_df(spark, [[value] for value in expected], schema)
    assert dict(collect_rows(input_df.select("*", expression))) == expected


def test_parse_release_date(spark):
    valid_dates = {
        "01-Jan-1995": date(1995, 1, 1),
        "4-FEB-1971": date(1971, 2, 4),
        "29-feb-2000": date(2000, 2, 29),
    }
    invalid_dates = [
        None,
        "",
        "NaN",
        "31-Feb-1995",
        "1995-01-01",
        "01-January-1995",
        "01-Jan-95",
        "01-Jan-1995 x",
    ]
    assert_expression_results(
        spark,
        "release_date string",
        parse_release_date(),
        valid_dates | dict.fromkeys(invalid_dates),
    )


def test_month_boundary_is_midnight_utc(spark):
    months = {
        1_709_251_199: date(2024, 2, 1),
        1_709_251_200: date(2024, 3, 1),
        -1: date(1969, 12, 1),
    }
    assert_expression_results(spark, "time long", utc_month(col("time")), months)


def test_demographic_bucketing_and_normalization(spark):
    ages = {
        None: "unknown",
        0: "unknown",
        1: "0s",
        29: "20s",
        30: "30s",
        119: "110s",
        120: "unknown",
    }
    assert_expression_results(spark, "age int", age_band(), ages)
    assert_expression_results(
        spark,
        "sex string",
        normalize_sex(),
        {" m ": "M", "F": "F", "x": "unknown", None: "unknown"},
    )
    occupations = {
        " CAFÉ Owner ": "café owner",
        "none": "none",
        " ": "unknown",
        None: "unknown",
    }
    assert_expression_results(
        spark, "occupation string", normalize_occupation(), occupations
    )


def test_genre_labels_include_only_flags_equal_to_one(spark):
    flags = [[2, 1, None, *[0] * 15, 1], [0] * 19]
    movies = create_small_df(
        spark, flags, ", ".join(f"{flag} int" for flag in schemas.GENRES)
    )
    assert collect_rows(movies.select(flags_to_labels())) == [
        (["Action", "Western"],),
        ([],),
    ]


def test_rmse_ignores_null_predictions(spark):
    predictions = create_small_df(
        spark, [(5, 4.0), (1, 4.0), (3, None)], "rating int, prediction double"
    )
    assert predictions.agg(rmse()).first()[0] == math.sqrt(5)
    assert predictions.filter("prediction IS NULL").agg(rmse()).first()[0] is None


def test_check_ratings_reports_first_failure_and_deduplicates_only_valid_rows(spark):
    cases = [
        ((None, 1, 99, 0), "missing_id"),
        ((1, 1, 99, 900), "bad_rating"),
        ((1, 1, 3, 10**10), "bad_time"),
        ((2, 2, 3, 100), "unknown_user"),
        ((1, 2, 3, 100), "unknown_movie"),
        ((1, 1, 5, 200), "superseded"),
        ((1, 1, 2, 200), "ok"),
        ((1, 1, 4, 100), "superseded"),
    ]
    ratings = create_small_df(
        spark,
        [(file_pos, *row) for file_pos, (row, _) in enumerate(cases)],
        schemas.RATINGS.toDDL(),
    )
    checked_df = check_ratings(
        ratings, spark.range(1, 2).toDF("user_id"), spark.range(1, 2).toDF("movie_id")
    )
    assert [row[-1] for row in sorted(collect_rows(checked_df))] == [
        status for _, status in cases
    ]


def test_session_gap_is_inclusive_and_late_rating_merges_sessions(spark):
    def make_single_rating_sessions(*timestamps):
        schema = (
            "user_id long, first_time long, last_time long, n_ratings long, total long"
        )
        return create_small_df(
            spark, [(1, timestamp, timestamp, 1, 3) for timestamp in timestamps], schema
        )

    sessions = join_sessions(make_single_rating_sessions(100, 1900, 3701), gap=1800)
    assert sorted(collect_rows(sessions)) == [
        (1, 100, 1900, 2, 6),
        (1, 3701, 3701, 1, 3),
    ]
    assert collect_rows(
        join_sessions(sessions.union(make_single_rating_sessions(2000)), gap=1800)
    ) == [(1, 100, 3701, 4, 12)]
