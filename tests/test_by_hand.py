"""End-to-end job tests on a synthetic dataset small enough to compute the expected results by hand."""

import json
import math
from datetime import UTC, date, datetime

import pytest

from reelrank import schemas
from reelrank.operators.attribution import compute_conversions
from reelrank.plans import curation, experiments
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_same_rows, run_query, collect_rows
from tests.odd_tables import table, write_tables

JANUARY, FEBRUARY, APRIL, AUGUST = (
    int(datetime(2024, month, 1, tzinfo=UTC).timestamp()) for month in (1, 2, 4, 8)
)
HOUR = 3600


def movie(movie_id, title, release_date, *genres):
    return (
        movie_id,
        title,
        release_date,
        None,
        None,
        *(int(label in genres) for label in schemas.GENRES.values()),
    )


def topic(*records):
    arrival = datetime.fromtimestamp(AUGUST, UTC)
    return table(
        schemas.TOPIC,
        [(i, arrival, json.dumps(record).encode()) for i, record in enumerate(records)],
    )


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    ratings = [
        (1, 10, 5, JANUARY),
        (1, 10, 2, FEBRUARY),
        (1, 20, 4, FEBRUARY),
        (2, 20, 4, APRIL),
        (2, 99, 5, 0),
    ]
    events = [(1, 10, 0), (1, 10, 1), (1, 20, 0), (2, 20, 6 * HOUR)]
    users = [
        (1, 30, "F", "vet", "1"),
        (2, 40, "M", "cook", "2|"),
        (3, 9, "M", " Cook", "3"),
    ]
    movies = [
        (10, "Été", "1-jan-1995", "Drama"),
        (20, "B新", "x", "Action", "Drama"),
        (30, " ÉTÉ", None, "War"),
    ]
    tables = {
        "users": table(schemas.USERS, users),
        "movies": table(schemas.MOVIES, [movie(*row) for row in movies]),
        "ratings": table(
            schemas.RATINGS,
            [(i, *row) for i, row in enumerate([*ratings, (3, 30, 9, APRIL)])],
        ),
        "user_factors": table(schemas.USER_FACTORS, [(1, [1.0])]),
        "movie_factors": table(
            schemas.MOVIE_FACTORS, [(30, [3.0]), (10, [2.0]), (40, [2.0])]
        ),
        "ratings_topic": topic(
            *(
                {
                    "user_id": u,
                    "movie_id": m,
                    "rating": 3,
                    "unix_timestamp": AUGUST + delay,
                }
                for u, m, delay in events
            )
        ),
        "movies_topic": topic(
            {"movie_id": 10, "title": "Summer", "imdb_url": "u"},
            {"movie_id": 10, "title": "", "release_date": "soon", "genres": []},
            {"movie_id": 40, "release_date": "02-Feb-2025"},
            {"title": "Nameless"},
        ),
    }
    return write_tables(tables, tmp_path_factory.mktemp("site"))


def test_bias_baseline_shrinks_single_rating_deviation_to_one_twelfth(spark, tmp_path):
    data_dir = write_tables(
        {"ratings": table(schemas.RATINGS, [(0, 1, 10, 5, 0), (1, 2, 20, 1, 0)])},
        tmp_path,
    )
    high, low = 3 + 2 / 12, 3 - 2 / 12
    expected = [
        ("user", 1, 1, high),
        ("movie", 10, 1, high),
        ("user", 2, 1, low),
        ("movie", 20, 1, low),
    ]
    assert_same_rows(collect_rows(experiments.bias_baseline(spark, data_dir)), expected)


def test_merge_duplicate_movies_is_idempotent(spark, site, tmp_path):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    curation.merge_duplicate_movies(spark, site, first_output)
    curation.merge_duplicate_movies(spark, first_output, second_output)
    for name in ("movies", "ratings"):
        assert_same_rows(
            run_query(second_output, f"FROM {name}"),
            run_query(first_output, f"FROM {name}"),
        )
    with pytest.raises(ValueError, match="made from"):
        curation.merge_duplicate_movies(spark, first_output, first_output)


def test_dataset_release_renumbers_ids_and_uses_expected_encodings(
    spark, site, tmp_path
):
    curation.build_dataset_release(spark, site, str(tmp_path), min_ratings=1)

    def read_lines(kind):
        files = tmp_path.glob(f"release/{kind}/part-*")
        return sorted(line for file in files for line in file.read_bytes().splitlines())

    assert read_lines("users") == [b"1|30|F|vet|1", b"2|40|M|cook|2?"]
    assert [line.split(b"|")[:2] for line in read_lines("movies")] == [
        [b"1", b"\xc9t\xe9"],
        [b"2", b"B?"],
    ]
    assert read_lines("ratings") == [
        b"1\t1\t2\t%d" % FEBRUARY,
        b"1\t2\t4\t%d" % FEBRUARY,
        b"2\t2\t4\t%d" % APRIL,
    ]
    assert (
        tmp_path / "release" / "info.txt"
    ).read_text() == "2 users\n2 items\n3 ratings\n"


def test_rating_is_attributed_to_latest_search_in_previous_24_hours(spark):
    searches = [(1, 0.9, 1), (2, 0.5, 1), (3, 100, 1), (4, 0, 2), (5, 0, 3)]
    search_results = create_small_df(
        spark,
        [
            (request_id, datetime.fromtimestamp(AUGUST + seconds, UTC), user, [10, 20])
            for request_id, seconds, user in searches
        ],
        "request_id long, requested_at timestamp, user_id long, movie_ids array<long>",
    )
    events = [
        (1, 10, 5, 1),
        (1, 10, 2, 100),
        (1, 20, 1, 0),
        (2, 20, 4, 24 * HOUR),
        (3, 20, 1, 24 * HOUR + 1),
    ]
    ratings = create_small_df(
        spark,
        [(*row[:3], AUGUST + row[3]) for row in events],
        schemas.RATING_RECORD.toDDL(),
    )
    expected = [
        (date(2024, 8, 1), 1, 5, 1, 0.2, 3.5),
        (date(2024, 8, 1), 2, 5, 1, 0.2, 4.0),
    ]
    assert_same_rows(
        collect_rows(compute_conversions(search_results, ratings)), expected
    )
