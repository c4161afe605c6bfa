"""Small test tables covering edge cases. All data is synthetic, including the corrupted lines and messages."""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import UTC, datetime
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import schemas

GUEST, HIT = 1, 7
USER_IDS = [GUEST, *range(2, 50), 0, -3, 2**32 + 5, 2**63 - 1, -(2**63)]
MOVIE_IDS = [*range(1, 56), 0, -8, 2**32 + 5, 2**63 - 1]
AUGUST_START_EPOCH = 1_722_470_400

TITLES = [
    "Plain",
    "Café ÿ",
    'The "NaN" \\ Story',
    "NaN",
    '"NaN"',
    ": NaN,",
    " padded ",
    "",
    None,
    "long " * 900,
]
DATES = [
    "07-Mar-1994",
    "7-mar-1994",
    "29-FEB-2000",
    "29-Feb-1900",
    "1994",
    "",
    None,
    "07-Mar-94",
    "07-March-1994",
]
DATES += [
    "07-Mar-1994 ",
    "07-Mar-1994\n",
    "00-Jan-1990",
    "01-Jan-0000",
    "10-Oct-1582",
    "01-Foo-1990",
]
OCCUPATIONS = [
    "cook",
    " Cook ",
    "CAFÉ OWNER",
    "café owner",
    "none",
    "unknown",
    "",
    "  ",
    None,
    "\tcook",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    '[{"user_id": 2}]',
    "{}",
    '{"user_id": 2, "title": "cu',
    "oops",
]


def table(schema: StructType, rows: list) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def write_tables(tables: dict[str, pa.Table], data_dir: Path, n_files: int = 2) -> str:
    """Append rows to the tables in ``data_dir`` as new Parquet files."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        rows_per_file = math.ceil(len(rows) / n_files)
        for part in range(n_files):
            # Write to a hidden file, then rename it, so a stream watching the directory never reads a partial file.
            temp_path = data_dir / f"{name}.parquet" / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(rows.slice(part * rows_per_file, rows_per_file), temp_path)
            temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return str(data_dir)


@cache
def odd_tables() -> dict[str, pa.Table]:
    rng = random.Random(5)
    users = [
        _make_user(rng, user_id) for user_id in [*USER_IDS[:5], *USER_IDS[8:], 900, 901]
    ]
    movies = [_make_movie(rng, movie_id) for movie_id in [*MOVIE_IDS[3:], 900]]
    isolated_component = [
        [700 + step // 2, 700 + (step + 1) // 2, 4, 5] for step in range(9)
    ]
    ratings = [_make_rating(rng) for _ in range(3000)] + isolated_component
    positions = rng.sample(range(10**5), len(ratings) - 2) + [-4, 2**62]
    requests = [
        (
            i,
            _to_utc_datetime(AUGUST_START_EPOCH + i),
            rng.choice([None, 999, *USER_IDS]),
            rng.choice([None, 999, HIT, *MOVIE_IDS]),
        )
        for i in range(80)
    ]
    arrivals = rng.choices(
        range(AUGUST_START_EPOCH, AUGUST_START_EPOCH + 250_000, 900), k=500
    )
    rating_events = [
        (arrival, _make_rating_record(rng, arrival)) for arrival in arrivals
    ]
    combined_events = [
        (arrival - 40, _make_user_record(rng) | _make_movie_record(rng) | record)
        for arrival, record in rating_events[400:]
    ]
    return {
        "users": table(schemas.USERS, users),
        "movies": table(schemas.MOVIES, movies),
        "ratings": table(
            schemas.RATINGS,
            [[position, *row] for position, row in zip(positions, ratings)],
        ),
        "user_factors": table(
            schemas.USER_FACTORS,
            _make_vectors(rng, [*USER_IDS[:20], *USER_IDS[28:], 950]),
        ),
        "movie_factors": table(
            schemas.MOVIE_FACTORS,
            _make_vectors(rng, [*MOVIE_IDS[:20], *MOVIE_IDS[25:], 950]),
        ),
        "search_requests": table(schemas.SEARCH_REQUESTS, requests + requests[::7]),
        "users_topic": _topic(
            rng, [(AUGUST_START_EPOCH, _make_user_record(rng)) for _ in range(90)]
        ),
        "movies_topic": _topic(
            rng, [(AUGUST_START_EPOCH, _make_movie_record(rng)) for _ in range(120)]
        ),
        "ratings_topic": _topic(rng, rating_events[:470]),
        "combined_topic": _topic(rng, combined_events),
        "file_lines": _make_file_lines(
            rng, users=users, movies=movies, ratings=ratings[:300]
        ),
        "vocab_lines": _make_vocab_lines(),
    }


def make_learnable_tables() -> dict[str, pa.Table]:
    """Build learnable ratings where each user prefers a quarter of the movies, plus duplicate and invalid rows."""
    rng = random.Random(2)
    users = [*range(118), -3, 2**63 - 1]
    movies = [*range(78), -8, 2**32 + 5]
    pairs = rng.sample(list(product(users, movies)), 5000) + [
        (GUEST, rng.choice(movies)) for _ in range(2500)
    ]
    rows = [
        (user, movie, 5 if user % 4 == movie % 4 else rng.choice([1, 2]), None)
        for user, movie in pairs
    ]
    rows += [
        (None, 1, 3, 0),
        (1, None, 3, 0),
        (2, 3, 99, 0),
        (2, 3, None, 0),
        (500, 500, 0, 0),
    ] * 20
    rng.shuffle(rows)
    return {
        "ratings": table(schemas.RATINGS, [(3 * i, *row) for i, row in enumerate(rows)])
    }


def _to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def _make_user(rng: random.Random, user_id: int) -> list:
    age = rng.choice([None, 0, -1, 1, 9, 10, 25, 29, 47, 119, 120])
    sex = rng.choice(["M", "F", "M", "F", "m", " F ", "", "x", None])
    return [
        user_id,
        age,
        sex,
        rng.choice(OCCUPATIONS),
        rng.choice(["00123", "A1B2C", "55555", " ", None]),
    ]


def _make_movie(rng: random.Random, movie_id: int) -> list:
    genre_flags = rng.choices([0, 1, 2, None], [30, 4, 1, 1], k=len(schemas.GENRES))
    title = rng.choice(TITLES)
    release_date = rng.choice(DATES)
    url = rng.choice([None, "http://example.invalid"])
    return [movie_id, title, release_date, None, url, *genre_flags]


def _make_rating(rng: random.Random) -> list:
    """Generate a rating with skewed keys: the guest user and one hot movie each get about a third of the ratings."""
    user_id = GUEST if rng.random() < 1 / 3 else rng.choice([None, *USER_IDS])
    movie_id = HIT if rng.random() < 1 / 3 else rng.choice([None, *MOVIE_IDS])
    rating = rng.choice([1, 2, 3, 4, 5] * 8 + [None, 0, 99])
    timestamp = rng.choice(
        [
            None,
            0,
            AUGUST_START_EPOCH * 1000,
            AUGUST_START_EPOCH - 1,
            AUGUST_START_EPOCH,
            AUGUST_START_EPOCH - 10**7,
            1,
            10**10,
        ]
    )
    return [user_id, movie_id, rating, timestamp]


def _make_vectors(rng: random.Random, ids: list[int]) -> list:
    """Generate vectors, about a third identical and one zero. Values are multiples of 1/4 so dot products often tie."""
    shared_vector, *vectors = ([rng.randint(-3, 4) / 4 for _ in range(20)] for _ in ids)
    return list(
        zip(
            ids,
            [shared_vector if rng.random() < 1 / 3 else vector for vector in vectors]
            + [[0.0] * 20],
        )
    )


def _make_user_record(rng: random.Random) -> dict:
    return dict(
        zip(schemas.USERS.names, _make_user(rng, rng.choice([*USER_IDS, 800, 801])))
    )


def _make_movie_record(rng: random.Random) -> dict:
    genres = rng.choice([[], ["War"], ["Drama", None, "Drama", "新"], "Drama", None])
    values = [
        math.nan if value is None else value
        for value in _make_movie(rng, rng.choice([*MOVIE_IDS, 800]))[:5]
    ]
    return dict(zip(schemas.CATALOG.names, [*values, genres]))


def _make_rating_record(rng: random.Random, arrival: int) -> dict:
    delay = rng.choice([0, 0, 0, 0, 1, 1800, 86_400, -86_400, 86_401, -86_401, 10**7])
    event_time = rng.choice(
        [arrival - delay] * 12 + [None, AUGUST_START_EPOCH, -(2**63), 2**63 - 1]
    )
    return dict(zip(schemas.RATING_RECORD.names, [*_make_rating(rng)[:3], event_time]))


def _topic(rng: random.Random, records: list[tuple[int, dict]]) -> pa.Table:
    """Build a topic table that includes corrupted fields, non-object payloads and duplicate messages."""
    messages = [(AUGUST_START_EPOCH, payload) for payload in MALFORMED_PAYLOADS]
    for arrival, record in records:
        record, field = dict(record), rng.choice(sorted(record))
        if rng.random() < 0.15:
            record[field] = rng.choice([3.5, "3", True, 2**31, 2**64, math.nan, None])
        elif rng.random() < 0.05:
            record |= {
                field.upper(): record[field],
                "client": {field: record.pop(field)},
            }
        messages.append(
            (
                arrival,
                json.dumps(
                    record,
                    indent=rng.choice([None, 1]),
                    ensure_ascii=rng.random() < 0.5,
                ),
            )
        )
    messages += [(arrival + 60, payload) for arrival, payload in messages[::9]]
    offsets = rng.sample(range(10**6), len(messages))
    rows = [
        (
            offset,
            _to_utc_datetime(arrival + 0.75),
            None if payload is None else payload.encode(),
        )
        for offset, (arrival, payload) in zip(offsets, messages)
    ]
    return table(schemas.TOPIC, rows)


def _make_file_lines(rng: random.Random, **records_by_kind: list) -> pa.Table:
    rows = []
    for kind, records in records_by_kind.items():
        separator, encoding = "\t" if kind == "ratings" else "|", (
            "utf-8" if kind == "users" else "latin-1"
        )
        lines = ["", "\r", "\r\r", " "]
        for record in records + records[::10]:
            fields = [
                "" if value is None else str(value).replace("\n", "\x85")
                for value in record
            ]
            if rng.random() < 0.2:
                fields[0] = rng.choice(
                    [
                        "",
                        "+7",
                        "007",
                        " 7",
                        "7.0",
                        "good",
                        "-",
                        "9" * 19,
                        "7\r",
                        f"7{separator}7",
                    ]
                )
            lines.append(
                separator.join(fields) + rng.choice(["", "", "", "\r", "\r\r"])
            )
        rows += [(kind, f"{kind}-0.txt", line.encode(encoding)) for line in lines]
    return table(schemas.FILE_LINES, [(i, *row) for i, row in enumerate(rows)])


def _make_vocab_lines() -> pa.Table:
    genres = [
        "None|0",
        "Fights|1",
        "Fights|1",
        "Fights|01",
        "|18",
        "Far|19",
        "a|b|2",
        "x",
        "",
    ]
    lines = [("genres", text) for text in genres]
    lines += [
        ("occupations", text) for text in ["cook", "cook", " Cook ", "idle", "  "]
    ] + [("colours", "red|1")]
    return table(schemas.VOCAB_LINES, [(i, *line) for i, line in enumerate(lines)])
