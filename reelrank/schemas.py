"""Explicit schemas for stored tables and messages. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each genre flag column in the movie files to its label, in file order.
GENRES = {
    "genre_unknown": "genre_unknown",
    "genre_action": "Action",
    "genre_adventure": "Adventure",
    "genre_animation": "Animation",
    "genre_children": "Children",
    "genre_comedy": "Comedy",
    "genre_crime": "Crime",
    "genre_documentary": "Documentary",
    "genre_drama": "Drama",
    "genre_fantasy": "Fantasy",
    "genre_film_noir": "Film-Noir",
    "genre_horror": "Horror",
    "genre_musical": "Musical",
    "genre_mystery": "Mystery",
    "genre_romance": "Romance",
    "genre_sci_fi": "Sci-Fi",
    "genre_thriller": "Thriller",
    "genre_war": "War",
    "genre_western": "Western",
}

INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_USER = dict(user_id=LONG, age=INT, sex=TEXT, occupation=TEXT, zip_code=TEXT)
_RATING = dict(user_id=LONG, movie_id=LONG, rating=INT, unix_timestamp=LONG)
_MOVIE = dict(
    movie_id=LONG, title=TEXT, release_date=TEXT, video_release_date=TEXT, imdb_url=TEXT
)
_ANNOUNCEMENT = dict(
    movie_id=LONG, title=TEXT, release_date=TEXT, imdb_url=TEXT, genres=ArrayType(TEXT)
)

USERS = _schema(**_USER)
RATING_RECORD = _schema(**_RATING)
RATINGS = _schema(file_pos=LONG, **_RATING)
MOVIES = _schema(**_MOVIE, **dict.fromkeys(GENRES, INT))
CATALOG = _schema(**_MOVIE, genres=ArrayType(TEXT))
COMBINED = _schema(**(_RATING | _MOVIE | {"genres": ArrayType(TEXT)} | _USER))

MOVIE_MESSAGE = _schema(**_ANNOUNCEMENT)
COMBINED_MESSAGE = _schema(**(_USER | _ANNOUNCEMENT | _RATING))
TOPIC = _schema(msg_offset=LONG, msg_time=TimestampType(), payload=BinaryType())
SEARCH_REQUESTS = _schema(
    request_id=LONG, requested_at=TimestampType(), user_id=LONG, movie_id=LONG
)

USER_FACTORS = _schema(user_id=LONG, features=ArrayType(FloatType()))
MOVIE_FACTORS = _schema(movie_id=LONG, features=ArrayType(FloatType()))

FILE_LINES = _schema(
    line_id=LONG, file_kind=TEXT, file_name=TEXT, line_bytes=BinaryType()
)
VOCAB_LINES = _schema(line_id=LONG, file_kind=TEXT, line_text=TEXT)
