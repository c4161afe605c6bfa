"""DuckDB reference queries for the loading jobs."""

from reelrank.plans.common_sql import GENRE_FLAGS, build_catalog_sql, build_combined_sql
from reelrank.schemas import GENRES

_UTF_8 = "decode(line_bytes)"
_LATIN_1 = """coalesce(array_to_string(
    list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), ''), '')"""


def _build_parsed_rows_sql(kind: str, text: str, separator: str, **columns: str) -> str:
    fields = [
        (f"fields[{index}]", name, sql_type)
        for index, (name, sql_type) in enumerate(columns.items(), 1)
    ]
    select_list = ", ".join(
        f"try_cast(nullif({field}, '') AS {sql_type}) AS {name}"
        for field, name, sql_type in fields
    )
    integer_checks = " AND ".join(
        f"({field} = '' OR regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS {sql_type}) IS NOT NULL)"
        for field, _, sql_type in fields
        if sql_type != "TEXT"
    )
    return f"""(
    SELECT {select_list}
    FROM (SELECT string_split(regexp_replace({text}, '\\r$', ''), {separator}) AS fields
          FROM file_lines WHERE file_kind = '{kind}')
    WHERE len(fields) = {len(columns)} AND {integer_checks})"""


_USERS = _build_parsed_rows_sql(
    "users",
    _UTF_8,
    "'|'",
    user_id="BIGINT",
    age="INT",
    sex="TEXT",
    occupation="TEXT",
    zip_code="TEXT",
)
_RATINGS = _build_parsed_rows_sql(
    "ratings",
    _LATIN_1,
    "chr(9)",
    user_id="BIGINT",
    movie_id="BIGINT",
    rating="INT",
    unix_timestamp="BIGINT",
)
_MOVIE_TEXTS = dict.fromkeys(
    ["title", "release_date", "video_release_date", "imdb_url"], "TEXT"
)
_MOVIES = _build_parsed_rows_sql(
    "movies",
    _LATIN_1,
    "'|'",
    movie_id="BIGINT",
    **_MOVIE_TEXTS,
    **dict.fromkeys(GENRES, "INT"),
)

LOAD_USERS_FILE = f"SELECT * FROM {_USERS}"
LOAD_RATINGS_FILE = f"SELECT * FROM {_RATINGS}"
LOAD_MOVIES_FILE = f"SELECT * FROM {build_catalog_sql(_MOVIES)}"
FILES_TO_COMBINED_COLLECTION = (
    f"SELECT * FROM {build_combined_sql(_RATINGS, build_catalog_sql(_MOVIES), _USERS)}"
)

LOAD_VOCABULARIES = f"""
WITH entries AS (SELECT DISTINCT file_kind, line_text FROM vocab_lines WHERE trim(line_text, ' ') != ''),
genres AS (
    SELECT split_part(line_text, '|', 1) AS name, try_cast(split_part(line_text, '|', 2) AS INT) AS genre_id
    FROM entries WHERE file_kind = 'genres' AND regexp_full_match(line_text, '[^|]*[|][0-9]+'))
SELECT 'genres' AS vocabulary, name, genre_id,
       (SELECT count(*) FROM movies WHERE {GENRE_FLAGS}[genre_id::BIGINT + 1] = 1) AS n_uses
FROM genres
UNION ALL
SELECT file_kind, line_text, NULL, (SELECT count(*) FROM users WHERE occupation = line_text)
FROM entries WHERE file_kind = 'occupations'
"""
