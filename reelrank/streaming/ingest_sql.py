"""DuckDB reference queries for the ingest jobs."""

from reelrank.plans.common_sql import CATALOG, COMBINED, RELEASE_DATE
from reelrank.streaming.routes_sql import (
    COMBINED_MESSAGES,
    MOVIE_MESSAGES,
    RATING_MESSAGES,
    USER_MESSAGES,
    VALID_MESSAGES,
)

_FIELDS = "* EXCLUDE (msg_offset, msg_time, is_object)"
_COMBINED_FIELDS = f"""user_id, age, sex, occupation, zip_code,
    movie_id, title, {RELEASE_DATE} AS release_date, imdb_url, genres, rating, unix_timestamp"""

STREAM_USERS_INGEST = f"SELECT {_FIELDS} FROM {USER_MESSAGES}"
STREAM_MOVIES_INGEST = f"SELECT {_FIELDS} FROM {MOVIE_MESSAGES}"
STREAM_RATINGS_INGEST = f"SELECT {_FIELDS} FROM {RATING_MESSAGES}"
STREAM_COMBINED_INGEST = f"SELECT {_FIELDS} FROM {COMBINED_MESSAGES}"

_INDEXES = {
    "users_index": STREAM_USERS_INGEST,
    "movies_index": STREAM_MOVIES_INGEST,
    "ratings_index": STREAM_RATINGS_INGEST,
    "combined_collection_index": STREAM_COMBINED_INGEST,
}
INDEX_AUDIT = " UNION ALL ".join(f"""
    SELECT '{index_name}' AS index_name, count(*) AS n_rows,
           (SELECT count(*) FROM ({query}) WHERE COLUMNS(*) IS NULL) AS n_blank,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ({query}))) AS n_distinct, count(*) AS n_added_last
    FROM ({query})""" for index_name, query in _INDEXES.items())

RUN_INGEST = f"SELECT index_name, n_rows AS n_added, n_blank FROM ({INDEX_AUDIT})"

TABLES_TO_COMBINED_INDEX = f"SELECT {_COMBINED_FIELDS} FROM {COMBINED}"

STREAM_FAN_OUT = f"""
SELECT unnest(['index', 'preview']) AS sink, count(*) AS n_rows, count(rating) AS n_rated,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM {RATING_MESSAGES}
"""

_RATING_FAULTS = """WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
    WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'"""
STREAM_MESSAGE_QUARANTINE = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, msg_offset, CASE WHEN NOT is_object THEN 'not_object' {reason_clauses} END AS reason
    FROM {messages} WHERE reason IS NOT NULL"""
    for topic, messages, reason_clauses in [
        ("users_topic", USER_MESSAGES, "WHEN user_id IS NULL THEN 'missing_id'"),
        ("movies_topic", MOVIE_MESSAGES, "WHEN movie_id IS NULL THEN 'missing_id'"),
        ("ratings_topic", RATING_MESSAGES, _RATING_FAULTS),
        ("combined_topic", COMBINED_MESSAGES, _RATING_FAULTS),
    ]
)

STREAM_ENRICH_RATINGS = f"""
SELECT msg_offset, {_COMBINED_FIELDS}
FROM {RATING_MESSAGES} r JOIN users USING (user_id) JOIN {CATALOG} m USING (movie_id)
"""

STREAM_DEDUP_RATINGS = f"SELECT DISTINCT {_FIELDS} FROM {VALID_MESSAGES}"
