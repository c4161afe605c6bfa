"""DuckDB reference queries for the upsert jobs."""

from reelrank.plans.common_sql import CATALOG, RELEASE_DATE, VALID_RATINGS
from reelrank.streaming.routes_sql import MOVIE_MESSAGES, USER_MESSAGES, VALID_MESSAGES

STREAM_USERS_UPSERT = f"""
SELECT user_id, age, sex, occupation, zip_code, msg_offset AS last_offset
FROM (SELECT * FROM users UNION ALL BY NAME SELECT * FROM {USER_MESSAGES} WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset DESC NULLS LAST) = 1
"""

_LAST_FIELDS = ", ".join(
    f"first({name} ORDER BY msg_offset DESC NULLS LAST) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("title", "release_date", "imdb_url", "genres")
)
STREAM_MOVIES_UPSERT = f"""
SELECT movie_id, {_LAST_FIELDS}, max(msg_offset) AS last_offset
FROM (SELECT * REPLACE ({RELEASE_DATE} AS release_date) FROM {CATALOG}
      UNION ALL BY NAME SELECT * FROM {MOVIE_MESSAGES} WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""

STREAM_RATINGS_MERGE = f"""
SELECT user_id, movie_id, rating, unix_timestamp, if(msg_offset IS NULL, 'table', 'topic') AS source
FROM (SELECT * FROM {VALID_RATINGS} UNION ALL BY NAME SELECT * FROM {VALID_MESSAGES})
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY unix_timestamp DESC NULLS LAST, msg_offset DESC NULLS LAST, file_pos DESC) = 1
"""
