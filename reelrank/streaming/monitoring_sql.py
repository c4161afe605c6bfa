"""DuckDB reference queries for the monitoring jobs."""

from reelrank.plans.common_sql import MOVIE_GENRES, PREDICTION
from reelrank.streaming.routes_sql import (
    ARRIVAL_EPOCH_SECONDS,
    COMBINED_MESSAGES,
    RATING_MESSAGES,
    ON_TIME_MESSAGES,
    VALID_MESSAGES,
)

STREAM_HOURLY_RATINGS = f"""
SELECT genre, floor(unix_timestamp / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM {ON_TIME_MESSAGES} r JOIN {MOVIE_GENRES} g USING (movie_id)
GROUP BY ALL
"""

STREAM_TRENDING_MOVIES = f"""
WITH counts AS (
    SELECT (floor(unix_timestamp / 21600)::BIGINT - back) * 21600 AS period_start, movie_id,
           count(DISTINCT user_id) AS n_users
    FROM {ON_TIME_MESSAGES}, range(4) steps(back)
    GROUP BY ALL)
SELECT period_start, (row_number() OVER (PARTITION BY period_start ORDER BY n_users DESC, movie_id))::INT AS rank,
       movie_id, n_users
FROM counts QUALIFY rank <= 10
"""

STREAM_RATING_SESSIONS = f"""
WITH paused AS (
    SELECT *, unix_timestamp - lag(unix_timestamp) OVER (PARTITION BY user_id ORDER BY unix_timestamp) AS pause
    FROM {ON_TIME_MESSAGES}),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY unix_timestamp) AS sitting FROM paused)
SELECT user_id, min(unix_timestamp) AS first_time, max(unix_timestamp) AS last_time,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""

STREAM_MODEL_DRIFT = f"""
SELECT make_timestamp(epoch_us(msg_time))::DATE AS arrival_day, count(*) AS n_ratings,
       count(*) FILTER (u.features IS NULL) AS n_cold_user, count(*) FILTER (m.features IS NULL) AS n_cold_movie,
       count({PREDICTION}) AS n_scored, sqrt(avg((rating - {PREDICTION}) ** 2)) AS rmse
FROM {VALID_MESSAGES} r LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY 1
"""

STREAM_TOPIC_RECONCILIATION = f"""
SELECT user_id, movie_id, rating, unix_timestamp,
       count(*) FILTER (plain) AS n_plain, count(*) FILTER (NOT plain) AS n_combined,
       CASE WHEN bool_and(plain) THEN 'plain_only' WHEN bool_or(plain) THEN 'both' ELSE 'combined_only' END AS status,
       min({ARRIVAL_EPOCH_SECONDS}) FILTER (NOT plain) - min({ARRIVAL_EPOCH_SECONDS}) FILTER (plain) AS lag_seconds
FROM (SELECT *, true AS plain FROM {RATING_MESSAGES}
      UNION ALL BY NAME SELECT *, false AS plain FROM {COMBINED_MESSAGES})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND unix_timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
