"""DuckDB reference queries for the data quality jobs."""

from reelrank.plans.common_sql import IS_EPOCH_SECONDS, RATING_EDGES, VALID_RATINGS

VALIDATE_RATINGS = f"""
WITH checked AS (
    SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
                   WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                   WHEN NOT {IS_EPOCH_SECONDS} THEN 'bad_time'
                   WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
                   WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS fault
    FROM ratings)
SELECT file_pos, user_id, movie_id, coalesce(fault, if(row_number() OVER newest = 1, 'ok', 'superseded')) AS status
FROM checked
WINDOW newest AS (PARTITION BY user_id, movie_id, fault ORDER BY unix_timestamp DESC, file_pos DESC)
"""

ELIGIBLE_RATINGS = f"""
SELECT * FROM {VALID_RATINGS}
WHERE user_id IN (
    SELECT user_id FROM users
    WHERE age IS NOT NULL AND trim(sex, ' ') != '' AND trim(occupation, ' ') != '' AND trim(zip_code, ' ') != '')
QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE peeling AS (
    SELECT *, false AS settled FROM {RATING_EDGES}
    UNION ALL
    SELECT user_id, movie_id, n_ratings, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 5 AS stays
          FROM peeling WHERE NOT settled)
    QUALIFY stays)
SELECT user_id, movie_id, n_ratings FROM peeling WHERE settled
"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE spreading AS (
    SELECT user_id, movie_id, user_id AS component, false AS settled FROM {RATING_EDGES}
    UNION ALL
    SELECT user_id, movie_id, lowest, bool_and(lowest = component) OVER ()
    FROM (SELECT *, least(min(component) OVER (PARTITION BY user_id),
                          min(component) OVER (PARTITION BY movie_id)) AS lowest
          FROM spreading WHERE NOT settled)),
members AS (
    SELECT 'user' AS side, user_id AS id, component FROM spreading WHERE settled
    UNION
    SELECT 'movie', movie_id, component FROM spreading WHERE settled)
SELECT *, count(*) FILTER (side = 'user') OVER (PARTITION BY component) AS n_users,
          count(*) FILTER (side = 'movie') OVER (PARTITION BY component) AS n_movies
FROM members
"""
