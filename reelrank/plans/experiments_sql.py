"""DuckDB reference query for the bias baseline, the only experiment that can be expressed in SQL."""

from reelrank.plans.common_sql import VALID_RATINGS

_SWEEPS = ", ".join(
    f"""
movies_{iteration} AS (
    SELECT movie_id, count(*) AS n_ratings, sum(excess - shift) / (count(*) + 10) AS shift
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
users_{iteration} AS (
    SELECT user_id, count(*) AS n_ratings, sum(excess - shift) / (count(*) + 10) AS shift
    FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE = f"""
WITH overall AS (SELECT avg(rating) AS mean FROM {VALID_RATINGS}),
centred AS MATERIALIZED (SELECT user_id, movie_id, rating - mean AS excess FROM {VALID_RATINGS}, overall),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM centred),
{_SWEEPS}
SELECT 'user' AS side, user_id AS id, n_ratings, mean + shift AS adjusted_mean FROM users_10, overall
UNION ALL
SELECT 'movie', movie_id, n_ratings, mean + shift FROM movies_10, overall
"""
