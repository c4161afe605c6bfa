"""DuckDB SQL equivalents of the serving jobs."""

from reelrank.plans.common_sql import (
    AUDIENCES,
    CATALOG,
    ALL_PREDICTIONS,
    LIKED_PAIRS,
    TOP_FIVE_USERS,
    OCCUPATION,
    RELATED,
    TOP_FIVE_MOVIES,
    TOP_TEN_MOVIES,
    build_top_k_sql,
)

RELATED_MOVIES = f"""
SELECT seed_movie_id, movie_id, title, score, rank FROM {RELATED} r LEFT JOIN movies USING (movie_id)
"""

SEARCH_RESPONSES = f"""
SELECT request_id, c.*
FROM (SELECT DISTINCT request_id, movie_id AS seed_movie_id FROM search_requests) s
JOIN {RELATED} r USING (seed_movie_id) JOIN {CATALOG} c USING (movie_id)
"""

AUDIENCE_LISTS = f"SELECT * FROM {AUDIENCES} WHERE seed_movie_id IN (SELECT movie_id FROM search_requests)"
TOP_MOVIES_ALL_USERS = f"SELECT * FROM {TOP_TEN_MOVIES}"
TOP_USERS_FOR_MOVIES = f"SELECT * FROM {TOP_FIVE_USERS}"

TOP_MOVIES_FOR_USERS = f"""
SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids, max(prediction) AS best_prediction
FROM {TOP_FIVE_MOVIES} WHERE user_id IN (SELECT user_id FROM search_requests) GROUP BY user_id
"""

_UNSEEN = f"""(
    SELECT * FROM {ALL_PREDICTIONS} p SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id))"""
UNSEEN_TOP_MOVIES = f"""
SELECT user_id, rank, movie_id, title, prediction
FROM {build_top_k_sql(10, "user_id", "movie_id", _UNSEEN)} l JOIN movies USING (movie_id)
"""

TOP_MOVIES_WITH_FALLBACK = f"""
WITH members AS (SELECT user_id, coalesce(lower(trim(occupation, ' ')), '') AS occupation FROM users),
likes AS (SELECT * FROM {LIKED_PAIRS} f JOIN members USING (user_id)),
popular AS (
    SELECT o.occupation, movie_id, row_number() OVER (
        PARTITION BY o.occupation
        ORDER BY count(*) FILTER (likes.occupation = o.occupation) DESC, count(*) DESC, movie_id)::INT AS rank
    FROM (SELECT DISTINCT occupation FROM members) o, likes
    GROUP BY o.occupation, movie_id
    QUALIFY rank <= 10)
SELECT user_id, rank, movie_id, 'model' AS source FROM {TOP_TEN_MOVIES} l SEMI JOIN users USING (user_id)
UNION ALL
SELECT user_id, rank, movie_id, 'popular'
FROM members ANTI JOIN user_factors USING (user_id) JOIN popular USING (occupation)
"""

OCCUPATION_CHARTS = f"""
SELECT occupation, (row_number() OVER (PARTITION BY occupation ORDER BY sum(60 // place) DESC, movie_id))::INT AS rank,
       movie_id, sum(60 // place) / 60 AS score, count(*) AS n_lists
FROM (SELECT {OCCUPATION} AS occupation, movie_id, rank AS place FROM {TOP_FIVE_MOVIES} l JOIN users USING (user_id))
GROUP BY occupation, movie_id
QUALIFY rank <= 10
"""
