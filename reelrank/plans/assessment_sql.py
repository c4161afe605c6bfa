"""DuckDB reference queries for the model evaluation jobs."""

from reelrank.plans.common_sql import (
    LIKED_PAIRS,
    IS_VALID,
    RATING_EDGES,
    MOVIE_GENRES,
    OCCUPATION,
    RELATED,
    SCORED_RATINGS,
    TOP_TEN_MOVIES,
)
from reelrank.streaming.routes_sql import VALID_MESSAGES

PREDICT_RATINGS = f"SELECT * EXCLUDE unix_timestamp FROM {SCORED_RATINGS} WHERE prediction IS NOT NULL"

SAVED_MODEL_RMSE = f"""
SELECT count(*) FILTER ({IS_VALID} AND prediction IS NOT NULL) AS n_scored,
       count(*) FILTER ({IS_VALID} AND prediction IS NULL) AS n_dropped,
       count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
       sqrt(avg((rating - prediction) ** 2) FILTER ({IS_VALID})) AS rmse
FROM {SCORED_RATINGS}
"""

MODEL_ERROR_BY_SEGMENT = f"""
SELECT {OCCUPATION} AS occupation, genre, count(*) AS n_ratings, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM {SCORED_RATINGS} r JOIN users USING (user_id) JOIN {MOVIE_GENRES} g USING (movie_id)
WHERE {IS_VALID}
GROUP BY 1, 2
"""

RANKING_QUALITY = f"""
WITH found AS (
    SELECT user_id, count(*) AS n_liked, count(rank) AS n_hits, min(rank) AS first_hit, sum(1 / log2(rank + 1)) AS gain
    FROM {LIKED_PAIRS} f SEMI JOIN user_factors USING (user_id) LEFT JOIN {TOP_TEN_MOVIES} l USING (user_id, movie_id)
    GROUP BY user_id)
SELECT user_id, n_liked, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
       coalesce(1 / first_hit, 0) AS reciprocal_rank,
       coalesce(gain, 0) / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, n_liked))])
           AS ndcg_at_10
FROM found
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT movie_id, movie_id IN (SELECT movie_id FROM movie_factors) AS in_model,
       coalesce(listed, 0) AS n_lists, best_rank,
       coalesce(listed, 0) / (SELECT nullif(count(*), 0) FROM user_factors) AS list_share,
       coalesce(raters, 0) AS n_raters
FROM movies
LEFT JOIN (SELECT movie_id, count(*) AS listed, min(rank) AS best_rank FROM {TOP_TEN_MOVIES} GROUP BY ALL) l USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS raters FROM {RATING_EDGES} GROUP BY ALL) r USING (movie_id)
"""

SEARCH_COVERAGE = """
SELECT make_timestamp(epoch_us(requested_at))::DATE AS search_day,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN movie_id IN (SELECT movie_id FROM movie_factors) THEN 'answered'
            WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'not_in_model' ELSE 'no_such_movie' END AS outcome,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT movie_id) AS n_movies
FROM search_requests
GROUP BY 1, 2
"""

MODEL_SAVE_LOAD = """
WITH vectors AS (
    SELECT 'user' AS side, features FROM user_factors UNION ALL SELECT 'movie', features FROM movie_factors)
SELECT side, dimension::INT AS dimension, 20 AS model_rank, count(*) AS n_vectors,
       min(x) AS min_value, max(x) AS max_value, sum(x * x) AS sum_squares
FROM (SELECT side, generate_subscripts(features, 1) AS dimension, unnest(features)::DOUBLE AS x FROM vectors)
GROUP BY 1, 2
"""

SEARCH_CONVERSION = f"""
WITH shown AS MATERIALIZED (
    SELECT request_id, requested_at, user_id, r.movie_id, rank
    FROM (SELECT DISTINCT * FROM search_requests WHERE user_id IS NOT NULL) s
    JOIN {RELATED} r ON seed_movie_id = s.movie_id),
credited AS (
    SELECT request_id, rank, rating
    FROM (SELECT DISTINCT user_id, movie_id, rating, unix_timestamp FROM {VALID_MESSAGES})
    JOIN shown USING (user_id, movie_id)
    WHERE unix_timestamp - floor(epoch(requested_at)) BETWEEN 1 AND 86400
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating, unix_timestamp
                               ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT make_timestamp(epoch_us(requested_at))::DATE AS search_day, rank, count(DISTINCT request_id) AS n_shown,
       count(DISTINCT request_id) FILTER (rating IS NOT NULL) AS n_converted, n_converted / n_shown AS conversion_rate,
       avg(rating) AS mean_rating
FROM shown LEFT JOIN credited USING (request_id, rank) GROUP BY 1, 2
"""
