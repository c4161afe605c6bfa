"""DuckDB reference queries for the curation jobs."""

from reelrank.plans.common_sql import CATALOG, GENRE_LABELS, VALID_RATINGS

_ORDER_BY_LATEST = "ORDER BY unix_timestamp DESC NULLS LAST, file_pos DESC"

MERGE_DUPLICATE_MOVIES = f"""
WITH films AS (
    SELECT movie_id, min(movie_id) OVER film AS film_id, count(*) OVER film AS n_ids,
           flatten(list(genres) OVER film) AS labels
    FROM {CATALOG}
    WINDOW film AS (PARTITION BY lower(trim(title, ' ')), if(trim(title, ' ') != '', NULL, movie_id))),
votes AS (
    SELECT film_id, rating FROM {VALID_RATINGS} r JOIN films USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, film_id {_ORDER_BY_LATEST}) = 1)
SELECT movie_id, film_id, n_ids, list_filter({GENRE_LABELS}, lambda label: list_contains(labels, label)) AS genres,
       coalesce(n, 0) AS n_votes, mean_rating
FROM films LEFT JOIN (SELECT film_id, count(*) AS n, avg(rating) AS mean_rating FROM votes GROUP BY ALL) USING (film_id)
"""

BUILD_DATASET_RELEASE = rf"""
WITH latest AS (
    SELECT * FROM {VALID_RATINGS} r JOIN movies USING (movie_id) JOIN users USING (user_id)
    WHERE age IS NOT NULL AND trim(sex, ' ') != '' AND trim(occupation, ' ') != '' AND trim(zip_code, ' ') != ''
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id {_ORDER_BY_LATEST}) = 1)
SELECT dense_rank() OVER (ORDER BY user_id) AS user_no, dense_rank() OVER (ORDER BY movie_id) AS movie_no,
       user_id, movie_id, rating, unix_timestamp, regexp_replace(occupation, '[|\r\n]', '?', 'g') AS occupation,
       nullif(regexp_replace(title, '[|\r\n]|[^\x00-\xFF]', '?', 'g'), '') AS title
FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
"""
