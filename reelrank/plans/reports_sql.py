"""DuckDB reference queries for the report jobs."""

from reelrank.plans.common_sql import (
    LIKED_PAIRS,
    GENRE_LABELS,
    IS_EPOCH_SECONDS,
    MOVIE_GENRES,
    RELEASE_DATE,
    VALID_RATINGS,
)

DATASET_SUMMARY = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_items, count(*) AS n_ratings FROM ratings
"""

MOVIE_RATING_STATS = f"""
SELECT movie_id, title, {RELEASE_DATE} AS release_date, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating,
       [{", ".join(f"count(*) FILTER (rating = {star})" for star in range(1, 6))}] AS star_counts
FROM movies m LEFT JOIN {VALID_RATINGS} r USING (movie_id)
GROUP BY movie_id, title, m.release_date
"""

USER_ACTIVITY = f"""
WITH favourites AS (
    SELECT user_id, genre AS top_genre
    FROM {VALID_RATINGS} r JOIN {MOVIE_GENRES} g USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, list_position({GENRE_LABELS}, genre)) = 1)
SELECT user_id, count(rating) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(unix_timestamp) FILTER ({IS_EPOCH_SECONDS}) AS first_time, max(unix_timestamp) FILTER ({IS_EPOCH_SECONDS}) AS last_time,
       top_genre
FROM users LEFT JOIN {VALID_RATINGS} r USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
"""

GENRE_DEMOGRAPHICS = f"""
WITH profiles AS (
    SELECT user_id, if(upper(trim(sex, ' ')) IN ('M', 'F'), upper(trim(sex, ' ')), 'unknown') AS known_sex,
           if(age BETWEEN 1 AND 119, (age // 10 * 10) || 's', 'unknown') AS decade
    FROM users)
SELECT genre, coalesce(known_sex, 'all') AS sex, coalesce(decade, 'all') AS age_band,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM {VALID_RATINGS} r JOIN profiles USING (user_id) JOIN {MOVIE_GENRES} g USING (movie_id)
GROUP BY genre, CUBE (known_sex, decade)
"""

TOP_MOVIES_PER_GENRE = f"""
WITH votes AS (
    SELECT * FROM {VALID_RATINGS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY unix_timestamp DESC NULLS LAST, file_pos DESC) = 1),
tallies AS (SELECT movie_id, count(*) AS n_votes, avg(rating) AS mean_rating FROM votes GROUP BY ALL)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_votes DESC, movie_id))::INT AS rank,
       movie_id, title, n_votes, mean_rating
FROM tallies JOIN movies USING (movie_id) JOIN {MOVIE_GENRES} g USING (movie_id)
WHERE n_votes >= 20
QUALIFY rank <= 10
"""

_BY_MONTH = f"""(
    SELECT genre, date_trunc('month', make_timestamp(unix_timestamp * 1000000))::DATE AS month_start, user_id, rating
    FROM {VALID_RATINGS} r JOIN {MOVIE_GENRES} g USING (movie_id) WHERE {IS_EPOCH_SECONDS})"""

MONTHLY_GENRE_TREND = f"""
WITH months AS (
    SELECT genre, month_start, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {_BY_MONTH} GROUP BY ALL)
SELECT m.*, m.n_ratings - earlier.n_ratings AS n_change,
       (sum(m.n_ratings) OVER (PARTITION BY m.genre ORDER BY m.month_start))::BIGINT AS n_so_far
FROM months m
LEFT JOIN months earlier ON earlier.genre = m.genre AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
"""

# Exact counts for comparison with the estimates from approx_genre_audience.
EXACT_GENRE_AUDIENCE = f"""
SELECT genre, coalesce(strftime(month_start, '%Y-%m'), 'all') AS period,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM {_BY_MONTH} GROUP BY genre, ROLLUP (month_start)
"""

SIMILAR_MOVIES_BY_RATINGS = f"""
WITH likes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM {LIKED_PAIRS}),
shared AS (
    SELECT a.movie_id AS seed_movie_id, b.movie_id, count(*) AS n_shared,
           count(*) / (a.n_fans + b.n_fans - count(*)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans)
SELECT seed_movie_id, (row_number() OVER (PARTITION BY seed_movie_id ORDER BY similarity DESC, movie_id))::INT AS rank,
       movie_id, n_shared, similarity
FROM shared WHERE n_shared >= 2
QUALIFY rank <= 10
"""
