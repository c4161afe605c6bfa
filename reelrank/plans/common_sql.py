"""DuckDB subqueries shared by the reference queries. They favor clarity and correctness over performance."""

from reelrank.schemas import GENRES

GENRE_LABELS = repr(list(GENRES.values()))
GENRE_FLAGS = f"[{', '.join(GENRES)}]"

IS_VALID = "(user_id IS NOT NULL AND movie_id IS NOT NULL AND coalesce(rating BETWEEN 1 AND 5, false))"
IS_EPOCH_SECONDS = "coalesce(unix_timestamp BETWEEN 1 AND 9999999999, false)"
OCCUPATION = "coalesce(nullif(lower(trim(occupation, ' ')), ''), 'unknown')"
RELEASE_DATE = """CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
    AND release_date NOT LIKE '%-0000' THEN try_strptime(release_date, '%d-%b-%Y')::DATE END"""

VALID_RATINGS = f"(SELECT * FROM ratings WHERE {IS_VALID})"
LIKED_PAIRS = (
    f"(SELECT DISTINCT user_id, movie_id FROM {VALID_RATINGS} WHERE rating >= 4)"
)
RATING_EDGES = f"(SELECT user_id, movie_id, count(*) AS n_ratings FROM {VALID_RATINGS} GROUP BY ALL)"


def build_catalog_sql(movies: str) -> str:
    return f"""(
    SELECT movie_id, title, release_date, video_release_date, imdb_url,
           list_filter({GENRE_LABELS}, lambda label, place: {GENRE_FLAGS}[place] = 1) AS genres
    FROM {movies})"""


def build_combined_sql(ratings: str, catalog: str, users: str) -> str:
    return f"""(
    SELECT user_id, movie_id, rating, unix_timestamp, title, release_date, video_release_date, imdb_url, genres,
           age, sex, occupation, zip_code
    FROM {ratings} r JOIN {catalog} m USING (movie_id) JOIN {users} u USING (user_id))"""


CATALOG = build_catalog_sql("movies")
COMBINED = build_combined_sql("ratings", CATALOG, "users")
MOVIE_GENRES = f"(SELECT movie_id, unnest(genres) AS genre FROM {CATALOG})"

PREDICTION = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"
SCORED_RATINGS = f"""(
    SELECT r.*, {PREDICTION} AS prediction
    FROM ratings r LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))"""
ALL_PREDICTIONS = f"(SELECT user_id, movie_id, {PREDICTION} AS prediction FROM user_factors u, movie_factors m)"


def build_top_k_sql(
    k: int, partition_col: str, item_col: str, predictions: str = ALL_PREDICTIONS
) -> str:
    return f"""(
    SELECT {partition_col}, (row_number() OVER (PARTITION BY {partition_col} ORDER BY prediction DESC, {item_col}))::INT AS rank,
           {item_col}, prediction
    FROM {predictions} QUALIFY rank <= {k})"""


TOP_FIVE_MOVIES = build_top_k_sql(5, "user_id", "movie_id")
TOP_TEN_MOVIES = build_top_k_sql(10, "user_id", "movie_id")
TOP_FIVE_USERS = build_top_k_sql(5, "movie_id", "user_id")

AUDIENCES = f"""(
    WITH a AS MATERIALIZED {TOP_FIVE_USERS}, l AS MATERIALIZED {TOP_FIVE_MOVIES}
    SELECT a.movie_id AS seed_movie_id, a.rank AS user_rank, l.rank AS movie_rank, user_id, l.movie_id, l.prediction
    FROM a JOIN l USING (user_id))"""

RELATED = f"""(
    SELECT seed_movie_id, movie_id, sum(60 // movie_rank) / 60 AS score,
           (row_number() OVER (PARTITION BY seed_movie_id ORDER BY sum(60 // movie_rank) DESC, movie_id))::INT AS rank
    FROM {AUDIENCES} WHERE movie_id != seed_movie_id GROUP BY seed_movie_id, movie_id)"""
