"""DuckDB reference queries for the delivery jobs."""

from reelrank.plans.common_sql import CATALOG, COMBINED

MOVIE_CATALOG = f"SELECT * FROM {CATALOG}"
RATINGS_WITH_MOVIES = f"SELECT movie_id, * EXCLUDE (movie_id, file_pos) FROM ratings JOIN {CATALOG} m USING (movie_id)"
COMBINED_COLLECTION = f"SELECT * FROM {COMBINED}"

RATINGS_PAGE = """
SELECT row_number() OVER (ORDER BY file_pos) - 1 AS position, user_id, movie_id, rating, unix_timestamp
FROM ratings
QUALIFY position - count(*) OVER () // 2 BETWEEN 0 AND 9
"""

_DATASETS = {
    "users": "users",
    "movies": CATALOG,
    "ratings": "(SELECT * EXCLUDE file_pos FROM ratings)",
    "combined": COMBINED,
}
EXPORT_JSON_RECORDS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, field, n_records, n_records - n_filled AS n_null
    FROM (UNPIVOT (SELECT count(*) AS n_records, count(COLUMNS(*)) FROM {relation})
          ON COLUMNS(* EXCLUDE n_records) INTO NAME field VALUE n_filled)"""
    for name, relation in _DATASETS.items()
)
