"""DuckDB reference query for the streaming search recommendations."""

from reelrank.plans.common_sql import RELATED

STREAM_SEARCH_RECOMMENDATIONS = f"""
SELECT request_id, seed_movie_id,
       CASE WHEN seed_movie_id IS NULL THEN 'no_id'
            WHEN seed_movie_id IN (SELECT movie_id FROM movie_factors) THEN 'ok' ELSE 'unknown' END AS status,
       coalesce(answer, []) AS movie_ids
FROM (SELECT DISTINCT request_id, movie_id AS seed_movie_id FROM search_requests) s
LEFT JOIN (SELECT seed_movie_id, list(movie_id ORDER BY rank) AS answer FROM {RELATED} GROUP BY ALL) a
USING (seed_movie_id)
"""
