"""DuckDB SQL equivalents of the splitting jobs."""

from reelrank.plans.common_sql import IS_VALID

KFOLD_SPLIT = """
SELECT *, ((position - 1) * 5 // count(*) OVER () + 1)::INT AS fold
FROM (SELECT *, row_number() OVER (ORDER BY file_pos) AS position FROM ratings)
"""

_SORT_POSITION = "row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, file_pos) AS sort_position"
SORT_RATINGS = f"SELECT {_SORT_POSITION}, * FROM ratings"
FOLD_TRAINING_SET = f"SELECT {_SORT_POSITION}, * EXCLUDE (position, fold) FROM ({KFOLD_SPLIT}) WHERE fold != 2"

HOLDOUT_SPLIT = """
SELECT *, if(ordinal BETWEEN 1 AND 10, 'test', 'train') AS side_a,
          if(ordinal BETWEEN 11 AND 20, 'test', 'train') AS side_b
FROM (SELECT *, if(user_id IS NULL, NULL, row_number() OVER (PARTITION BY user_id ORDER BY file_pos)) AS ordinal
      FROM ratings)
"""

CAPPED_HOLDOUT = f"""
SELECT file_pos, user_id, movie_id, rating, unix_timestamp,
       if(side_a = 'test' AND (max_test <= 0 OR place <= max_test), 'test', 'train') AS side
FROM (SELECT *, row_number() OVER (PARTITION BY side_a ORDER BY file_pos) AS place, count(*) OVER () // 10 AS max_test
      FROM ({HOLDOUT_SPLIT}))
"""

_SPLITS = """(
    SELECT unnest(['fold_1', 'fold_2', 'fold_3', 'fold_4', 'fold_5', 'holdout_a', 'holdout_b']) AS split_name)"""
_SIDED = f"""(
    SELECT split_name, user_id, movie_id, rating,
           CASE split_name WHEN 'holdout_a' THEN side_a WHEN 'holdout_b' THEN side_b
                           WHEN 'fold_' || fold THEN 'test' ELSE 'train' END AS side
    FROM ({HOLDOUT_SPLIT}) h JOIN (SELECT file_pos, fold FROM ({KFOLD_SPLIT})) f USING (file_pos), {_SPLITS})"""

EVALUATION_SPLIT_FILES = f"""
SELECT split_name, side, count(r.side) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM (SELECT split_name, unnest(['train', 'test']) AS side FROM {_SPLITS}) s
LEFT JOIN {_SIDED} r USING (split_name, side)
GROUP BY ALL
"""

SPLIT_AUDIT = f"""
WITH tests AS (
    SELECT split_name, side,
           bool_or(side = 'train') OVER (PARTITION BY split_name, user_id) AS user_trained,
           bool_or(side = 'train') OVER (PARTITION BY split_name, movie_id) AS movie_trained,
           bool_or(side = 'train') OVER (PARTITION BY split_name, user_id, movie_id) AS pair_trained
    FROM {_SIDED} WHERE {IS_VALID} QUALIFY side = 'test')
SELECT split_name, count(side) AS n_test,
       count(*) FILTER (NOT user_trained) AS n_cold_user,
       count(*) FILTER (NOT movie_trained) AS n_cold_movie,
       count(*) FILTER (user_trained AND movie_trained) AS n_scorable,
       count(*) FILTER (pair_trained) AS n_leaked
FROM {_SPLITS} s LEFT JOIN tests USING (split_name)
GROUP BY ALL
"""
