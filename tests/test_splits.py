"""Tests for train/test split edge cases and output files."""

import math
from collections import Counter

import pytest

from reelrank.operators import splits
from reelrank.plans import splitting, splitting_sql
from reelrank.session import BLOCK_ROWS, BROADCAST_ROWS
from reelrank.sources.storage import create_small_df
from reelrank.sources.tables import Tables
from tests.comparing import run_query, collect_rows


def make_ratings_df(spark, user_ids):
    rows = [
        (10 * position, user_id, 1, 3) for position, user_id in enumerate(user_ids, 1)
    ]
    return create_small_df(
        spark, rows, "file_pos long, user_id long, movie_id long, rating int"
    )


def read_split(split_dir):
    lines = [
        line
        for path in sorted(split_dir.glob("part-*"))
        for line in path.read_text().splitlines()
    ]
    return [
        tuple(int(field) if field else None for field in line.split("\t"))
        for line in lines
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3, 10, 13])
def test_kfold_split_and_fold_conditions_assign_expected_folds(spark, n_rows):
    ratings = make_ratings_df(spark, range(n_rows))
    expected = [(10 * (index + 1), index * 5 // n_rows + 1) for index in range(n_rows)]
    assert (
        sorted(collect_rows(splits.kfold_split(ratings).select("file_pos", "fold")))
        == expected
    )
    fold_membership = collect_rows(
        ratings.select("file_pos", *splits.build_fold_conditions(ratings).values())
    )
    assert (
        sorted(
            (row[0], fold)
            for row in fold_membership
            for fold in range(1, 6)
            if row[fold]
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_test", "tested"),
    [(2, [30, 40]), (0, [30, 40, 50]), (-1, [30, 40, 50]), (9, [30, 40, 50])],
)
def test_holdout_cap_applies_across_users_in_file_order(spark, max_test, tested):
    split_df = splits.capped_holdout(
        make_ratings_df(spark, [1, 2, 1, 1, 2, 3, None, None, 1]), 2, 3, max_test
    )
    assert (
        sorted(row.file_pos for row in split_df.filter("side = 'test'").collect())
        == tested
    )


def test_capped_holdout_handles_hot_user_above_window_group_limit_threshold(
    spark, configure
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "5"})
    split_df = splits.capped_holdout(make_ratings_df(spark, [1] * 300), 2, 7)
    assert sorted(
        row.file_pos for row in split_df.filter("side = 'test'").collect()
    ) == [20, 30, 40, 50, 60, 70]


def test_random_split_is_unbiased_and_independent_of_partitioning(
    spark, ratings_dir, tmp_path
):
    ratings = Tables(spark, ratings_dir).ratings
    actual = sorted(
        collect_rows(splitting.random_split(spark, ratings_dir, str(tmp_path)))
    )
    assert [row[:-1] for row in actual] == sorted(collect_rows(ratings))
    assert actual == sorted(collect_rows(splits.random_split(ratings.repartition(7))))
    assert actual != sorted(collect_rows(splits.random_split(ratings, seed=1)))
    assert {path.name for path in tmp_path.glob("random_split.parquet/side=*")} == {
        "side=train",
        "side=test",
    }

    chunk_size = len(actual) // 5
    groups = [
        actual[start : start + chunk_size]
        for start in range(0, len(actual), chunk_size)
    ]
    groups += [
        [row for row in actual if row[3] == rating]
        for rating in {row[3] for row in actual}
    ]
    for group in [actual, *groups]:
        assert sum(row[-1] == "test" for row in group) / len(group) == pytest.approx(
            0.1, abs=2 / math.sqrt(len(group))
        )


def test_split_files_are_complete_sorted_and_overwritten_on_rerun(
    spark, configure, small_dir, odd_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    splitting.evaluation_split_files(spark, small_dir, str(tmp_path))
    splitting.evaluation_split_files(spark, odd_dir, str(tmp_path))

    select_prefix = "SELECT user_id, movie_id, rating, unix_timestamp FROM"
    test_sql_by_split = {
        f"fold_{fold}": f"({splitting_sql.KFOLD_SPLIT}) WHERE fold = {fold}"
        for fold in range(1, 6)
    }
    test_sql_by_split |= {
        f"holdout_{name}": f"({splitting_sql.HOLDOUT_SPLIT}) WHERE side_{name} = 'test'"
        for name in "ab"
    }
    all_rows = Counter(run_query(odd_dir, f"{select_prefix} ratings"))
    for name, test_sql in test_sql_by_split.items():
        train, test = (
            read_split(tmp_path / "splits" / name / subset)
            for subset in splits.SPLIT_NAMES
        )
        assert Counter(test) == Counter(
            run_query(odd_dir, f"{select_prefix} {test_sql}")
        )
        assert Counter(train + test) == all_rows
        for rows in (train, test):
            sort_keys = [
                [(value is not None, value) for value in row[:2]] for row in rows
            ]
            assert sort_keys == sorted(sort_keys)


def test_empty_splits_report_zero_counts(spark):
    evaluation_splits = splits.EvaluationSplits.of(make_ratings_df(spark, [1]))
    sizes = {row[:2]: row[2:] for row in collect_rows(evaluation_splits.sizes())}
    assert len(sizes) == 14
    assert (sizes["fold_1", "test"], sizes["fold_1", "train"]) == (
        (1, 1, 1, 3),
        (0, 0, 0, 0),
    )
    audit = {row[0]: row[1:] for row in collect_rows(evaluation_splits.audit())}
    assert (audit["holdout_a"], audit["holdout_b"]) == (
        (1, 1, 1, 0, 0),
        (0, 0, 0, 0, 0),
    )


@pytest.mark.parametrize("n_rows", [9000, 120_000])
@pytest.mark.parametrize("most_broadcast", [100_000, 3])
def test_capped_holdout_is_exact_across_blocks_with_skewed_and_null_user_ids(
    spark, configure, most_broadcast, n_rows
):
    configure({BLOCK_ROWS.key: "4000", BROADCAST_ROWS.key: str(most_broadcast)})
    user_id_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN pmod(xxhash64(id), id % 400 + 1) END"
    ratings = spark.range(n_rows).selectExpr(
        "xxhash64(id, 1) AS file_pos", f"{user_id_expr} AS user_id"
    )
    rows = sorted(collect_rows(ratings))
    user_counts = Counter()
    eligible_positions = []
    for file_pos, user_id in rows:
        user_counts[user_id] += 1
        if user_id is not None and 2 <= user_counts[user_id] <= 5:
            eligible_positions.append(file_pos)
    test_positions = set(eligible_positions[:900])
    expected = [
        (file_pos, user_id, "test" if file_pos in test_positions else "train")
        for file_pos, user_id in rows
    ]
    assert (
        len(eligible_positions) > 900
        and sorted(collect_rows(splits.capped_holdout(ratings, 2, 5, 900))) == expected
    )
