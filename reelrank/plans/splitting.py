"""Split the ratings for evaluation. Invalid and duplicate rows are not filtered out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.operators import splits
from reelrank.operators.splits import N_FOLDS, SPLIT_NAMES, SORT_ORDER, EvaluationSplits
from reelrank.session import BLOCK_ROWS, compute_task_count
from reelrank.sources.delimited import rating_line, write_split
from reelrank.sources.storage import cached, materialize, choose_text_compression
from reelrank.sources.tables import Output, Tables


def random_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible random train/test split of the ratings, partitioned by ``side``."""
    split_df = splits.random_split(Tables(spark, data_dir).ratings, test_share, seed)
    return Output(spark, output_dir).store(split_df, "random_split", ["side"])


def kfold_split(spark: SparkSession, data_dir: str, *, k: int = N_FOLDS) -> DataFrame:
    """Assign every rating to one of ``k`` contiguous folds in file order."""
    return splits.kfold_split(Tables(spark, data_dir).ratings, k)


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a global row number, ordered by user and movie."""
    return splits.sort_ratings(Tables(spark, data_dir).ratings)


def fold_training_set(
    spark: SparkSession, data_dir: str, *, test_fold: int = 2, k: int = N_FOLDS
) -> DataFrame:
    """Return the ratings outside ``test_fold``, with row numbers ordered by user and movie."""
    return splits.sort_ratings(
        splits.get_fold_training_set(Tables(spark, data_dir).ratings, test_fold, k)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label two per-user holdout sets: each user's first ten ratings, and their next ten."""
    return splits.holdout_split(Tables(spark, data_dir).ratings)


def capped_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: int = 1,
    stop: int = 10,
    max_test: int | None = None,
) -> DataFrame:
    """Hold out a range of each user's ratings, capped at ``max_test`` rows in total (default: 10% of the table).

    The train and test sets are written as ratings files to ``capped_holdout/train`` and ``capped_holdout/test``.
    """
    ratings_df = Tables(spark, data_dir).ratings
    labelled_df = splits.capped_holdout(
        ratings_df,
        start,
        stop,
        ratings_df.count() // 10 if max_test is None else max_test,
    )
    # Materialize so the ratings are joined only once. Partitioning by side would make every task sort all of its input.
    split_df = materialize(labelled_df)
    datasets = {
        side: split_df.filter(col("side") == side).select(rating_line())
        for side in SPLIT_NAMES
    }
    write_split(datasets, Output(spark, output_dir).path("capped_holdout"))
    return split_df


def evaluation_split_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_FOLDS,
    compression: str | None = None,
) -> DataFrame:
    """Write train and test files for every fold and both per-user holdouts, and return a manifest.

    Each dataset is written to ``splits/<split>/<side>``. Read in filename order, its rows are sorted by user and
    then movie. The ratings are sorted and formatted once, then filtered for each dataset.
    ``compression`` is a Spark codec such as ``none`` or ``gzip``. If it is omitted, large tables are gzipped.
    """
    ratings_df = Tables(spark, data_dir).ratings
    eval_splits = EvaluationSplits.of(ratings_df, k)
    n_rows = ratings_df.count()
    partitioned_df = eval_splits.rows.repartitionByRange(
        max(compute_task_count(spark, n_rows), n_rows // BLOCK_ROWS.of(spark)),
        *SORT_ORDER,
    )
    lines_df = partitioned_df.sortWithinPartitions(SORT_ORDER).select(
        "user_id", "movie_id", "rating", "tested_in", rating_line()
    )
    with cached(lines_df) as cached_df:
        sorted_splits = replace(eval_splits, rows=cached_df)
        manifest_df = materialize(sorted_splits.sizes())
        datasets = {
            f"{name}/{side}": sorted_splits.side(name, side)
            for name in sorted_splits.names
            for side in SPLIT_NAMES
        }
        write_split(
            datasets,
            Output(spark, output_dir).path("splits"),
            compression or choose_text_compression(spark, n_rows),
        )
    return manifest_df


def split_audit(spark: SparkSession, data_dir: str, *, k: int = N_FOLDS) -> DataFrame:
    """Count the cold-start and leaked test ratings in each evaluation split."""
    return EvaluationSplits.of(Tables(spark, data_dir).ratings, k).audit()
