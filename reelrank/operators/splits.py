"""Train/test splits of the ratings. File order is defined by ``file_pos``, never by physical row order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from reelrank.functions.ratings import is_valid
from reelrank.operators.numbering import RowNumberer, with_global_row_number
from reelrank.operators.ranking import top_k_per_group
from reelrank.session import BLOCK_ROWS, BROADCAST_ROWS, run_concurrently
from reelrank.sources.storage import repartition_if_large, materialize, materialize_all

FILE_ORDER = ["file_pos"]
SORT_ORDER = ["user_id", "movie_id", "file_pos"]
SPLIT_NAMES = ("train", "test")
N_FOLDS = 5
# Standard per-user holdouts: the inclusive range of each user's ratings, in file order, that forms the test set.
HOLDOUT_RANGES = {"a": (1, 10), "b": (11, 20)}

_SAMPLING_RESOLUTION = 1 << 32
_MAX_SPLITS = 63
# Number of heavy users whose candidate (early) ratings fill one block.
_HEAVY_USERS_PER_BLOCK = 100


def train_test_label(is_test: Column) -> Column:
    """Return ``test`` where the condition is true, and ``train`` where it is false or null."""
    return when(is_test, "test").otherwise("train")


def split_train_test(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    return labelled.filter("side = 'train'"), labelled.filter("side = 'test'")


def random_split(
    ratings: DataFrame, test_share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add a random train/test ``side``. It depends only on the seed and ``file_pos``, so retries are deterministic."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share}")
    bucket = pmod(xxhash64(lit(seed), *FILE_ORDER), lit(_SAMPLING_RESOLUTION))
    return ratings.withColumn(
        "side", train_test_label(bucket < test_share * _SAMPLING_RESOLUTION)
    )


def kfold_split(ratings: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Add each rating's ``position`` in the file and its 1-based ``fold``, one of ``k`` contiguous blocks."""
    _validate_fold_count(k)
    numberer = RowNumberer(ratings, FILE_ORDER)
    fold = expr(f"int((position - 1) * {k} div {max(numberer.n_rows, 1)} + 1)")
    return numberer.numbered("position").withColumn("fold", fold)


def build_fold_conditions(ratings: DataFrame, k: int = N_FOLDS) -> dict[int, Column]:
    """Return a membership predicate for each fold of :func:`kfold_split`.

    Only the first row of each fold is looked up. Each predicate is then a range filter on ``file_pos``, which needs no
    shuffle and lets a scan skip the other folds.
    """
    _validate_fold_count(k)
    numberer = RowNumberer(ratings, FILE_ORDER)
    starts = [(fold * numberer.n_rows + k - 1) // k + 1 for fold in range(1, k)]
    keys = numberer.keys_at(starts)
    start_conditions = [
        col("file_pos") >= keys[start].file_pos if start in keys else lit(False)
        for start in starts
    ]
    boundaries = pairwise([lit(True), *start_conditions, lit(False)])
    return {
        fold: from_start & ~past_end
        for fold, (from_start, past_end) in enumerate(boundaries, 1)
    }


def get_fold_training_set(
    ratings: DataFrame, test_fold: int, k: int = N_FOLDS
) -> DataFrame:
    """Return the training set for a fold: all ratings outside ``test_fold``."""
    if not 1 <= test_fold <= k:
        raise ValueError(f"test_fold must lie between 1 and {k}, got {test_fold}")
    return ratings.filter(~build_fold_conditions(ratings, k)[test_fold])


def sort_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``sort_position``: the global row number by user, then movie, then file order."""
    return with_global_row_number(ratings, SORT_ORDER, "sort_position").select(
        "sort_position", *ratings.columns
    )


def add_user_ordinal(ratings: DataFrame) -> DataFrame:
    """Add ``ordinal``: the per-user row number in file order, or null where ``user_id`` is null."""
    numbered = RowNumberer(ratings, FILE_ORDER, within="user_id").numbered("ordinal")
    return numbered.withColumn("ordinal", expr("if(user_id IS NULL, NULL, ordinal)"))


def holdout_split(
    ratings: DataFrame, holdouts: Mapping[str, tuple[int, int]] = HOLDOUT_RANGES
) -> DataFrame:
    """Add ``ordinal`` and a train/test label ``side_<name>`` for each named range of held-out ordinals."""
    side_cols = {
        f"side_{name}": train_test_label(col("ordinal").between(*span))
        for name, span in holdouts.items()
    }
    return add_user_ordinal(ratings).withColumns(side_cols)


def capped_holdout(
    ratings: DataFrame, start: int, stop: int, max_test: int = 0
) -> DataFrame:
    """Add a ``side`` that holds out each user's ratings ``start`` to ``stop``, up to ``max_test`` rows in total.

    The cap applies across all users in file order, and rows beyond it go to the training set. A ``max_test`` of 0 or
    less disables the cap.
    """
    marker = _FirstRatingsMarker(ratings, stop)
    eligible = marker.ranked().filter(col("rank") >= start)
    if max_test > 0:
        eligible = materialize(eligible)
        if (
            cutoff := RowNumberer(eligible, FILE_ORDER)
            .keys_at([max_test])
            .get(max_test)
        ):
            eligible = eligible.filter(col("file_pos") <= cutoff.file_pos)
    marked = marker.marked(eligible, {"tested": (start, stop)})
    return marked.select(
        *ratings.columns, train_test_label(col("tested")).alias("side")
    )


class _FirstRatingsMarker:
    """Finds and flags each user's first ``n`` ratings, keeping task size independent of table size."""

    def __init__(self, ratings: DataFrame, n: int):
        self._ratings = ratings
        self._n = n
        self._n_rows = ratings.count()
        self._is_large = self._n_rows > BLOCK_ROWS.of(ratings.sparkSession)
        self._early, self._late = (
            self._early_and_late() if self._is_large else (ratings, None)
        )

    def ranked(self) -> DataFrame:
        """Return the ``file_pos`` and ``rank`` of each user's first ``n`` ratings."""
        return self._first_among(self._by_user(self._early))

    def marked(
        self, ranked: DataFrame, holdouts: Mapping[str, tuple[int, int]]
    ) -> DataFrame:
        """Return all ratings with one flag column per holdout, true for the ``ranked`` ratings in that holdout.

        A range of ranks maps to a ``file_pos`` interval for each user, so the join needs only one row per user.
        """
        positions = {
            name: when(col("rank").between(*span), col("file_pos"))
            for name, span in holdouts.items()
        }
        intervals = materialize(
            ranked.groupBy("user_id").agg(
                *(
                    F.min(position).alias(f"{name}_from")
                    for name, position in positions.items()
                ),
                *(
                    F.max(position).alias(f"{name}_to")
                    for name, position in positions.items()
                ),
            )
        )
        if not self._is_large:
            joined = self._ratings.join(intervals, "user_id", "left")
        elif intervals.count() <= BROADCAST_ROWS.of(ranked.sparkSession):
            joined = self._ratings.join(broadcast(intervals), "user_id", "left")
        else:
            early = self._by_user(self._early).join(intervals, "user_id", "left")
            joined = early.unionByName(self._late, allowMissingColumns=True)
        flag_exprs = [
            f"file_pos >= {name}_from AND file_pos <= {name}_to AS {name}"
            for name in holdouts
        ]
        return joined.selectExpr(*self._ratings.columns, *flag_exprs)

    def _early_and_late(self) -> tuple[DataFrame, DataFrame]:
        """Split the ratings into a small set of candidates for each user's first ``n`` (early) and the rest (late).

        A user's ``n``-th rating in any sample is an upper bound on the position of their ``n``-th in the full table. A
        small sample therefore prunes nearly all ratings of heavy users without ever excluding one of their first ``n``.
        """
        rows_per_user = (
            BLOCK_ROWS.of(self._ratings.sparkSession) // _HEAVY_USERS_PER_BLOCK
        )
        sample = self._ratings.filter(
            xxhash64(*FILE_ORDER) % max(1, rows_per_user // max(1, self._n)) == 0
        )
        bounds = (
            self._first_among(sample)
            .filter(col("rank") == self._n)
            .selectExpr("user_id", "file_pos AS _bound")
        )
        with_bounds = self._ratings.join(materialize(bounds), "user_id", "left")
        is_late = expr(
            "user_id IS NULL OR file_pos IS NULL OR coalesce(file_pos > _bound, false)"
        )
        return with_bounds.filter(~is_late).drop("_bound"), with_bounds.filter(
            is_late
        ).drop("_bound")

    def _first_among(self, ratings: DataFrame) -> DataFrame:
        return top_k_per_group(
            ratings.select("user_id", "file_pos").dropna(),
            ["user_id"],
            FILE_ORDER,
            self._n,
        )

    def _by_user(self, ratings: DataFrame) -> DataFrame:
        return repartition_if_large(ratings, self._n_rows, "user_id")


def _validate_fold_count(k: int) -> None:
    if k < 2:
        raise ValueError(f"There must be at least two folds, got {k}")


@dataclass(frozen=True)
class EvaluationSplits:
    """K-fold and per-user holdout splits, encoded as a bitmask on a single copy of the ratings.

    Bit ``i`` of ``tested_in`` is set if the row is in the test set of split ``names[i]``, and clear if it is in the
    training set. Statistics for all splits can then be computed in one pass with bitwise aggregates, instead of
    scanning a separate copy for each split.
    """

    rows: DataFrame
    names: list[str]

    @classmethod
    def of(cls, ratings: DataFrame, k: int = N_FOLDS) -> EvaluationSplits:
        """Build the splits for ``k`` folds and the standard holdouts."""
        holdouts = {f"holdout_{name}": span for name, span in HOLDOUT_RANGES.items()}
        if k + len(holdouts) > _MAX_SPLITS:
            raise ValueError(
                f"At most {_MAX_SPLITS - len(holdouts)} folds are supported, got {k}"
            )
        marker = _FirstRatingsMarker(
            ratings, max(stop for _, stop in holdouts.values())
        )
        folds, marked = run_concurrently(
            ratings.sparkSession,
            [
                lambda: build_fold_conditions(ratings, k),
                lambda: marker.marked(marker.ranked(), holdouts),
            ],
        )
        conditions = {f"fold_{fold}": is_test for fold, is_test in folds.items()} | {
            name: col(name) for name in holdouts
        }
        tested_in = sum(
            when(is_test, 1 << bit).otherwise(0).cast("long")
            for bit, is_test in enumerate(conditions.values())
        )
        return cls(
            marked.select(*ratings.columns, tested_in.alias("tested_in")),
            list(conditions),
        )

    def side(self, split_name: str, side: str) -> DataFrame:
        """Return the ``train`` or ``test`` rows of one split."""
        return self.rows.filter(
            f"getbit(tested_in, {self.names.index(split_name)}) = {SPLIT_NAMES.index(side)}"
        )

    def _per_split(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every split, adding its ``split_name`` and ``bit``."""
        return df.select("*", posexplode(lit(self.names)).alias("bit", "split_name"))

    def sizes(self) -> DataFrame:
        """Return the row count, distinct users, distinct movies and rating sum of every train and test set."""

        def aggregate_membership(key: str, *agg_exprs: str) -> DataFrame:
            """Compute ``agg_exprs`` per ``key``, with bitmasks of the test and train sets that the key appears in."""
            mask_exprs = ["bit_or(tested_in) AS test", "bit_or(~tested_in) AS train"]
            return (
                self.rows.dropna(subset=key)
                .groupBy(key)
                .agg(*map(expr, [*mask_exprs, *agg_exprs]))
                .drop(key)
            )

        # A placeholder row with every bit set keeps empty train and test sets in the result.
        membership = self._one_row().selectExpr("-1 AS test", "-1 AS train")
        for key_membership in (
            aggregate_membership(
                "tested_in", "count(*) AS n_rows", "sum(rating) AS rating_sum"
            ),
            aggregate_membership("user_id", "1 AS n_users"),
            aggregate_membership("movie_id", "1 AS n_movies"),
        ):
            membership = membership.unionByName(
                key_membership, allowMissingColumns=True
            )
        metrics = ["n_rows", "n_users", "n_movies", "rating_sum"]
        sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
        by_side = (
            membership.groupBy(*SPLIT_NAMES)
            .agg(*sums)
            .unpivot(metrics, list(SPLIT_NAMES), "side", "splits")
        )
        return (
            self._per_split(by_side)
            .filter("getbit(splits, bit) = 1")
            .groupBy("split_name", "side")
            .agg(*sums)
        )

    def audit(self) -> DataFrame:
        """Count each split's valid test ratings that have a cold-start user or movie, or a pair leaked into training."""
        bits = range(len(self.names))
        test_counts = [
            expr(f"sum(getbit(tested_in, {bit})) AS tests_{bit}") for bit in bits
        ]
        by_pair = self.rows.filter(is_valid()).groupBy("user_id", "movie_id")
        pairs = materialize(
            by_pair.agg(expr("bit_and(tested_in) AS new_pair"), *test_counts)
        )
        # A pair, user or movie is new to a split if all its ratings are in the test set. Few users and movies ever are.
        cold_users, cold_movies = materialize_all(
            pairs.groupBy("user_id")
            .agg(expr("bit_and(new_pair) AS new_user"))
            .filter("new_user != 0"),
            pairs.groupBy("movie_id")
            .agg(expr("bit_and(new_pair) AS new_movie"))
            .filter("new_movie != 0"),
        )
        counts_by_mask = (
            pairs.join(cold_users, "user_id", "left")
            .join(cold_movies, "movie_id", "left")
            .fillna(0, ["new_user", "new_movie"])
            .groupBy("new_pair", "new_user", "new_movie")
            .agg(array(*(F.sum(f"tests_{bit}") for bit in bits)).alias("tests"))
            .unionByName(self._one_row(), allowMissingColumns=True)
        )
        # For each metric, a bitmask of the splits in which a pair's test ratings count towards it.
        metric_masks = {
            "n_test": "-1",
            "n_cold_user": "new_user",
            "n_cold_movie": "new_movie",
            "n_scorable": "~(new_user | new_movie)",
            "n_leaked": "~new_pair",
        }
        counts = [
            f"coalesce(sum(tests[bit] * getbit({mask}, bit)), 0) AS {name}"
            for name, mask in metric_masks.items()
        ]
        return (
            self._per_split(counts_by_mask)
            .groupBy("split_name")
            .agg(*map(expr, counts))
        )

    def _one_row(self) -> DataFrame:
        return self.rows.sparkSession.range(1, numPartitions=1).drop("id")
