"""Incremental metrics for the ratings stream.

Each batch is aggregated to sums, minima or sets and merged into a persistent table, so late ratings update the correct
group and skewed users are pre-aggregated before any shuffle. Event-time jobs use only *on-time* ratings: those whose
event time is within one day of their arrival time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    unix_seconds,
)

from reelrank.functions.aggregates import rating_count_and_sum, mean_rating, sum_columns
from reelrank.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to_interval,
    utc_date,
)
from reelrank.functions.ratings import is_within_time_tolerance, is_valid
from reelrank.model.factors import load_model
from reelrank.operators.catalog import explode_movie_genres
from reelrank.operators.ranking import top_k_per_group
from reelrank.sources.storage import materialize, scratch_scope
from reelrank.streaming.merged_table import MergeFunction
from reelrank.streaming.routes import COMBINED, RATINGS
from reelrank.streaming.runner import FeedConfig, StreamRun


def stream_hourly_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Track the count and mean of on-time ratings per genre and hour. Other valid ones go to ``untimely_ratings``."""

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        hour = floor_to_interval(col("unix_timestamp"), SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        movie_totals = batch_df.groupBy("movie_id", hour).agg(*rating_count_and_sum())
        hourly_totals.apply(
            movie_totals.join(explode_movie_genres(run.tables.catalog), "movie_id"),
            batch_id,
        )

    with StreamRun(spark, data_dir, output_dir, feed) as run:
        schema = "genre string, hour_start long, n_ratings long, total long"
        hourly_totals = run.table(
            "hourly_ratings", schema, _make_sum_merge("genre", "hour_start")
        )
        ratings = run.rows(RATINGS, "msg_offset", "msg_time").filter(is_valid())
        run.for_each_batch(
            ratings.filter(is_within_time_tolerance()),
            "hourly_ratings",
            update_hourly_totals,
        )
        run.append(ratings.filter(~is_within_time_tolerance()), "untimely_ratings")
    return hourly_totals.read().select(
        "genre", "hour_start", "n_ratings", mean_rating()
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    period: int = SECONDS_PER_DAY,
    step: int = 6 * SECONDS_PER_HOUR,
    k: int = 10,
) -> DataFrame:
    """Rank the top ``k`` movies by distinct raters in windows of ``period`` seconds, sliding every ``step`` seconds.

    User-movie pairs are stored in time slots of ``step`` seconds. Each batch looks up its pairs in nearby slots and
    increments the stored counts only for raters who are new to a window.
    """
    if step <= 0 or period <= 0 or period % step:
        raise ValueError(
            f"period must be a positive multiple of step, got {period} and {step}"
        )
    window_overlap = period - step

    def distinct_by_slot(df: DataFrame) -> DataFrame:
        # Sort by slot so that scans can skip older slots.
        return df.distinct().sortWithinPartitions("slot")

    def explode_windows(df: DataFrame) -> DataFrame:
        window_starts = sequence(col("slot") - window_overlap, col("slot"), lit(step))
        return df.select(
            explode(window_starts).alias("period_start"), "movie_id", "user_id"
        )

    def update_rater_counts(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            incoming = materialize(batch_df.distinct())
            min_slot, max_slot = incoming.agg(
                F.min("slot") - window_overlap, F.max("slot") + window_overlap
            ).first()
            raters_in_range = raters.read().filter(
                col("slot").between(min_slot, max_slot)
            )
            existing = raters_in_range.join(
                incoming, ["movie_id", "user_id"], "left_semi"
            )
            # Commit the counts first. Once the raters are stored, a replayed batch would find no new raters to count.
            counts.apply(
                explode_windows(incoming)
                .subtract(explode_windows(existing))
                .withColumn("n_users", lit(1)),
                batch_id,
            )
            raters.apply(incoming, batch_id)

    with StreamRun(spark, data_dir, output_dir, feed) as run:
        raters = run.table(
            "raters", "slot long, movie_id long, user_id long", distinct_by_slot
        )
        schema = "period_start long, movie_id long, n_users long"
        counts = run.table(
            "rater_counts", schema, _make_sum_merge("period_start", "movie_id")
        )
        slot = floor_to_interval(col("unix_timestamp"), step).alias("slot")
        run.for_each_batch(
            _read_on_time_ratings(run).select(slot, "movie_id", "user_id"),
            "trending_movies",
            update_rater_counts,
        )
    top_movies = top_k_per_group(
        counts.read(), ["period_start"], [desc("n_users"), "movie_id"], k
    )
    return top_movies.select("period_start", "rank", "movie_id", "n_users")


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    gap: int = 1800,
) -> DataFrame:
    """Sessionize each user's on-time ratings. A session ends after more than ``gap`` seconds of inactivity."""
    with StreamRun(spark, data_dir, output_dir, feed) as run:
        event_spans = _read_on_time_ratings(run).selectExpr(
            "user_id",
            "unix_timestamp AS first_time",
            "unix_timestamp AS last_time",
            "1L AS n_ratings",
            "bigint(rating) AS total",
        )
        sessions = run.table(
            "rating_sessions", event_spans.schema, partial(join_sessions, gap=gap)
        )
        run.for_each_batch(event_spans, "rating_sessions", sessions.apply)
    return sessions.read().select(
        "user_id", "first_time", "last_time", "n_ratings", mean_rating()
    )


def join_sessions(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each user's time spans that overlap or are at most ``gap`` seconds apart.

    Spans that start in the same bucket of ``gap + 1`` seconds always share a session, so they are pre-aggregated.
    The window function then processes at most one row per user and bucket, however many ratings the user has.
    """
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    session_aggs = bounds + sum_columns("n_ratings", "total")
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    idle_seconds = col("first_time") - F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("user_id", floor_to_interval(col("first_time"), gap + 1))
        .agg(*session_aggs)
        .withColumn("after_pause", idle_seconds > gap)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def stream_model_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid ratings as they arrive, and track the saved model's RMSE and cold-start counts per UTC day."""
    model = load_model(spark, model_dir or data_dir)
    count_conditions = {
        "n_ratings": "true",
        "n_cold_user": "cold_user",
        "n_cold_movie": "cold_movie",
        "n_scored": "prediction IS NOT NULL",
    }

    def update_drift_metrics(batch_df: DataFrame, batch_id: int) -> None:
        count_aggs = [
            expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in count_conditions.items()
        ]
        squared_error = expr(
            "sum(count * pow(rating - prediction, 2)) AS squared_error"
        )
        with scratch_scope(spark):
            rating_counts = materialize(batch_df.groupBy(batch_df.columns).count())
            # For a small batch, filter to its users' vectors during the scan; the outer join would shuffle all of them.
            scored = model.for_users(rating_counts).score(rating_counts)
            daily_metrics.apply(
                scored.groupBy("arrival_day").agg(*count_aggs, squared_error), batch_id
            )

    with StreamRun(spark, data_dir, output_dir, feed) as run:
        schema = f"arrival_day date, {', '.join(f'{name} long' for name in count_conditions)}, squared_error double"
        daily_metrics = run.table("model_drift", schema, _make_sum_merge("arrival_day"))
        arrival_day = utc_date(unix_seconds("msg_time")).alias("arrival_day")
        ratings = (
            run.rows(RATINGS, "msg_time")
            .filter(is_valid())
            .select(arrival_day, "user_id", "movie_id", "rating")
        )
        run.for_each_batch(ratings, "model_drift", update_drift_metrics)
    return daily_metrics.read().selectExpr(
        "arrival_day",
        *count_conditions,
        "sqrt(try_divide(squared_error, n_scored)) AS rmse",
    )


def stream_topic_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Reconcile the ratings topic with the combined topic to find ratings that appear in only one.

    Both topics are aggregated into one row per rating, so messages match however far apart they arrive, and duplicates
    on both sides are counted without the fan-out of a join.
    """
    key_cols = RATINGS.schema.names

    def merge_occurrences(occurrences: DataFrame) -> DataFrame:
        first_arrivals = [
            F.min(name).alias(name) for name in ("plain_time", "combined_time")
        ]
        return occurrences.groupBy(key_cols).agg(
            *sum_columns("n_plain", "n_combined"), *first_arrivals
        )

    with StreamRun(spark, data_dir, output_dir, feed) as run:
        plain_messages = run.messages(RATINGS).withColumn("plain", lit(True))
        combined_messages = run.messages(COMBINED).withColumn("plain", lit(False))
        occurrences = (
            RATINGS.decode(plain_messages.union(combined_messages), "plain", "msg_time")
            .dropna(subset=key_cols)
            .selectExpr(
                *key_cols,
                "bigint(plain) AS n_plain",
                "bigint(NOT plain) AS n_combined",
                "if(plain, unix_seconds(msg_time), NULL) AS plain_time",
                "if(plain, NULL, unix_seconds(msg_time)) AS combined_time",
            )
        )
        reconciliation = run.table(
            "topic_reconciliation", occurrences.schema, merge_occurrences
        )
        run.for_each_batch(occurrences, "topic_reconciliation", reconciliation.apply)
    return reconciliation.read().selectExpr(
        *key_cols,
        "n_plain",
        "n_combined",
        "CASE WHEN n_combined = 0 THEN 'plain_only' WHEN n_plain = 0 THEN 'combined_only' ELSE 'both' END AS status",
        "combined_time - plain_time AS lag_seconds",
    )


def _read_on_time_ratings(run: StreamRun) -> DataFrame:
    return run.rows(RATINGS, "msg_time").filter(is_valid() & is_within_time_tolerance())


def _make_sum_merge(*key: str) -> MergeFunction:
    """Return a merge function that groups by ``key`` and sums all other columns."""
    return lambda df: df.groupBy(*key).agg(
        *sum_columns(*(name for name in df.columns if name not in key))
    )
