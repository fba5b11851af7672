"""Detectors for what the 15-minute rule misses: logging gaps and seasonal, city and user outliers."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.fences import iqr_fences, is_outlier
from appvitals.functions.metrics import explode_platforms, has_user, is_view
from appvitals.functions.periods import (
    DAY,
    QUARTER_HOUR,
    before_date,
    time_bucket,
    timestamp_literal,
    seconds_between,
)
from appvitals.operators.history import with_fences, with_history
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.plans.alerts.rule import HISTORY_LENGTH
from appvitals.plans.alerts.tuning import get_users_with_history


def seasonal_outliers(
    buckets: DataFrame, closed_until: datetime, lookback_days: int = 14
) -> DataFrame:
    """Return closed buckets whose active user count is an outlier for that time of day."""
    is_closed = F.col("bucket_start") <= timestamp_literal(closed_until - QUARTER_HOUR)
    return (
        with_fences(
            get_users_with_history(buckets, length=lookback_days, step=DAY),
            "users_history",
        )
        .where(is_closed & (F.col("usual") > 0) & is_outlier(F.col("users")))
        .drop("users_history")
    )


def find_logging_gaps(
    actions: DataFrame, now: datetime, min_gap: timedelta
) -> DataFrame:
    """Find event gaps of at least `min_gap` before `now`, for each service and its platforms.

    Events are bucketed by `min_gap`. No qualifying gap fits inside one bucket, so only each
    bucket's first and last timestamps are compared. Their number is bounded by the time range,
    regardless of event volume.
    """
    bucket_bounds = (
        actions.where(F.col("time") < timestamp_literal(now))
        .withColumn("platform", explode_platforms())
        .groupBy("service", "platform", time_bucket("time", min_gap))
        .agg(F.min("time").alias("first_time"), F.max("time").alias("silent_from"))
    )
    platform_window = Window.partitionBy("service", "platform").orderBy("first_time")
    gap_seconds = seconds_between("silent_from", "silent_to")
    return (
        bucket_bounds.withColumn(
            "silent_to",
            F.coalesce(
                F.lead("first_time").over(platform_window), timestamp_literal(now)
            ),
        )
        .where(gap_seconds >= min_gap.total_seconds())
        .select(
            "service",
            "platform",
            "silent_from",
            "silent_to",
            F.floor(gap_seconds).alias("silent_seconds"),
            (F.col("silent_to") == timestamp_literal(now)).alias("ongoing"),
        )
    )


def city_outliers(actions: DataFrame, run_date: date) -> DataFrame:
    """Return complete days on which a city's active users fall outside its trailing IQR fences."""
    city_key = ["country", "city"]
    daily_users = (
        actions.where(before_date(run_date) & has_user() & F.col("city").isNotNull())
        .groupBy(*city_key, "event_date")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    users = F.col("users")
    city_history = with_history(
        daily_users,
        city_key,
        "event_date",
        {"users": users},
        step=DAY,
        length=HISTORY_LENGTH,
    )
    city_fences = with_fences(
        city_history.where(before_date(run_date)), "users_history"
    )
    return city_fences.where(is_outlier(users)).drop("users_history", "usual")


def heavy_viewers(feed: DataFrame) -> DataFrame:
    """Return users whose daily view count exceeds the upper IQR fence of that day's viewers."""
    user_views = materialize(
        feed.where(has_user() & is_view())
        .groupBy("event_date", "user_id")
        .agg(F.count("*").alias("views"))
    )
    # A day with n views has at most sqrt(2n) distinct view counts, so its histogram is small.
    quartiles = F.percentile("views", [0.25, 0.75], F.col("count"))
    daily_stats = (
        user_views.groupBy("event_date", "views")
        .count()
        .groupBy("event_date")
        .agg(
            iqr_fences(quartiles[0], quartiles[1])["upper_fence"].alias("upper_fence"),
            F.sum(F.col("views") * F.col("count")).alias("all_views"),
        )
    )
    return (
        user_views.join(broadcast_if_small(daily_stats), "event_date")
        .where(F.col("views") > F.col("upper_fence"))
        .withColumn("view_share", F.col("views") / F.col("all_views"))
        .drop("all_views")
    )
