"""Aggregations for the audience dashboards. All user counts are exact."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ctr_percent,
    explode_services,
    feed_counts,
    has_user,
    is_feed,
    is_message,
    sum_if,
    sum_counters,
)
from appvitals.functions.periods import (
    DAY,
    QUARTER_HOUR,
    as_utc,
    before_date,
    time_bucket,
    in_time_range,
    explode_range,
    timestamp_literal,
    truncate_to_period,
)
from appvitals.operators.slices import explode_slices, repartition_by_user

# Trailing window length, in days, for each active-user metric.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def compute_overview(feed: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Compute users, views, likes and CTR per `grain` and `period`."""
    user_days = feed.groupBy("event_date", "user_id").agg(*feed_counts())
    user_periods = repartition_by_user(user_days).select("*", _explode_periods(grains))
    return _aggregate_audience_metrics(user_periods, ["grain", "period"])


def compute_breakdown(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute monthly users, views, likes and CTR for every subset of the dimensions."""
    month = truncate_to_period("event_date", "month").alias("period")
    user_months = feed.groupBy(month, "user_id", *dimensions).agg(*feed_counts())
    grouping_sets = [
        {
            "grouped_by": F.lit(",".join(subset) or "total"),
            **{name: F.when(F.lit(name in subset), F.col(name)) for name in dimensions},
        }
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    # Unlike `cube`, exploding after the repartition avoids shuffling each user's expanded rows.
    user_slices = repartition_by_user(user_months, "period").select(
        "period", "user_id", "views", "likes", explode_slices(grouping_sets)
    )
    return _aggregate_audience_metrics(
        user_slices, ["period", "grouped_by", *dimensions]
    )


def compute_intraday_metrics(
    feed: DataFrame, now: datetime, width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute feed metrics and cumulative users for each bucket started since midnight UTC."""
    now = as_utc(now)
    midnight = as_utc(datetime.combine(now.date(), time.min))
    bucket = F.col("bucket_start")
    bucket_metrics = (
        feed.where(in_time_range(midnight, now))
        .groupBy("user_id", time_bucket("time", width, midnight).alias("bucket_start"))
        .agg(*feed_counts())
        .withColumn(
            "first", bucket == F.min(bucket).over(Window.partitionBy("user_id"))
        )
        .groupBy("bucket_start")
        .agg(
            F.count("user_id").alias("users"),
            F.count_if(has_user() & F.col("first")).alias("arrivals"),
            *sum_counters("views", "likes"),
        )
    )
    bucket_starts = F.sequence(
        timestamp_literal(midnight), timestamp_literal(now), F.lit(width)
    )
    time_spine = feed.sparkSession.range(1).select(
        F.explode(bucket_starts).alias("bucket_start")
    )
    cumulative_users = F.sum("arrivals").over(
        Window.partitionBy(F.to_date(bucket)).orderBy(bucket)
    )
    return (
        time_spine.where(bucket < timestamp_literal(now))
        .join(bucket_metrics, "bucket_start", "left")
        .fillna(0)
        .select(
            bucket, "users", cumulative_users.alias("users_so_far"), "views", "likes"
        )
        .withColumn("ctr", ctr_percent())
    )


def compute_service_overlap(actions: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Count users of the feed only, the messenger only and both services per period."""
    user_days = (
        actions.where(has_user()).select("service", "event_date", "user_id").distinct()
    )
    used_feed = F.bool_or(is_feed())
    used_messenger = F.bool_or(is_message())
    segment = (
        F.when(~used_messenger, "feed_only")
        .when(~used_feed, "messenger_only")
        .otherwise("both")
    )
    total_users = F.sum("users").over(Window.partitionBy("grain", "period"))
    return (
        repartition_by_user(user_days)
        .select("*", _explode_periods(grains))
        .groupBy("grain", "period", "user_id")
        .agg(segment.alias("segment"))
        .groupBy("grain", "period", "segment")
        .agg(F.count("*").alias("users"))
        .withColumn("share", F.col("users") / total_users)
    )


def count_rolling_active_users(
    actions: DataFrame, run_date: date, window_days: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Count distinct users in each trailing window, per service and complete day.

    On any date, a user is counted only through their most recent active day, so each active day
    defines an interval that ends before the next one. Identical intervals are aggregated first, and
    only those counts are exploded into the dates they cover.
    """
    event_date = F.col("event_date")
    next_active_date = F.lead(event_date).over(
        Window.partitionBy("user_id", "service").orderBy(event_date)
    )
    interval_end = F.least(
        next_active_date - 1,
        event_date + (max(window_days.values()) - 1),
        F.lit(run_date - DAY),
    )
    interval_counts = (
        actions.where(has_user() & before_date(run_date))
        .select("service", "event_date", "user_id")
        .distinct()
        .transform(repartition_by_user)
        .withColumn("service", explode_services())
        .select("service", event_date.alias("active_on"), interval_end.alias("until"))
        .groupBy("service", "active_on", "until")
        .count()
    )
    days_since_active = F.datediff(event_date, "active_on")
    return (
        interval_counts.withColumn(
            "event_date", explode_range(F.col("active_on"), F.col("until"))
        )
        .groupBy("service", "event_date")
        .agg(
            *[
                sum_if(days_since_active < days, "count").alias(name)
                for name, days in window_days.items()
            ]
        )
    )


def _explode_periods(grains: Sequence[str]) -> Column:
    return explode_slices(
        [
            {"grain": F.lit(g), "period": truncate_to_period("event_date", g)}
            for g in grains
        ]
    )


def _aggregate_audience_metrics(
    user_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        user_metrics.groupBy(*group_cols)
        .agg(
            F.count_distinct("user_id").alias("users"), *sum_counters("views", "likes")
        )
        .withColumn("ctr", ctr_percent())
    )
