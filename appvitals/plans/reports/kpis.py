"""Daily KPIs for the feed, the messenger and the whole app."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ANDROID,
    IOS,
    action_counts,
    ctr_percent,
    feed_counts,
    has_user,
    is_feed,
    relative_change,
    rounded_ctr_percent,
    sum_counters,
)

FEED_METRICS = ("users_feed", "views", "likes", "ctr", "lpu")
MESSENGER_METRICS = ("users_msg", "messages", "mpu")
AUDIENCE_METRICS = ("users", "users_ios", "users_android")


def compute_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute daily `dau`, `views`, `likes` and rounded `ctr`. Signed-out events are included."""
    return (
        feed.groupBy("event_date")
        .agg(F.count_distinct("user_id").alias("dau"), *feed_counts())
        .withColumn("ctr", rounded_ctr_percent())
    )


def daily_counts(actions: DataFrame) -> DataFrame:
    """Compute five exact user counts and three action counts per day, for signed-in users only.

    Events are pre-aggregated to one row per user and day, so no distinct counts are needed.
    """
    return aggregate_user_days(actions).groupBy("event_date").agg(*daily_count_aggs())


def aggregate_user_days(actions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the inputs to `daily_count_aggs`, plus `extra_aggs`, per signed-in user and day."""
    return (
        actions.where(has_user())
        .groupBy("event_date", "user_id")
        .agg(
            *action_counts(),
            F.bool_or(is_feed()).alias("in_feed"),
            F.bool_or(F.col("os") == IOS).alias("on_ios"),
            F.bool_or(F.col("os") == ANDROID).alias("on_android"),
            *extra_aggs,
        )
    )


def daily_count_aggs() -> list[Column]:
    """Return the aggregate expressions that roll `aggregate_user_days` up to `daily_counts`."""
    return [
        F.count("*").alias("users"),
        F.count_if("on_ios").alias("users_ios"),
        F.count_if("on_android").alias("users_android"),
        F.count_if("in_feed").alias("users_feed"),
        F.count_if(F.col("messages") > 0).alias("users_msg"),
        *sum_counters("views", "likes", "messages"),
    ]


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add `events`, `ctr` as a percentage, and likes, views and messages per user."""
    return counts.withColumns(
        {
            "events": F.col("views") + F.col("likes") + F.col("messages"),
            "ctr": ctr_percent(),
            "lpu": F.try_divide("likes", "users_feed"),
            "vpu": F.try_divide("views", "users_feed"),
            "mpu": F.try_divide("messages", "users_msg"),
        }
    )


def compute_daily_kpis(actions: DataFrame) -> DataFrame:
    """Compute all counts and ratios for each day that has signed-in users."""
    return with_ratios(daily_counts(actions))


def compute_kpi_changes(kpis: DataFrame) -> DataFrame:
    """Return each metric's daily value and changes, omitting days when its service had no users."""
    metrics = (*FEED_METRICS, *MESSENGER_METRICS, *AUDIENCE_METRICS)
    flagged = kpis.withColumns(
        {"no_feed": F.col("users_feed") == 0, "no_messages": F.col("users_msg") == 0}
    )
    is_service_inactive = (F.col("no_feed") & F.col("metric").isin(*FEED_METRICS)) | (
        F.col("no_messages") & F.col("metric").isin(*MESSENGER_METRICS)
    )
    metric_values = flagged.unpivot(
        ["event_date", "no_feed", "no_messages"], metrics, "metric", "metric_value"
    )
    return with_changes(
        metric_values.where(~is_service_inactive).drop("no_feed", "no_messages"),
        ["metric"],
    )


def with_changes(metric_values: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add `dod` and `wow`: the relative change of `metric_value` over one and seven days.

    The baseline is looked up by date rather than by row offset, so a missing day yields null
    instead of a comparison with the wrong day.
    """
    date_window = Window.partitionBy(*series_keys).orderBy(F.unix_date("event_date"))
    value = F.col("metric_value")
    return metric_values.withColumns(
        {
            name: relative_change(
                value, F.max(value).over(date_window.rangeBetween(-lag_days, -lag_days))
            )
            for name, lag_days in (("dod", 1), ("wow", 7))
        }
    )
