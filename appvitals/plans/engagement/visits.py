"""Per-user engagement: sessionization and daily activity quartiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    action_counts,
    has_user,
    is_feed,
    is_message,
    sum_counters,
)
from appvitals.functions.periods import time_bucket
from appvitals.operators.slices import explode_slices

SESSION_GAP = timedelta(minutes=30)


def sessionize(actions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, in which consecutive actions are at most `gap` apart.

    Actions are pre-aggregated per user into time buckets of width `gap`, since a bucket cannot
    span two sessions. This limits skew: even an always-active account has only one row per bucket.
    """
    buckets = (
        actions.where(has_user())
        .groupBy("user_id", time_bucket("time", gap))
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("actions"),
            *action_counts(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    exceeds_gap = F.col("started_at") > F.lag("ended_at").over(user_window) + gap
    return (
        buckets.withColumn("paused", exceeds_gap)
        .withColumn("session", F.count_if("paused").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_counters("actions", "views", "likes", "messages"),
        )
        .drop("session")
    )


def compute_daily_quartiles(actions: DataFrame) -> DataFrame:
    """Compute exact daily quartiles of views and likes per feed user and messages per sender."""
    filters = {"views": is_feed(), "likes": is_feed(), "messages": is_message()}
    metrics = explode_slices(
        [
            {"metric": F.lit(name), "value": F.when(filters[name], F.col(name))}
            for name in filters
        ]
    )
    # Counts summing to n have at most sqrt(2n) distinct values, so the daily histogram is small.
    histogram = (
        actions.where(has_user())
        .groupBy("service", "event_date", "user_id")
        .agg(*action_counts())
        .select("event_date", metrics)
        .where(F.col("value").isNotNull())
        .groupBy("event_date", "metric", "value")
        .count()
    )
    levels = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    quartiles = F.percentile("value", list(levels.values()), F.col("count"))
    return histogram.groupBy("event_date", "metric").agg(
        F.sum("count").alias("users"),
        *[quartiles[index].alias(name) for index, name in enumerate(levels)],
        F.max("value").alias("max_value"),
    )
