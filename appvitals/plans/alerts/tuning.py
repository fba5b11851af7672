"""Backtests for tuning the alert rule: episodes, parameter sweeps and the impact of late data."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.fences import distance_outside_fences, is_outlier
from appvitals.functions.periods import QUARTER_HOUR, time_bucket, seconds_between
from appvitals.operators.history import with_fences, with_history
from appvitals.operators.slices import explode_slices
from appvitals.plans.alerts.buckets import SERIES, SPLITS, explode_categories
from appvitals.plans.alerts.rule import HISTORY_LENGTH


def get_users_with_history(
    buckets: DataFrame, length: int = HISTORY_LENGTH, step: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return `users` and `users_history` for each series from its 15-minute totals."""
    values = {"users": F.col("users")}
    return with_history(
        buckets, SERIES, "bucket_start", values, step=step, length=length
    )


def group_alert_episodes(buckets: DataFrame) -> DataFrame:
    """Group consecutive active-user alerts with the same direction into one row per episode."""
    users = F.col("users")
    bucket_start = F.col("bucket_start")
    alerts = (
        with_fences(get_users_with_history(buckets), "users_history")
        .where(is_outlier(users))
        .withColumn(
            "direction", F.when(users < F.col("lower_fence"), "down").otherwise("up")
        )
    )
    # Gaps and islands: bucket start minus (row number * bucket width) is constant in an episode.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES, "direction").orderBy(bucket_start)
    )
    return (
        alerts.withColumn("run", bucket_start - F.lit(QUARTER_HOUR) * row_number)
        .groupBy(*SERIES, "direction", "run")
        .agg(
            F.min(bucket_start).alias("started_at"),
            (F.max(bucket_start) + QUARTER_HOUR).alias("ended_at"),
            F.count("*").alias("buckets"),
            F.max(distance_outside_fences(users)).alias("max_excess"),
        )
        .select(*SERIES, "started_at", "ended_at", "direction", "buckets", "max_excess")
    )


def sweep_alert_rules(
    buckets: DataFrame, lengths: Sequence[int], factors: Sequence[float]
) -> DataFrame:
    """Count tested buckets and alerts per series, history length and IQR factor.

    A bucket counts as tested if it or its history has any active users.
    """
    param_grid = explode_slices(
        [
            {"history_length": F.lit(length), "factor": F.lit(float(factor))}
            for length, factor in product(lengths, factors)
        ]
    )
    users = F.col("users")
    length = F.col("history_length")
    history = F.slice("users_history", -length, length)
    buckets_with_params = get_users_with_history(buckets, max(lengths)).select(
        "*", param_grid
    )
    return (
        with_fences(buckets_with_params, history, F.col("factor"))
        .groupBy(*SERIES, "history_length", "factor")
        .agg(
            F.count_if(users + F.array_max(history) > 0).alias("tested"),
            F.count_if(users < F.col("lower_fence")).alias("alerts_down"),
            F.count_if(users > F.col("upper_fence")).alias("alerts_up"),
        )
    )


def find_alerts_changed_by_late_rows(
    actions: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Find buckets whose row-count alert status differs between bucket close and complete data."""
    bucket = time_bucket("time")
    # Delay, in buckets, until the first run that saw the row. Beyond HISTORY_LENGTH, no run saw it.
    arrival_delay = (
        F.ceil(seconds_between(bucket, "loaded_at") / QUARTER_HOUR.total_seconds()) - 1
    )
    clamped_delay = F.least(
        F.greatest(arrival_delay, F.lit(0)), F.lit(HISTORY_LENGTH + 1)
    )
    arrival_counts = actions.groupBy(
        "service",
        *splits,
        bucket.alias("bucket_start"),
        clamped_delay.alias("first_seen"),
    ).count()
    counts = {
        "live_value": F.when(F.col("first_seen") <= F.col("lag"), F.col("count")),
        "final_value": F.col("count"),
    }
    series = with_history(
        explode_categories(arrival_counts, splits),
        SERIES,
        "bucket_start",
        counts,
        step=QUARTER_HOUR,
        length=HISTORY_LENGTH,
    )
    for name in counts:
        series_with_fences = with_fences(series, f"{name}_history")
        series = series_with_fences.withColumn(
            f"{name}_alerts", is_outlier(F.col(name))
        )
    is_live_alert = F.col("live_value_alerts")
    is_final_alert = F.col("final_value_alerts")
    outcome = F.when(is_live_alert, "false_alert").otherwise("missed").alias("outcome")
    return series.where(is_live_alert != is_final_alert).select(
        *SERIES, "bucket_start", outcome, *counts
    )
