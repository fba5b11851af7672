"""Approximate distinct user counts using theta sketches, which avoid shuffling user IDs.

A sketch keeps the 16,384 smallest user ID hashes (at most 128 KiB). It is exact up to that many
users and has a standard error of 0.8% above that. Results do not depend on row order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import explode_platforms, has_user, is_feed, is_message
from appvitals.functions.periods import truncate_to_period
from appvitals.plans.audience.dashboards import TRAILING_DAYS
from appvitals.sources.warehouse import TableSpec

_LG_CONFIG_K = 14

DAILY_SKETCHES = TableSpec(
    "audience_sketches",
    "platform string, event_date date, sketch binary",
    partition_by=("event_date",),
    summary=True,
)


def build_daily_sketches(actions: DataFrame) -> DataFrame:
    """Build one theta sketch of active users per platform and day."""
    return (
        actions.where(has_user())
        .withColumn("platform", explode_platforms())
        .groupBy("platform", "event_date")
        .agg(F.theta_sketch_agg("user_id", _LG_CONFIG_K).alias("sketch"))
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct users in each trailing window for every row of `build_daily_sketches`."""
    age_days = F.col("age")

    def estimate_users(days: int) -> Column:
        merged_sketch = F.theta_union_agg(
            F.when(age_days < days, F.col("sketch")), _LG_CONFIG_K
        )
        return F.theta_sketch_estimate(merged_sketch)

    return (
        sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(window_days.values())))))
        )
        .groupBy("platform", (F.col("event_date") + age_days).alias("event_date"))
        .agg(
            F.min(age_days).alias("age"),
            *[estimate_users(days).alias(name) for name, days in window_days.items()]
        )
        .where(age_days == 0)
        .drop("age")
    )


def estimate_weekly_overlap(actions: DataFrame) -> DataFrame:
    """Estimate users of each service, either service and both, per week and country."""
    feed_sketch, messenger_sketch = (
        F.theta_sketch_agg(F.when(service_filter, F.col("user_id")), _LG_CONFIG_K)
        for service_filter in (is_feed(), is_message())
    )
    audience_sketches = {
        "feed_users": feed_sketch,
        "message_users": messenger_sketch,
        "any_users": F.theta_union(feed_sketch, messenger_sketch, _LG_CONFIG_K),
        "both_users": F.theta_intersection(feed_sketch, messenger_sketch),
    }
    return (
        actions.where(has_user())
        .groupBy(truncate_to_period("event_date", "week").alias("period"), "country")
        .agg(
            *[
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in audience_sketches.items()
            ]
        )
    )
