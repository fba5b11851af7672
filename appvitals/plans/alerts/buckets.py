"""The monitored time series: each service's metrics per time bucket, by source and by OS."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import action_counts, has_user, sum_counters
from appvitals.functions.periods import DAY, EPOCH, QUARTER_HOUR, time_bucket
from appvitals.operators.slices import repartition_by_user, unpivot_columns

SPLITS = ("source", "os")
SERIES = ("service", "split", "category")
COUNTERS = ("views", "likes", "messages")


def bucket_activity(
    actions: DataFrame,
    splits: Sequence[str] = SPLITS,
    width: timedelta = QUARTER_HOUR,
    origin: datetime = EPOCH,
) -> DataFrame:
    """Count views, likes and messages by service, time bucket, split columns and user."""
    bucket = time_bucket("time", width, origin).alias("bucket_start")
    return actions.groupBy("service", bucket, *splits, "user_id").agg(*action_counts())


def bucket_totals(
    activity: DataFrame, splits: Sequence[str] = SPLITS, first_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `users`, `views`, `likes` and `messages` per series and non-empty bucket.

    One row per user is flagged in each bucket and category. This makes distinct user counts
    additive, so only the aggregates are exploded per split. The `first_by` columns subdivide a
    bucket; each user is counted only in their first subgroup, in ascending order.
    """

    def is_first_user_row(split: str) -> Column:
        user_window = Window.partitionBy("bucket_start", "user_id", "service", split)
        return has_user() & (
            F.row_number().over(user_window.orderBy(*first_by, *splits)) == 1
        )

    user_flags = {f"users_by_{split}": is_first_user_row(split) for split in splits}
    partial_totals = (
        repartition_by_user(activity, "bucket_start")
        .withColumns(user_flags)
        .groupBy("service", "bucket_start", *splits, *first_by)
        .agg(
            *sum_counters(*COUNTERS),
            *[F.count_if(flag).alias(flag) for flag in user_flags],
        )
    )
    users = F.coalesce(
        *[F.when(F.col("split") == s, F.col(f"users_by_{s}")) for s in splits]
    )
    return (
        explode_categories(partial_totals, splits)
        .groupBy(*SERIES, "bucket_start", *first_by)
        .agg(F.sum(users).alias("users"), *sum_counters(*COUNTERS))
    )


def quarter_hours(actions: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Compute `bucket_totals` from raw actions, using clock-aligned 15-minute buckets."""
    return bucket_totals(bucket_activity(actions, splits), splits)


def explode_categories(df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Unpivot the split columns into `split` and `category`, dropping null categories."""
    unpivoted = df.select("*", unpivot_columns(splits, "split", "category"))
    return unpivoted.where(F.col("category").isNotNull())


def fill_missing_buckets(buckets: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Zero-fill the missing 15-minute buckets of each day on which a series has data."""
    entry = F.struct("bucket_start", F.struct(*counters))
    daily_buckets = buckets.groupBy(
        *SERIES, time_bucket("bucket_start", DAY).alias("midnight")
    ).agg(F.map_from_entries(F.collect_list(entry)).alias("found"))
    midnight = F.col("midnight")
    bucket_starts = F.sequence(
        midnight, midnight + (DAY - QUARTER_HOUR), F.lit(QUARTER_HOUR)
    )
    counts = F.try_element_at("found", "bucket_start")
    return daily_buckets.withColumn("bucket_start", F.explode(bucket_starts)).select(
        *SERIES,
        "bucket_start",
        *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in counters],
    )
