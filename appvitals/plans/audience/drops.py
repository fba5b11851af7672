"""Root-cause analysis for drops in active users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import has_user, sum_if
from appvitals.functions.periods import DAY, before_date, explode_range, in_last_days
from appvitals.operators.slices import repartition_by_user, unpivot_columns

WEEK_DAYS = 7
REGULAR_USER_MIN_DAYS = 4


def rank_audience_drops(
    actions: DataFrame, examined_date: date, dimensions: Sequence[str]
) -> DataFrame:
    """Rank dimension values by DAU change from the prior week's mean, largest drop first."""
    is_examined_date = F.col("event_date") == examined_date
    user_counts = (
        actions.where(has_user() & in_last_days(examined_date + DAY, WEEK_DAYS + 1))
        .select("event_date", "user_id", *dimensions)
        .distinct()
        .transform(repartition_by_user, "event_date")
        .select("event_date", "user_id", unpivot_columns(dimensions))
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(F.count_distinct("user_id").alias("count"))
        .groupBy("dimension", "dimension_value")
        .agg(
            sum_if(is_examined_date, "count").alias("users"),
            sum_if(~is_examined_date, "count").alias("week"),
        )
    )
    # Rank on integers so equal drops stay tied; dividing by 7 first would add rounding error.
    scaled_delta = F.col("users") * WEEK_DAYS - F.col("week")
    return user_counts.withColumns(
        {
            "baseline": F.col("week") / WEEK_DAYS,
            "delta": scaled_delta / WEEK_DAYS,
            "drop_rank": F.rank().over(
                Window.partitionBy("dimension").orderBy(scaled_delta)
            ),
        }
    ).drop("week")


def count_absent_regular_users(actions: DataFrame, run_date: date) -> DataFrame:
    """Count regular users and how many of them were inactive, per day and location.

    A regular user was active on at least four of the previous seven days. Each active day is
    exploded into the following dates up to the user's next active day. The user is a regular on
    those dates while their fourth most recent active day is at most a week old.
    """
    active_date = F.col("active_on")
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    intervals = _get_latest_daily_locations(
        actions.where(has_user() & before_date(run_date))
    ).select(
        "*",
        F.lead(active_date).over(user_window).alias("next_day"),
        (
            F.lag(active_date, REGULAR_USER_MIN_DAYS - 1).over(user_window) + WEEK_DAYS
        ).alias("regular_until"),
    )
    interval_end = F.least("next_day", "regular_until", F.lit(run_date - DAY))
    is_absent = ~F.col("event_date").eqNullSafe(F.col("next_day"))
    return (
        intervals.where(F.col("regular_until").isNotNull())
        .withColumn("event_date", explode_range(active_date + 1, interval_end))
        .groupBy("event_date", "country", "city")
        .agg(F.count("*").alias("regulars"), F.count_if(is_absent).alias("absent"))
        .withColumn("absent_share", F.col("absent") / F.col("regulars"))
    )


def _get_latest_daily_locations(actions: DataFrame) -> DataFrame:
    """Return each user's latest location per day, breaking ties by ascending country and city."""
    recency_window = Window.partitionBy("user_id", "active_on").orderBy(
        F.desc("time"), F.asc_nulls_last("country"), F.asc_nulls_last("city")
    )
    return (
        actions.groupBy(
            "user_id", F.col("event_date").alias("active_on"), "country", "city"
        )
        .agg(F.max("time").alias("time"))
        .transform(repartition_by_user)
        .withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") == 1)
    )
