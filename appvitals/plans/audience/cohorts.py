"""Cohort analysis by acquisition date and source: growth, retention, survival and adoption."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ADS,
    FEED,
    MESSENGER,
    earliest_value,
    has_user,
    is_feed,
    is_message,
    sum_if,
    sum_counters,
)
from appvitals.functions.periods import (
    DAY,
    before_date,
    explode_range,
    next_period,
    truncate_to_period,
    seconds_between,
)
from appvitals.operators.lineage import materialize
from appvitals.operators.ranks import ranked_quantile, with_ranks
from appvitals.operators.slices import explode_slices

# A user who has been inactive for this many days counts as churned.
CHURN_INACTIVITY_DAYS = 14


def build_user_histories(actions: DataFrame) -> DataFrame:
    """Return one row per user with `source`, `first_date`, `last_date` and `active_dates`.

    The source comes from the user's first action. The size of the `active_dates` set is bounded by
    the number of calendar days, regardless of how many events the user has.
    """
    return (
        actions.where(has_user())
        .groupBy("user_id", "event_date", "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(
            earliest_value("source", "time").alias("source"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.collect_set("event_date").alias("active_dates"),
        )
    )


def compute_user_growth(actions: DataFrame) -> DataFrame:
    """Count new and cumulative users per day and source, deduplicated across services."""
    cumulative_window = Window.partitionBy("source").orderBy("event_date")
    return (
        build_user_histories(actions)
        .groupBy(F.col("first_date").alias("event_date"), "source")
        .agg(F.count("*").alias("new_users"))
        .withColumn("total_users", F.sum("new_users").over(cumulative_window))
    )


def compute_retention(
    actions: DataFrame, run_date: date, grain: str = "day"
) -> DataFrame:
    """Compute day-N retention per source and cohort.

    A user is retained if active exactly `day_n` days after their first day. With a 'week' or
    'month' grain, each date is truncated to the start of its period.
    """
    complete_period_actions = actions.where(
        F.col("event_date") < truncate_to_period(F.lit(run_date), grain)
    )
    cohort_size = F.max("retained").over(Window.partitionBy("source", "cohort_date"))
    return (
        build_user_histories(
            complete_period_actions.withColumn(
                "event_date", truncate_to_period("event_date", grain)
            )
        )
        .withColumnRenamed("first_date", "cohort_date")
        .withColumn("active_on", F.explode("active_dates"))
        .groupBy(
            "source",
            "cohort_date",
            F.datediff("active_on", "cohort_date").alias("day_n"),
        )
        .agg(F.count("*").alias("retained"))
        .select(
            "source",
            "cohort_date",
            "day_n",
            cohort_size.alias("cohort_size"),
            "retained",
        )
        .withColumn("rate", F.col("retained") / F.col("cohort_size"))
    )


def compute_daily_cohort_counts(actions: DataFrame, run_date: date) -> DataFrame:
    """Count `eligible` and `retained` users per cohort and complete day, zero-filling gaps.

    Summing across cohorts gives a pooled rate that excludes users who have not yet reached `day_n`.
    """
    day_n = F.col("day_n")
    next_day_n = F.lead(day_n).over(
        Window.partitionBy("source", "cohort_date").orderBy(day_n)
    )
    fill_until = F.coalesce(next_day_n, F.datediff(F.lit(run_date), "cohort_date")) - 1
    return (
        compute_retention(actions, run_date)
        .withColumns({"active_on": day_n, "until": fill_until})
        .withColumn("day_n", explode_range(F.col("active_on"), F.col("until")))
        .select(
            "source",
            "cohort_date",
            "day_n",
            F.col("cohort_size").alias("eligible"),
            F.when(day_n == F.col("active_on"), F.col("retained"))
            .otherwise(0)
            .alias("retained"),
        )
    )


def campaign_retention(
    actions: DataFrame, campaigns: DataFrame, run_date: date
) -> DataFrame:
    """Compare day-N retention of paid users acquired on each campaign date with other paid users."""
    count_cols = ("eligible", "retained")
    paid_cohorts = materialize(
        compute_daily_cohort_counts(actions, run_date).where(F.col("source") == ADS)
    )
    paid_totals = paid_cohorts.groupBy("day_n").agg(
        *[F.sum(name).alias(f"all_{name}") for name in count_cols]
    )
    campaign_age_days = F.datediff(F.lit(run_date - DAY), "campaign_date")
    campaign_days = campaigns.select(
        "campaign_id",
        F.col("campaign_date").alias("cohort_date"),
        explode_range(F.lit(0), campaign_age_days).alias("day_n"),
    )
    campaign_counts = {name: F.col(name) for name in count_cols}
    other_counts = {name: F.col(f"all_{name}") - F.col(name) for name in count_cols}
    cohorts = explode_slices(
        [
            {"cohort": F.lit("campaign"), **campaign_counts},
            {"cohort": F.lit("other_ads"), **other_counts},
        ]
    )
    return (
        campaign_days.join(paid_cohorts, ["cohort_date", "day_n"], "left")
        .join(paid_totals, "day_n", "left")
        .fillna(0)
        .select("campaign_id", "day_n", cohorts)
        .select("campaign_id", "cohort", "day_n", *count_cols)
        .withColumn("rate", F.try_divide("retained", "eligible"))
    )


def fit_retention_curves(
    actions: DataFrame, run_date: date, forecast_days: tuple[int, ...] = (1, 30, 180)
) -> DataFrame:
    """Fit a power law to each source's pooled retention and evaluate it at `forecast_days`."""
    log_rate = F.log(F.col("retained") / F.col("eligible"))
    log_day = F.log("day_n")
    intercept = F.regr_intercept(log_rate, log_day)
    slope = F.regr_slope(log_rate, log_day)
    return (
        compute_daily_cohort_counts(actions, run_date)
        .groupBy("source", "day_n")
        .agg(*sum_counters("eligible", "retained"))
        .where((F.col("day_n") > 0) & (F.col("retained") > 0))
        .groupBy("source")
        .agg(
            F.count("*").alias("points"),
            *[
                F.exp(intercept + slope * F.log(F.lit(n))).alias(f"rate_day_{n}")
                for n in forecast_days
            ],
        )
        .where(F.col("points") >= 2)
    )


def compute_survival_curves(actions: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier curve per source, censoring users who are still active."""
    is_churned = F.col("last_date") < run_date - CHURN_INACTIVITY_DAYS * DAY
    lifetimes = (
        build_user_histories(actions.where(before_date(run_date)))
        .groupBy("source", F.datediff("last_date", "first_date").alias("day_n"))
        .agg(F.count("*").alias("users"), F.count_if(is_churned).alias("departed"))
    )
    source_window = Window.partitionBy("source")
    at_risk = (
        F.sum("users").over(source_window.orderBy(F.desc("day_n"))).alias("at_risk")
    )
    conditional_survival = 1 - F.col("departed") / F.col("at_risk")
    return lifetimes.select("source", "day_n", at_risk, "departed").withColumn(
        "survival", F.product(conditional_survival).over(source_window.orderBy("day_n"))
    )


def compute_lifecycle_counts(
    actions: DataFrame, run_date: date, grain: str
) -> DataFrame:
    """Count users per period as 'new', 'old' (returning) or 'gone' (churned since the last one)."""
    period = F.col("period")
    user_window = Window.partitionBy("user_id").orderBy("period")
    next_period_start = next_period(period, grain)
    active_periods = (
        actions.where(has_user() & before_date(run_date))
        .select("user_id", truncate_to_period("event_date", grain).alias("period"))
        .distinct()
        .select(
            period,
            F.lag(period).over(user_window).isNull().alias("first"),
            F.lead(period)
            .over(user_window)
            .eqNullSafe(next_period_start)
            .alias("stays"),
        )
    )
    statuses = explode_slices(
        [
            {
                "period": period,
                "status": F.when(F.col("first"), "new").otherwise("old"),
            },
            {"period": next_period_start, "status": F.when(~F.col("stays"), "gone")},
        ]
    )
    return (
        active_periods.select(statuses)
        .where(F.col("status").isNotNull() & (period < run_date))
        .groupBy("period", "status")
        .agg(F.count("*").alias("users"))
    )


def compute_cross_service_adoption(actions: DataFrame) -> DataFrame:
    """Compute second-service adoption and time to adopt, per cohort week and first service."""
    first_feed_time = F.min(F.when(is_feed(), F.col("time")))
    first_message_time = F.min(F.when(is_message(), F.col("time")))
    first_action_time = F.least(first_feed_time, first_message_time)
    cohort_keys = ["period", "first_service"]
    adoption_delays = (
        actions.where(has_user())
        .groupBy("user_id")
        .agg(
            truncate_to_period(first_action_time, "week").alias("period"),
            F.when(first_action_time == first_feed_time, FEED)
            .otherwise(MESSENGER)
            .alias("first_service"),
            (F.abs(seconds_between(first_feed_time, first_message_time)) / 3600).alias(
                "hours"
            ),
        )
        .groupBy(*cohort_keys, "hours")
        .count()
    )
    return (
        with_ranks(adoption_delays, cohort_keys, "hours", "count")
        .groupBy(*cohort_keys)
        .agg(
            F.sum("count").alias("users"),
            sum_if(F.col("hours").isNotNull(), "count").alias("adopted"),
            sum_if(F.col("hours") <= 7 * 24, "count").alias("adopted_in_week"),
            ranked_quantile("hours", "count", 0.5).alias("median_hours"),
        )
    )
