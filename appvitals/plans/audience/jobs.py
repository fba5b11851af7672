"""Jobs that measure active users, acquisition, retention and churn."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import ANALYSIS_DATE, RUN_DATE, RUN_INSTANT
from appvitals.functions.periods import DAY, between_dates
from appvitals.plans.audience import cohorts, dashboards, drops, sketches
from appvitals.sources.inputs import ATTRIBUTES, Inputs
from appvitals.sources.warehouse import Warehouse


def audience_overview(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Compute the feed's active users, views, likes and CTR by day, week and month."""
    return dashboards.compute_overview(Inputs(spark, data_dir).feed(), grains)


def audience_breakdown(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("gender", "age", "os", "source"),
) -> DataFrame:
    """Precompute the feed dashboard's monthly metrics for every filter combination."""
    return dashboards.compute_breakdown(Inputs(spark, data_dir).feed(), dimensions)


def intraday_metrics(
    spark: SparkSession,
    data_dir: str,
    run_instant: datetime = RUN_INSTANT,
    minutes: int = 15,
) -> DataFrame:
    """Compute today's feed users, cumulative users, views, likes and CTR per time bucket."""
    feed = Inputs(spark, data_dir).feed()
    return dashboards.compute_intraday_metrics(
        feed, run_instant, timedelta(minutes=minutes)
    )


def service_overlap(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("day", "month", "all")
) -> DataFrame:
    """Count users of the feed only, the messenger only or both, per day, month and overall."""
    return dashboards.compute_service_overlap(Inputs(spark, data_dir).actions(), grains)


def rolling_active_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each service and the whole app."""
    active_users = dashboards.count_rolling_active_users(
        Inputs(spark, data_dir).actions(), run_date
    )
    return active_users.withColumn("stickiness", F.col("dau") / F.col("mau"))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Store one sketch of users per platform and day, and estimate DAU, WAU and MAU from them.

    If `first_date` is set, only logs from that date onward are read; stored sketches are reused
    for earlier dates.
    """
    table = Warehouse(spark, target).table(sketches.DAILY_SKETCHES)
    date_filter = between_dates(first_date, run_date - DAY)
    actions = Inputs(spark, data_dir).actions().where(date_filter)
    table.replace_partitions(sketches.build_daily_sketches(actions))
    return sketches.estimate_rolling_active_users(table.read())


def approx_service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users of the feed, the messenger and both services per week and country."""
    return sketches.estimate_weekly_overlap(Inputs(spark, data_dir).actions())


def user_base_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new and cumulative users by the source of their first action."""
    return cohorts.compute_user_growth(Inputs(spark, data_dir).actions())


def retention_by_source(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users, by source."""
    return cohorts.compute_retention(Inputs(spark, data_dir).actions(), run_date)


def retention_by_week(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute weekly cohort retention over complete weeks to remove day-of-week effects."""
    weekly_retention = cohorts.compute_retention(
        Inputs(spark, data_dir).actions(), run_date, grain="week"
    )
    with_week_offset = weekly_retention.withColumn(
        "day_n", (F.col("day_n") / 7).cast("int")
    )
    return with_week_offset.withColumnsRenamed(
        {"cohort_date": "cohort_week", "day_n": "week_n"}
    )


def campaign_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the retention of each ad campaign's users with that of all other paid users."""
    inputs = Inputs(spark, data_dir)
    return cohorts.campaign_retention(
        inputs.actions(), inputs.table("ad_campaigns"), run_date
    )


def retention_curve_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a power-law curve to each source's retention and extrapolate it to day 180."""
    return cohorts.fit_retention_curves(Inputs(spark, data_dir).actions(), run_date)


def user_survival_by_source(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate user survival curves by source, censoring users who are still active."""
    return cohorts.compute_survival_curves(Inputs(spark, data_dir).actions(), run_date)


def audience_lifecycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, grain: str = "week"
) -> DataFrame:
    """Count new, returning and churned users per day, week or month."""
    return cohorts.compute_lifecycle_counts(
        Inputs(spark, data_dir).actions(), run_date, grain
    )


def cross_service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users who adopt a second service and measure their time to adoption."""
    return cohorts.compute_cross_service_adoption(Inputs(spark, data_dir).actions())


def audience_drop(
    spark: SparkSession,
    data_dir: str,
    examined_date: date = ANALYSIS_DATE,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Explain a DAU drop by ranking dimension values against their prior-week baseline."""
    return drops.rank_audience_drops(
        Inputs(spark, data_dir).actions(), examined_date, dimensions
    )


def absent_regulars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count regular users who were inactive, per day and city."""
    return drops.count_absent_regular_users(Inputs(spark, data_dir).actions(), run_date)
