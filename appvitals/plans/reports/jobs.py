"""Jobs that publish the daily reports and compute their underlying time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import RUN_DATE
from appvitals.functions.periods import before_date, in_last_days, on_dates
from appvitals.operators.lineage import materialize
from appvitals.plans.reports import (
    charts,
    ctr_change,
    digests,
    kpis,
    new_users,
    scorecard,
)
from appvitals.sources.inputs import Inputs
from appvitals.sources.outbox import read_published_messages, get_published_days
from appvitals.sources.warehouse import Warehouse


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Publish yesterday's feed DAU, views, likes and CTR, with a seven-day chart.

    Returns seven days of KPIs, with `report_text` populated only on yesterday's row.
    """
    warehouse = Warehouse(spark, target)
    daily_kpis = materialize(
        kpis.compute_feed_kpis(
            Inputs(spark, data_dir).feed().where(in_last_days(run_date, 7))
        )
    )
    is_yesterday = in_last_days(run_date, 1)
    charts.write_chart_points(
        warehouse, digests.FEED_REPORT, run_date, charts.build_feed_chart(daily_kpis)
    )
    digests.publish_feed_digests(warehouse, daily_kpis.where(is_yesterday))
    return daily_kpis.withColumn(
        "report_text", F.when(is_yesterday, digests.format_feed_digest())
    )


def feed_report_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill missing feed digests for completed days and return all published feed digests."""
    warehouse = Warehouse(spark, target)
    needs_backfill = before_date(run_date) & ~on_dates(
        get_published_days(warehouse, digests.FEED_REPORT)
    )
    daily_kpis = kpis.compute_feed_kpis(
        Inputs(spark, data_dir).feed().where(needs_backfill)
    )
    digests.publish_feed_digests(warehouse, materialize(daily_kpis))
    return read_published_messages(warehouse, digests.FEED_REPORT).drop("key")


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Publish yesterday's app-wide metrics, with three eight-day charts.

    Returns the fifteen metrics with their relative day-over-day and week-over-week changes.
    """
    warehouse = Warehouse(spark, target)
    panel = materialize(
        scorecard.build_latest_panel(Inputs(spark, data_dir).actions(), run_date)
    )
    metrics = scorecard.build_scorecards(panel)
    charts.write_chart_points(
        warehouse, digests.APP_REPORT, run_date, charts.build_app_charts(panel)
    )
    digests.publish_app_digests(warehouse, metrics)
    return metrics.drop("report_date")


def app_report_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill missing app digests for completed days and return all published app digests.

    Each digest matches the daily report for that day, using its own 90-day lookback. The backfill
    starts from the first day with any user and includes days with no activity. Only the missing
    days and their lookback windows are read.
    """
    warehouse = Warehouse(spark, target)
    actions = Inputs(spark, data_dir).actions()
    published_dates = get_published_days(warehouse, digests.APP_REPORT)
    if missing_dates := scorecard.find_unreported_days(
        actions, published_dates, run_date
    ):
        panels = materialize(scorecard.build_historical_panels(actions, missing_dates))
        digests.publish_app_digests(warehouse, scorecard.build_scorecards(panels))
    return read_published_messages(warehouse, digests.APP_REPORT).drop("key")


def feed_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily users, views, likes, CTR, and likes and views per user."""
    daily_kpis = kpis.compute_daily_kpis(Inputs(spark, data_dir).feed())
    return daily_kpis.select(
        "event_date", "users_feed", "views", "likes", "events", "ctr", "lpu", "vpu"
    )


def messenger_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messenger's daily senders, messages and messages per sender."""
    daily_kpis = kpis.compute_daily_kpis(Inputs(spark, data_dir).messages())
    return daily_kpis.select("event_date", *kpis.MESSENGER_METRICS)


def app_dau_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users across both services, in total and per platform."""
    counts = kpis.daily_counts(Inputs(spark, data_dir).actions())
    return counts.select("event_date", *kpis.AUDIENCE_METRICS)


def app_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs with their relative day-over-day and week-over-week changes."""
    return kpis.compute_kpi_changes(
        kpis.compute_daily_kpis(Inputs(spark, data_dir).actions())
    )


def ctr_change_by_slice(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("gender", "country", "os", "source"),
) -> DataFrame:
    """Decompose each day's week-over-week CTR change into mix and rate effects per slice."""
    return ctr_change.decompose_weekly_ctr_change(
        Inputs(spark, data_dir).feed(), dimensions
    )


def new_users_by_source(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count paid and organic new users for the last eight days, using a 90-day lookback."""
    actions = Inputs(spark, data_dir).actions()
    return new_users.count_recent_new_users(actions, run_date, scorecard.REPORT_DAYS)


def new_users_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each past day's new-user counts as of the next morning's report.

    `users_seen_before` counts existing users that the 90-day, per-service rule misclassifies as new.
    """
    actions = Inputs(spark, data_dir).actions()
    return new_users.count_new_users_per_report(actions, days_back=[0]).drop(
        "report_date"
    )


def feed_chart_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed report's chart points: four series over the last seven days."""
    recent_feed = Inputs(spark, data_dir).feed().where(in_last_days(run_date, 7))
    return charts.build_feed_chart(kpis.compute_feed_kpis(recent_feed)).select(
        "event_date", "series", "label", "y"
    )


def app_chart_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the points for the app report's three charts: fourteen series over eight days."""
    panel = scorecard.build_latest_panel(Inputs(spark, data_dir).actions(), run_date)
    return charts.build_app_charts(panel).select("event_date", "series", "figure", "y")
