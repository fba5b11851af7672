"""Jobs for alerting, backtesting, rule tuning and root cause analysis."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import CLOSED_UNTIL, RUN_DATE, RUN_INSTANT
from appvitals.functions.metrics import rounded_ctr_percent
from appvitals.operators.lineage import materialize
from appvitals.plans.alerts import detectors, root_cause, tuning
from appvitals.plans.alerts.buckets import SPLITS, fill_missing_buckets, quarter_hours
from appvitals.plans.alerts.rule import ALERT, AlertRule, alert_id, alert_text
from appvitals.sources.inputs import Inputs
from appvitals.sources.outbox import publish
from appvitals.sources.warehouse import Warehouse


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    run_instant: datetime = RUN_INSTANT,
    splits: Sequence[str] = SPLITS,
    target: str | None = None,
) -> DataFrame:
    """Compare the last 15 minutes with the preceding hour and publish one message per alert.

    Six feed and messenger metrics are checked for each value of each split. Returns the alerts
    with their four baseline values.
    """
    actions = Inputs(spark, data_dir).actions()
    alerts = materialize(AlertRule(splits).alerts_at(actions, run_instant))
    day = F.col("bucket_start")
    text = alert_text().alias("alert_text")
    publish(
        Warehouse(spark, target), alerts, kind=ALERT, day=day, key=alert_id(), text=text
    )
    return alerts.select("metric", "split", "category", "history", "current_x", text)


def anomaly_backtest(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """List the alerts that running every 15 minutes over historical data would have raised."""
    return AlertRule(splits).backtest(Inputs(spark, data_dir).actions())


def anomaly_root_cause(
    spark: SparkSession,
    data_dir: str,
    run_instant: datetime = RUN_INSTANT,
    splits: Sequence[str] = SPLITS,
    min_explained: float = 0.25,
) -> DataFrame:
    """Find the minimal combinations of user attributes that explain each alert of a run.

    All qualifying combinations are returned. Those on the same attributes must together account
    for at least `min_explained` of the metric's change.
    """
    actions = Inputs(spark, data_dir).actions()
    return root_cause.root_causes(
        actions, run_instant, AlertRule(splits), min_explained
    )


def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed users, views, likes and CTR per 15-minute bucket, by source and OS."""
    buckets = fill_missing_buckets(
        quarter_hours(Inputs(spark, data_dir).feed()), ["users", "views", "likes"]
    )
    return buckets.withColumn("ctr", rounded_ctr_percent()).drop("service")


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messenger senders and messages per 15-minute bucket, by source and OS."""
    buckets = quarter_hours(Inputs(spark, data_dir).messages())
    return fill_missing_buckets(buckets, ["users", "messages"]).drop("service")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive active-user alerts into incidents with a start, an end and a size."""
    return tuning.group_alert_episodes(quarter_hours(Inputs(spark, data_dir).actions()))


def alert_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    history_lengths: Sequence[int] = (4, 8, 16),
    factors: Sequence[float] = (1.5, 3.0),
) -> DataFrame:
    """Count the active-user alerts for each combination of history length and IQR multiplier."""
    buckets = quarter_hours(Inputs(spark, data_dir).actions())
    return tuning.sweep_alert_rules(buckets, history_lengths, factors)


def alerts_changed_by_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false or missed volume alerts caused by late-arriving data."""
    return tuning.find_alerts_changed_by_late_rows(Inputs(spark, data_dir).actions())


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, closed_until: datetime = CLOSED_UNTIL
) -> DataFrame:
    """Detect outliers in 15-minute active users against the same time on the previous 14 days."""
    buckets = quarter_hours(Inputs(spark, data_dir).actions())
    return detectors.seasonal_outliers(buckets, closed_until)


def outage_gaps(
    spark: SparkSession,
    data_dir: str,
    run_instant: datetime = RUN_INSTANT,
    minutes: int = 30,
) -> DataFrame:
    """List the periods when a service, or one of its platforms, had no events for at least `minutes`."""
    actions = Inputs(spark, data_dir).actions()
    return detectors.find_logging_gaps(actions, run_instant, timedelta(minutes=minutes))


def city_daily_anomalies(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Detect outliers in each city's daily active users against its previous four days."""
    return detectors.city_outliers(Inputs(spark, data_dir).actions(), run_date)


def user_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts, such as crawlers, whose daily views exceed that day's upper IQR fence."""
    return detectors.heavy_viewers(Inputs(spark, data_dir).feed())
