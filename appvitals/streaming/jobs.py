"""Jobs that consume the raw tables as file streams.

By default, each job processes all new files, stops and returns its output table. With
`poll_seconds`, it runs until stopped. Restarting with the same `target` resumes from the
checkpoint without data loss or duplicates.
"""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import CLOSED_UNTIL, REPLAY_UNTIL
from appvitals.functions.periods import QUARTER_HOUR, timestamp_literal
from appvitals.plans.ingest import loading
from appvitals.session import bounded_tasks
from appvitals.sources.inputs import Inputs, StreamInputs
from appvitals.sources.warehouse import Warehouse
from appvitals.streaming import rollups, tables
from appvitals.streaming.alerts import AlertMonitor
from appvitals.streaming.clocked import PointInTimeAlertMonitor
from appvitals.streaming.ledger import add_new_events
from appvitals.streaming.live import LiveBucketAggregator
from appvitals.streaming.running import quarter_hour_ticks, run_batches, wall_clock


def stream_bucket_metrics(
    spark: SparkSession,
    data_dir: str,
    closed_until: datetime = CLOSED_UNTIL,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the monitored 15-minute metrics and return the closed buckets."""
    warehouse = Warehouse(spark, target)
    rollup = rollups.BucketRollup(warehouse, "bucket_metrics")
    actions_df = StreamInputs(spark, data_dir).actions().select(*rollup.columns)
    run_batches(
        actions_df, rollup, warehouse.stream_checkpoint("bucket_metrics"), poll_seconds
    )
    is_closed = F.col("bucket_start") <= timestamp_literal(closed_until - QUARTER_HOUR)
    return rollups.select_service_metrics(rollup.table.read().where(is_closed))


def stream_live_buckets(
    spark: SparkSession,
    data_dir: str,
    wait_minutes: int = 15,
    closed_until: datetime | None = CLOSED_UNTIL,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each 15-minute bucket's metrics once, `wait_minutes` after it ends.

    Metrics use only on-time rows. Late rows go to a separate table, so every row is accounted for.
    The current time is `closed_until`, or the wall clock if that is None.
    """
    warehouse = Warehouse(spark, target)
    actions_df = StreamInputs(spark, data_dir).actions()
    aggregator = LiveBucketAggregator(
        warehouse, timedelta(minutes=wait_minutes), _make_clock(closed_until)
    )
    checkpoint = warehouse.stream_checkpoint("live_buckets")
    run_batches(
        actions_df, aggregator, checkpoint, poll_seconds, on_idle=aggregator.publish
    )
    return rollups.select_service_metrics(aggregator.table.read())


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    closed_until: datetime | None = CLOSED_UNTIL,
    target: str | None = None,
    poll_seconds: int | None = None,
    *,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Evaluate each closed 15-minute bucket against the previous four and publish alerts.

    Alerts changed by late data are corrected or withdrawn. The time used to close buckets comes
    from `clock` if given, otherwise `closed_until`, or the wall clock if both are None. Buckets are
    evaluated even when no files arrive, so a total outage also alerts. Returns the active alerts.
    """
    warehouse = Warehouse(spark, target)
    monitor = AlertMonitor(warehouse, clock or _make_clock(closed_until))
    actions_df = StreamInputs(spark, data_dir).actions().select(*monitor.columns)
    checkpoint = warehouse.stream_checkpoint("alerts")
    run_batches(
        actions_df, monitor, checkpoint, poll_seconds, on_idle=monitor.test_buckets
    )
    return monitor.standing_alerts()


def stream_alerts_by_clock(
    spark: SparkSession,
    data_dir: str,
    replay_until: datetime | None = REPLAY_UNTIL,
    target: str | None = None,
    *,
    clock: Iterable[datetime] | None = None,
) -> DataFrame:
    """Evaluate every 15-minute bucket, even if empty, using only rows loaded by its end.

    For each timestamp in `clock`, the job ingests new files and evaluates pending ticks. Without a
    `clock`, it replays all ticks up to `replay_until`, or follows the wall clock indefinitely if
    that is None. Late rows count toward the lookback window of later ticks, but published alerts
    are immutable. Returns all alerts.
    """
    warehouse = Warehouse(spark, target)
    monitor = PointInTimeAlertMonitor(warehouse)
    actions_df = StreamInputs(spark, data_dir).actions().select(*monitor.columns)
    if clock is None:
        clock = [replay_until] if replay_until else quarter_hour_ticks()
    for now in clock:
        run_batches(actions_df, monitor, warehouse.stream_checkpoint("clocked_alerts"))
        monitor.judge_until(now)
    run_at = (F.col("bucket_start") + QUARTER_HOUR).alias("run_at")
    return monitor.table.read().select(
        run_at, "metric", "split", "category", "current_x"
    )


def stream_metric_cube(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the daily metric cube, as an alternative to the daily batch load."""
    warehouse = Warehouse(spark, target)
    rollup = rollups.CubeRollup(warehouse)
    actions_df = StreamInputs(spark, data_dir).actions().select(*rollup.columns)
    run_batches(
        actions_df, rollup, warehouse.stream_checkpoint("metric_cube"), poll_seconds
    )
    return rollup.table.read()


def stream_daily_audience(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily active users, new users and audience overlap between services."""
    warehouse = Warehouse(spark, target)
    rollup = rollups.AudienceRollup(warehouse)
    actions_df = StreamInputs(spark, data_dir).actions().select(*rollup.columns)
    run_batches(
        actions_df, rollup, warehouse.stream_checkpoint("daily_audience"), poll_seconds
    )
    return rollup.table.read()


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily viewers, views, likes and CTR for each experiment group.

    Experiments and assignments are read as a static snapshot at job start.
    """
    warehouse = Warehouse(spark, target)
    static_inputs = Inputs(spark, data_dir)
    rollup = rollups.ExperimentRollup(
        warehouse,
        static_inputs.table("experiment_assignments"),
        static_inputs.table("experiments"),
    )
    feed_df = StreamInputs(spark, data_dir).feed().select(*rollup.columns)
    run_batches(
        feed_df, rollup, warehouse.stream_checkpoint("experiment_days"), poll_seconds
    )
    return rollup.table.read()


def stream_dedupe_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and store feed events, regardless of how far apart duplicates arrive.

    The output table serves as state: each batch is compared with stored events in its time range.
    """
    warehouse = Warehouse(spark, target)
    feed_df = StreamInputs(spark, data_dir).feed()
    table = tables.feed_events(warehouse)
    checkpoint = warehouse.stream_checkpoint("feed_events")
    events_df = feed_df.select(*table.columns)
    with bounded_tasks(spark):
        run_batches(events_df, partial(add_new_events, table), checkpoint, poll_seconds)
    return table.read().drop("event_date")


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Route exported lines to the two typed tables or to quarantine, and return daily counts."""
    warehouse = Warehouse(spark, target)
    lines_df = StreamInputs(spark, data_dir).table("export_lines")

    def load_batch(batch_df: DataFrame, _: int) -> None:
        loading.load_lines(warehouse, batch_df)

    run_batches(
        lines_df, load_batch, warehouse.stream_checkpoint("export_lines"), poll_seconds
    )
    return loading.count_loaded_lines(warehouse)


def _make_clock(fixed_time: datetime | None) -> Callable[[], datetime]:
    return (lambda: fixed_time) if fixed_time else wall_clock
