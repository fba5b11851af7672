"""Point-in-time alerts: each 15-minute bucket is evaluated once, using rows loaded by its end."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import (
    time_bucket,
    date_range,
    timestamp_literal,
    floor_to_quarter_hour,
    seconds_between,
)
from appvitals.operators.lineage import cached
from appvitals.operators.slices import dimension_grid
from appvitals.plans.alerts.buckets import (
    COUNTERS,
    SPLITS,
    bucket_activity,
    bucket_totals,
)
from appvitals.plans.alerts.rule import (
    ALERT,
    ALERT_KEY,
    AlertRule,
    alert_id,
    alert_text,
)
from appvitals.sources.outbox import publish
from appvitals.sources.warehouse import Warehouse
from appvitals.streaming import tables
from appvitals.streaming.ledger import counter_table
from appvitals.streaming.rollups import USER_BUCKET, BucketRollup, with_event_date


class PointInTimeAlertMonitor:
    """Micro-batch handler that groups rows by `delay`, the number of evaluation ticks they missed.

    Each tick uses only rows loaded by that time, regardless of when it is evaluated. Catching up
    after downtime or replaying the full history thus gives the same alerts as an uninterrupted run.
    """

    columns = (*BucketRollup.columns, "loaded_at")

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(tables.CLOCKED_ALERTS)
        self._warehouse = warehouse
        self._rule = AlertRule()
        self._seen = counter_table(
            warehouse, "clock_ledger", [*USER_BUCKET, "delay int"], COUNTERS
        )
        self._progress = warehouse.table(tables.CLOCK_PROGRESS)
        saved_cutoff = self._progress.read().agg(F.max("judged_until")).first()[0]
        self._judged_until = saved_cutoff and saved_cutoff.astimezone(UTC)

    def __call__(self, actions_df: DataFrame, batch_id: int) -> None:
        lag_buckets = (
            seconds_between(time_bucket("time"), "loaded_at")
            / self._rule.width.total_seconds()
        )
        with_delay_df = actions_df.withColumn(
            "delay", F.greatest(F.ceil(lag_buckets) - 1, F.lit(0))
        )
        # Rows that arrive after their bucket leaves the lookback window affect no evaluation.
        visible_df = with_delay_df.where(F.col("delay") <= self._rule.history_length)
        self._seen.merge_batch(
            with_event_date(bucket_activity(visible_df, [*SPLITS, "delay"])), batch_id
        )

    def judge_until(self, now: datetime) -> None:
        """Evaluate all pending ticks up to `now`, then store and publish their alerts."""
        last_cutoff = self._judged_until
        cutoff = floor_to_quarter_hour(now)
        days = None
        is_pending = F.col("bucket_start") < timestamp_literal(cutoff)
        if last_cutoff:
            if cutoff <= last_cutoff:
                return
            is_pending &= F.col("bucket_start") >= timestamp_literal(last_cutoff)
            lookback_start = last_cutoff - self._rule.history_length * self._rule.width
            days = date_range(lookback_start.date(), cutoff.date())
        totals_df = bucket_totals(self._seen.uncombined(days), first_by=["delay"])
        alerts_df = self._rule.alerts_in(totals_df, F.col("delay")).where(is_pending)
        with cached(
            with_event_date(alerts_df).withColumn("text", alert_text())
        ) as formatted_df:
            self.table.insert_missing(formatted_df, ALERT_KEY)
        stored_df = (self.table.read_days(days) if days else self.table.read()).where(
            is_pending
        )
        day, text = F.col("event_date"), F.col("text")
        publish(
            self._warehouse, stored_df, kind=ALERT, day=day, key=alert_id(), text=text
        )
        self._progress.append(
            dimension_grid(self._warehouse.spark, judged_until=[cutoff])
        )
        self._judged_until = cutoff
