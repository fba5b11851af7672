"""Streaming alerts that are corrected or withdrawn when late data changes the result."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import (
    DAY,
    date_range,
    timestamp_literal,
    floor_to_quarter_hour,
    on_dates,
)
from appvitals.functions.text import concat_text, concat_lines
from appvitals.operators.slices import dimension_grid
from appvitals.plans.alerts.rule import (
    ALERT,
    ALERT_KEY,
    AlertRule,
    alert_id,
    alert_subject,
    alert_text,
)
from appvitals.sources.outbox import publish
from appvitals.sources.warehouse import Warehouse
from appvitals.streaming import tables
from appvitals.streaming.rollups import BucketRollup


class AlertMonitor:
    """Micro-batch handler that evaluates closed buckets on every date a batch can affect.

    A bucket closes when `clock` reaches its end time and never reopens. When an evaluation result
    changes, a new alert revision is appended to the journal (with a null value for a withdrawal)
    and published to the outbox. Each step is idempotent, so replaying a batch completes an
    interrupted run.
    """

    columns = BucketRollup.columns

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime]):
        self._warehouse = warehouse
        self._clock = clock
        self._rule = AlertRule()
        self._buckets = BucketRollup(warehouse, "alert_buckets")
        self._journal = warehouse.table(tables.ALERT_JOURNAL)
        self._progress = warehouse.table(tables.ALERT_PROGRESS)
        saved_cutoff = self._progress.read().agg(F.max("tested_until")).first()[0]
        self._tested_until = saved_cutoff and saved_cutoff.astimezone(UTC)

    def __call__(self, actions_df: DataFrame, batch_id: int) -> None:
        self.test_buckets(changed_days=self._buckets(actions_df, batch_id))

    def test_buckets(self, changed_days: Sequence[date] = ()) -> None:
        """Evaluate buckets closed since the last call and those affected by `changed_days`."""
        now = floor_to_quarter_hour(self._clock())
        last_cutoff = self._tested_until or now
        cutoff = max(last_cutoff, now)
        pending_days = (
            date_range(last_cutoff.date(), cutoff.date())
            if cutoff > last_cutoff
            else []
        )
        # A day's last buckets are in the lookback window of the next day's first buckets.
        days = sorted(
            {*changed_days, *(day + DAY for day in changed_days), *pending_days}
        )
        if days:
            self._journal.append(self._revisions(days, cutoff))
            self._publish(self._journal.read_days(days))
        if cutoff != self._tested_until:
            self._progress.append(
                dimension_grid(self._warehouse.spark, tested_until=[cutoff])
            )
            self._tested_until = cutoff

    def standing_alerts(self) -> DataFrame:
        """Return the latest value of each alert that has not been withdrawn."""
        return (
            _get_latest_revisions(self._journal.read())
            .where(F.col("current_x").isNotNull())
            .drop("revision")
        )

    def _revisions(self, days: list[date], cutoff: datetime) -> DataFrame:
        """Build the revisions that reconcile the journal with the stored buckets for `days`."""
        event_date = F.to_date("bucket_start")
        current_value = F.col("current_x")
        previous_value = F.col("earlier_x")
        buckets_df = self._buckets.table.read({*days, *(day - DAY for day in days)})
        alerts_df = (
            self._rule.alerts_in(buckets_df)
            .withColumn("event_date", event_date)
            .where(
                on_dates(days)
                & (
                    F.col("bucket_start")
                    <= timestamp_literal(cutoff - self._rule.width)
                )
            )
        )
        previous_df = _get_latest_revisions(
            self._journal.read_days(days)
        ).withColumnRenamed("current_x", "earlier_x")
        heading = F.when(previous_value.isNull(), "Alert!").otherwise("Alert corrected")
        withdrawal_text = concat_lines(
            "Alert withdrawn", alert_subject(), "With the late rows it is normal"
        )
        revision_cols = {
            "event_date": event_date,
            "revision": F.coalesce(F.col("revision") + 1, F.lit(0)),
            "text": F.when(current_value.isNull(), withdrawal_text).otherwise(
                alert_text(heading)
            ),
        }
        changes_df = alerts_df.join(previous_df, list(ALERT_KEY), "full").where(
            ~current_value.eqNullSafe(previous_value)
        )
        return changes_df.withColumns(revision_cols)

    def _publish(self, journal_df: DataFrame) -> None:
        revision = F.col("revision")
        day = F.col("event_date")
        key = concat_text(
            alert_id(),
            F.when(revision > 0, concat_text("|revision ", revision)).otherwise(""),
        )
        publish(
            self._warehouse,
            journal_df,
            kind=ALERT,
            day=day,
            key=key,
            text=F.col("text"),
        )


def _get_latest_revisions(journal_df: DataFrame) -> DataFrame:
    return journal_df.groupBy(*ALERT_KEY).agg(
        F.max_by("current_x", "revision").alias("current_x"),
        F.max("revision").alias("revision"),
    )
