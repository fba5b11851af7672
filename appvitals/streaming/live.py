"""Append-only quarter-hour totals, and the late rows excluded from them."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import (
    time_bucket,
    date_range,
    timestamp_literal,
    floor_to_quarter_hour,
)
from appvitals.operators.lineage import cached
from appvitals.plans.alerts.buckets import SERIES
from appvitals.sources.warehouse import Warehouse, collect_distinct_dates
from appvitals.streaming import tables
from appvitals.streaming.rollups import BucketRollup


class LiveBucketAggregator:
    """Batch handler that aggregates on-time rows and writes all others to `late_rows`.

    A row is on time if it was loaded within `allowed_lateness` after its event time and its bucket
    has not yet been published for its service. A bucket is published once `clock` is
    `allowed_lateness` past its end. Every row is therefore either counted or recorded as late,
    regardless of file arrival order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        allowed_lateness: timedelta,
        clock: Callable[[], datetime],
    ):
        self.table = warehouse.table(tables.LIVE_BUCKETS)
        self.late_rows = tables.late_rows(warehouse)
        self._counted = BucketRollup(warehouse, "live_bucket_sums")
        self._wait = allowed_lateness
        self._clock = clock
        self._published_until = None

    def __call__(self, actions: DataFrame, batch_id: int) -> None:
        join_keys = ["service", "bucket_start"]
        within_allowed_lateness = F.col("time").between(
            F.col("loaded_at") - self._wait, F.col("loaded_at")
        )
        is_on_time = within_allowed_lateness & F.col("published").isNull()
        with cached(actions):
            # Small enough to broadcast: two services with 96 buckets per day.
            published_buckets = (
                self.table.read_days(collect_distinct_dates(actions))
                .select(*join_keys)
                .distinct()
            )
            flagged_actions = actions.withColumn(
                "bucket_start", time_bucket("time")
            ).join(
                F.broadcast(published_buckets.withColumn("published", F.lit(True))),
                join_keys,
                "left",
            )
            self.late_rows.merge_batch(flagged_actions.where(~is_on_time), batch_id)
            changed_days = self._counted(flagged_actions.where(is_on_time), batch_id)
        if self._published_until:
            self.publish(changed_days)

    def publish(self, changed_days: Sequence[date] = ()) -> None:
        """Append closed buckets that are missing from the table. The first call scans all days."""
        since = self._published_until
        until = floor_to_quarter_hour(self._clock() - self._wait)
        if changed_days or until != since:
            days = since and {*changed_days, *date_range(since.date(), until.date())}
            closed_buckets = self._counted.table.read(days).where(
                F.col("bucket_start") < timestamp_literal(until)
            )
            self.table.insert_missing(closed_buckets, [*SERIES, "bucket_start"])
            self._published_until = until
