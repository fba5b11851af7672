"""IQR alert rule: flag a bucket that falls outside the fences computed from preceding buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.fences import IQR_MULTIPLIER, is_outlier
from appvitals.functions.metrics import FEED, MESSENGER, rounded_ctr_percent
from appvitals.functions.periods import QUARTER_HOUR, in_time_range, timestamp_literal
from appvitals.functions.text import (
    format_decimal,
    concat_text,
    concat_lines,
    format_timestamp,
)
from appvitals.operators.history import with_fences, with_history
from appvitals.operators.slices import explode_slices
from appvitals.plans.alerts.buckets import (
    COUNTERS,
    SERIES,
    SPLITS,
    bucket_activity,
    bucket_totals,
)

ALERT = "alert"
ALERT_KEY = ("metric", "split", "category", "bucket_start")
HISTORY_LENGTH = 4

# Maps each monitored metric to its service and its column in `bucket_totals`.
METRICS = {
    "feed_users": (FEED, "users"),
    "views": (FEED, "views"),
    "likes": (FEED, "likes"),
    "ctr": (FEED, "ctr"),
    "message_users": (MESSENGER, "users"),
    "messages": (MESSENGER, "messages"),
}


@dataclass(frozen=True)
class AlertRule:
    """Checks six metrics for outliers in every category of each split, one split at a time.

    Empty buckets count as 0, so a series that stops receiving events triggers an alert. CTR is
    checked only when the current bucket and all history buckets have views. If the history is
    constant, any change triggers an alert.
    """

    splits: Sequence[str] = SPLITS
    width: timedelta = QUARTER_HOUR
    history_length: int = HISTORY_LENGTH
    factor: float = IQR_MULTIPLIER

    def recent(self, actions: DataFrame, now: datetime) -> DataFrame:
        """Filter actions to the bucket ending at `now` and its lookback window."""
        return actions.where(
            in_time_range(now - (self.history_length + 1) * self.width, now)
        )

    def alerts_at(self, actions: DataFrame, now: datetime) -> DataFrame:
        """Return alerts for the bucket ending at `now`, which need not fall on a quarter hour."""
        activity = bucket_activity(
            self.recent(actions, now), self.splits, self.width, origin=now
        )
        alerts = self.alerts_in(bucket_totals(activity, self.splits))
        return alerts.where(
            F.col("bucket_start") == timestamp_literal(now - self.width)
        )

    def backtest(self, actions: DataFrame) -> DataFrame:
        """Return the alerts the rule would raise at the end of every clock-aligned bucket."""
        activity = bucket_activity(actions, self.splits, self.width)
        return self.alerts_in(bucket_totals(activity, self.splits))

    def alerts_in(self, buckets: DataFrame, delay: Column | None = None) -> DataFrame:
        """Return all alerts in `bucket_totals` output, with `history`, `current_x` and fences.

        A row with a `delay` of n is excluded from the first n runs that read its bucket.
        """
        has_arrived = F.lit(True) if delay is None else delay <= F.col("lag")
        values = {
            name: F.when(has_arrived, F.col(name).cast("double"))
            for name in ("users", *COUNTERS)
        }
        series = with_history(
            buckets,
            SERIES,
            "bucket_start",
            values,
            step=self.width,
            length=self.history_length,
        )
        likes = F.col("likes_history")
        views = F.col("views_history")
        ctr_history = [
            rounded_ctr_percent(likes[i], views[i]) for i in range(self.history_length)
        ]
        series = series.withColumns(
            {"ctr": rounded_ctr_percent(), "ctr_history": F.array(*ctr_history)}
        )
        metrics_with_fences = with_fences(
            _testable_metrics(series), "history", self.factor
        )
        rounded_fences = [
            F.round(fence, 6).alias(fence) for fence in ("lower_fence", "upper_fence")
        ]
        alerts = metrics_with_fences.where(is_outlier(F.col("current_x")))
        return alerts.select(*ALERT_KEY, "history", "current_x", *rounded_fences)


def alert_id() -> Column:
    """Build a unique string ID from the alert's key columns."""
    return F.concat_ws(
        "|", format_timestamp("bucket_start"), "metric", "split", "category"
    )


def alert_subject() -> Column:
    """Format the alert's subject line from its metric, slice and bucket."""
    return F.format_string(
        'Metric "%s" for %s = %s, bucket from %s UTC',
        "metric",
        "split",
        "category",
        format_timestamp("bucket_start"),
    )


def alert_text(heading: Column | str = "Alert!") -> Column:
    """Format the alert as a human-readable message."""
    details = concat_text(
        "The current value ",
        format_decimal(F.col("current_x")),
        " lies outside the expected range from ",
        format_decimal(F.col("lower_fence")),
        " to ",
        format_decimal(F.col("upper_fence")),
    )
    return concat_lines(heading, alert_subject(), details)


def _testable_metrics(series: DataFrame) -> DataFrame:
    """Unpivot to one row per testable metric of each service, with `history` and `current_x`."""
    all_buckets_have_views = F.least("views", F.array_min("views_history")) > 0
    metrics = [
        {
            "metric": F.lit(metric),
            "testable": (F.col("service") == service)
            & (all_buckets_have_views | (column != "ctr")),
            "history": F.col(f"{column}_history"),
            "current_x": F.col(column),
        }
        for metric, (service, column) in METRICS.items()
    ]
    return series.select(
        "split", "category", "bucket_start", explode_slices(metrics)
    ).where("testable")
