"""Definitions of the tables written only by streaming jobs."""

from appvitals.sources.merged import MergedTable
from appvitals.sources.warehouse import TableSpec, Warehouse

_BY_DAY = ("event_date",)

_FEED_EVENT = (
    "user_id bigint, post_id bigint, action string, time timestamp, gender int, age int, "
    "country string, city string, os string, source string, event_date date"
)

LIVE_BUCKETS = TableSpec(
    "live_buckets",
    "service string, split string, category string, bucket_start timestamp, users bigint, "
    "views bigint, likes bigint, messages bigint, event_date date",
    _BY_DAY,
    summary=True,
)

DAILY_AUDIENCE = TableSpec(
    "daily_audience",
    "event_date date, users bigint, feed_only bigint, messenger_only bigint, "
    "both_services bigint, new_users bigint",
    _BY_DAY,
    summary=True,
)

EXPERIMENT_DAYS = TableSpec(
    "experiment_days",
    "experiment_id bigint, exp_group int, event_date date, viewers bigint, views bigint, "
    "likes bigint, ctr double",
    _BY_DAY,
    summary=True,
)

ALERT_JOURNAL = TableSpec(
    "alert_journal",
    "metric string, split string, category string, bucket_start timestamp, current_x double, "
    "revision int, text string, event_date date",
    _BY_DAY,
    summary=True,
)

ALERT_PROGRESS = TableSpec("alert_progress", "tested_until timestamp")

CLOCKED_ALERTS = TableSpec(
    "clocked_alerts",
    "metric string, split string, category string, bucket_start timestamp, current_x double, "
    "text string, event_date date",
    _BY_DAY,
    summary=True,
)

CLOCK_PROGRESS = TableSpec("clock_progress", "judged_until timestamp")


def feed_events(warehouse: Warehouse) -> MergedTable:
    """Return the table of deduplicated feed events, stored in files sorted by time."""
    return MergedTable(
        warehouse, "feed_events", _FEED_EVENT, by_day=True, sort_by=("time",)
    )


def late_rows(warehouse: Warehouse) -> MergedTable:
    """Return the table of feed and messenger rows excluded from the live buckets."""
    schema = f"service string, {_FEED_EVENT}, receiver_id bigint, loaded_at timestamp"
    return MergedTable(warehouse, "live_late_rows", schema, by_day=True)
