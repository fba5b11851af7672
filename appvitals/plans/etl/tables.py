"""Specs for the tables maintained by the daily load."""

from appvitals.sources.schemas import CUBE_COLUMNS
from appvitals.sources.warehouse import TableSpec

METRIC_CUBE = TableSpec(
    "metric_cube",
    CUBE_COLUMNS,
    partition_by=("event_date",),
    sort_by=("dimension", "dimension_value"),
    summary=True,
    filled="dimension",
)

REPAIRED_ARCHIVE = TableSpec(
    "metric_archive_repaired",
    f"{CUBE_COLUMNS}, balanced boolean",
    partition_by=("event_date",),
    sort_by=("dimension", "dimension_value"),
    summary=True,
)

USER_ACTIVITY = TableSpec(
    "user_activity_daily",
    "event_date date, user_id bigint, gender int, age int, os string, views bigint, likes bigint, "
    "messages_received bigint, messages_sent bigint, users_received bigint, users_sent bigint",
    partition_by=("event_date",),
    filled="views",
)

ACTION_LOG = TableSpec(
    "action_log",
    "service string, event_date date, time timestamp, user_id bigint, action string, "
    "post_id bigint, receiver_id bigint, gender int, age int, os string, source string",
    partition_by=("event_date",),
    filled="service",
)
