"""Target tables for exported lines."""

from appvitals.functions.metrics import FEED, MESSENGER
from appvitals.sources.schemas import RAW_TABLES
from appvitals.sources.warehouse import TableSpec

_LEADING_COLUMNS = "line_id bigint, time timestamp, user_id bigint"
_TRAILING_COLUMNS = "gender int, age int, os string, source string, exported_at timestamp, event_date date"

EXPORT_TABLES = {
    FEED: TableSpec(
        "feed_export",
        f"{_LEADING_COLUMNS}, action string, {_TRAILING_COLUMNS}",
        ("event_date",),
    ),
    MESSENGER: TableSpec(
        "message_export",
        f"{_LEADING_COLUMNS}, receiver_id bigint, {_TRAILING_COLUMNS}",
        ("event_date",),
    ),
}

QUARANTINE = TableSpec(
    "export_quarantine",
    "line_id bigint, service string, reason string, raw_line string, exported_at timestamp, "
    "export_month date",
    partition_by=("export_month",),
)

MERGED_FEED = TableSpec(
    "feed_merged",
    f"{RAW_TABLES['feed_actions']}, event_date date, recovered boolean",
    partition_by=("event_date", "recovered"),
)
