"""Outbox of notification messages awaiting exactly-once delivery.

Each message is a row (`kind`, `period`, `key`, `text`), where `period` is the date it refers to.
The outbox is append-only, so a chat bot or mailer can consume it as a file stream.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import truncate_to_period
from appvitals.functions.text import format_date
from appvitals.sources.warehouse import (
    Table,
    TableSpec,
    Warehouse,
    collect_distinct_dates,
)


def publish(
    warehouse: Warehouse,
    rows: DataFrame,
    *,
    kind: str,
    day: Column,
    key: Column,
    text: Column,
) -> None:
    """Publish one message per row, skipping any whose kind, day and key are already published."""
    messages_df = rows.select(
        format_date(day).alias("period"),
        key.alias("key"),
        text.alias("text"),
        truncate_to_period(day, "month").alias("month"),
    )
    _get_partition_table(warehouse, kind).insert_missing(messages_df, ["period", "key"])


def read_published_messages(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read the outbox messages of the given kind."""
    messages_df = _get_partition_table(warehouse, kind).read()
    return messages_df.select(F.lit(kind).alias("kind"), "period", "key", "text")


def get_published_days(warehouse: Warehouse, kind: str) -> list[date]:
    """Return the sorted dates covered by published messages of the given kind."""
    return collect_distinct_dates(
        read_published_messages(warehouse, kind).select(
            F.to_date("period").alias("event_date")
        )
    )


def _get_partition_table(warehouse: Warehouse, kind: str) -> Table:
    """Return the `kind` partition as its own table, so different jobs can publish concurrently."""
    spec = TableSpec(
        f"outbox/kind={kind}",
        "period string, key string, text string, month date",
        partition_by=("month",),
        sort_by=("period", "key"),
    )
    return warehouse.table(spec)
