"""Merge recovered events into the feed log without duplicating existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import on_dates
from appvitals.operators.lineage import materialize
from appvitals.sources.warehouse import Table, collect_distinct_dates

# Exported lines have no post id, so these are the only fields available for the merge key.
EVENT_KEY = ("time", "user_id", "action", "gender", "age", "os", "source")


def refresh_feed_copy(target: Table, feed: DataFrame) -> None:
    """Copy the feed log's date partitions that are missing, incomplete or stale in `target`.

    Recovered events are stored in separate partitions, which are not overwritten.
    """
    if not target.read().isEmpty():
        target_counts = _count_daily_rows(
            target.read().where(~F.col("recovered")), "rows"
        )
        stale_dates = collect_distinct_dates(
            _count_daily_rows(feed, "rows").subtract(target_counts)
        )
        if not stale_dates:
            return
        feed = feed.where(on_dates(stale_dates))
    target.replace_partitions(feed.withColumn("recovered", F.lit(False)))


def merge_events(target: Table, valid_lines: DataFrame) -> DataFrame:
    """Deduplicate `valid_lines`, insert events missing from `target` and return daily merge counts.

    An inserted row's `loaded_at` is the event's earliest `exported_at`.
    """
    events = materialize(
        valid_lines.groupBy("event_date", *EVENT_KEY).agg(
            F.count("*").alias("lines"), F.min("exported_at").alias("loaded_at")
        )
    )
    rows_before = materialize(_count_daily_rows(target.read(), "rows_before"))
    new_events = materialize(target.missing(events, EVENT_KEY))
    null_columns = {
        name: F.lit(None) for name in target.schema.names if name not in events.columns
    }
    target.append(new_events.withColumns(null_columns | {"recovered": F.lit(True)}))
    return (
        _count_daily_rows(target.read(), "rows_after")
        .join(rows_before, "event_date", "left")
        .join(_count_daily_rows(new_events, "inserted"), "event_date", "left")
        .join(
            events.groupBy("event_date").agg(F.sum("lines").alias("lines")),
            "event_date",
            "left",
        )
        .fillna(0)
        .withColumn("skipped", F.col("lines") - F.col("inserted"))
        .select("event_date", "rows_before", "inserted", "skipped", "rows_after")
    )


def _count_daily_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("event_date").agg(F.count("*").alias(alias))
