"""Format report digests and publish them to the outbox."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.text import (
    format_change,
    format_count,
    format_date,
    format_decimal,
    concat_text,
    concat_lines,
    format_percent,
)
from appvitals.sources.outbox import publish
from appvitals.sources.warehouse import Warehouse

FEED_REPORT = "feed_report"
APP_REPORT = "app_report"


def format_feed_digest() -> Column:
    """Format a row from `compute_feed_kpis` as the five-line feed digest."""
    return concat_lines(
        concat_text("Metrics for ", format_date("event_date"), ":"),
        concat_text("DAU: ", format_count(F.col("dau"))),
        concat_text("Views: ", format_count(F.col("views"))),
        concat_text("Likes: ", format_count(F.col("likes"))),
        concat_text("CTR: ", format_percent(F.col("ctr"))),
    )


def format_app_digests(scorecards: DataFrame) -> DataFrame:
    """Return one row per `report_date` with the three-section digest in `text`."""
    entry = F.struct("metric", F.struct("metric_value", "dod", "wow"))
    reports = scorecards.groupBy("report_date").agg(
        F.map_from_entries(F.collect_list(entry)).alias("figures")
    )
    text = concat_lines(
        concat_text("App report for ", format_date("report_date")),
        "",
        "Both services:",
        concat_text(
            "Events: ", format_count(F.col("figures")["events"]["metric_value"])
        ),
        _format_metric_line("DAU", "users"),
        "DAU by platform:",
        _format_metric_line("    iOS", "users_ios"),
        _format_metric_line("    Android", "users_android"),
        _format_metric_line("New users", "users_new"),
        "New users by source:",
        _format_metric_line("    ads", "users_ads"),
        _format_metric_line("    organic", "users_organic"),
        "",
        "Feed:",
        _format_metric_line("DAU", "users_feed"),
        _format_metric_line("Likes", "likes"),
        _format_metric_line("Views", "views"),
        _format_metric_line("CTR", "ctr", format_percent),
        _format_metric_line("Likes per user", "lpu", format_decimal),
        "",
        "Messenger:",
        _format_metric_line("DAU", "users_msg"),
        _format_metric_line("Messages", "messages"),
        _format_metric_line("Messages per user", "mpu", format_decimal),
    )
    return reports.select("report_date", text.alias("text"))


def publish_feed_digests(warehouse: Warehouse, kpis: DataFrame) -> None:
    """Publish a digest for each day from `compute_feed_kpis`, skipping those already published."""
    event_date = F.col("event_date")
    publish(
        warehouse,
        kpis,
        kind=FEED_REPORT,
        day=event_date,
        key=F.lit("digest"),
        text=format_feed_digest(),
    )


def publish_app_digests(warehouse: Warehouse, scorecards: DataFrame) -> None:
    """Publish a digest for each scorecard, skipping those already published."""
    digests = format_app_digests(scorecards)
    report_date = F.col("report_date")
    publish(
        warehouse,
        digests,
        kind=APP_REPORT,
        day=report_date,
        key=F.lit("digest"),
        text=F.col("text"),
    )


def _format_metric_line(
    label: str, metric: str, formatter: Callable[[Column], Column] = format_count
) -> Column:
    metric_struct = F.col("figures")[metric]
    return F.format_string(
        f"{label}: %s (%s on the day, %s on the week)",
        formatter(metric_struct["metric_value"]),
        format_change(metric_struct["dod"]),
        format_change(metric_struct["wow"]),
    )
