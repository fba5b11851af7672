"""Chart data points for the reports, independent of any plotting tool."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.text import format_day_label
from appvitals.operators.slices import explode_slices
from appvitals.sources.warehouse import TableSpec, Warehouse

CHART_POINTS = TableSpec(
    "chart_points",
    "figure string, panel string, series string, event_date date, label string, y double, "
    "run_date date, report string",
    partition_by=("run_date", "report"),
    sort_by=("figure", "series", "event_date"),
    summary=True,
)


class ChartSeries(NamedTuple):
    """A chart series that plots the column named by `series`, divided by `unit`."""

    figure: str
    panel: str
    series: str
    unit: int = 1


FEED_CHART = (
    ChartSeries("feed", "DAU, thousands", "dau", 1000),
    ChartSeries("feed", "Views, thousands", "views", 1000),
    ChartSeries("feed", "Likes, thousands", "likes", 1000),
    ChartSeries("feed", "CTR, %", "ctr"),
)

APP_CHARTS = (
    ChartSeries("app", "Events, thousands", "all_events", 1000),
    ChartSeries("app", "DAU", "users"),
    ChartSeries("app", "DAU", "users_ios"),
    ChartSeries("app", "DAU", "users_android"),
    ChartSeries("app", "New users", "users_new"),
    ChartSeries("app", "New users", "users_ads"),
    ChartSeries("app", "New users", "users_organic"),
    ChartSeries("feed", "DAU, thousands", "users_feed", 1000),
    ChartSeries("feed", "Views, thousands", "views", 1000),
    ChartSeries("feed", "Likes, thousands", "likes", 1000),
    ChartSeries("feed", "CTR, %", "ctr"),
    ChartSeries("messenger", "DAU", "users_msg"),
    ChartSeries("messenger", "Messages", "messages"),
    ChartSeries("messenger", "Messages per user", "mpu"),
)


def build_feed_chart(kpis: DataFrame) -> DataFrame:
    """Build the feed report's four series from the output of `compute_feed_kpis`."""
    return _build_chart_points(kpis, FEED_CHART)


def build_app_charts(panel: DataFrame) -> DataFrame:
    """Build the app report's fourteen series for days that have feed, messenger and new users."""
    is_complete = (
        (F.col("users_feed") > 0) & (F.col("users_msg") > 0) & (F.col("users_new") > 0)
    )
    return _build_chart_points(
        panel.where(is_complete).withColumnRenamed("events", "all_events"), APP_CHARTS
    )


def write_chart_points(
    warehouse: Warehouse, report: str, run_date: date, points: DataFrame
) -> None:
    """Write a report's chart points, overwriting the partition for that report and run date."""
    partition_cols = {"report": F.lit(report), "run_date": F.lit(run_date)}
    warehouse.table(CHART_POINTS).replace_partitions(points.withColumns(partition_cols))


def _build_chart_points(
    daily_metrics: DataFrame, series_specs: Sequence[ChartSeries]
) -> DataFrame:
    points = [
        {
            "series": F.lit(spec.series),
            "figure": F.lit(spec.figure),
            "panel": F.lit(spec.panel),
            "y": F.col(spec.series) / spec.unit,
        }
        for spec in series_specs
    ]
    return daily_metrics.select(
        "event_date",
        format_day_label("event_date").alias("label"),
        explode_slices(points),
    )
