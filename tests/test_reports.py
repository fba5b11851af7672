"""Daily reports: metrics, message text, charts and retries."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from appvitals.plans.ingest.jobs import log_store_compaction
from appvitals.plans.reports import jobs
from appvitals.plans.reports.charts import CHART_POINTS
from appvitals.plans.reports.kpis import with_changes
from appvitals.sources.outbox import publish, read_published_messages
from tests.builders import (
    day,
    make_dataframe,
    make_like,
    make_message,
    corrupt_parquet,
    view,
)
from tests.compare import list_data_files, rows


def test_changes_compare_by_date_not_by_position(spark):
    days = [day(f"2024-01-{day_of_month}") for day_of_month in (22, 28, 29)]
    series = {"full": (80, 125, 100), "zero": (0, 125, 100), "gap": (80, None, 100)}
    values = [(name, *point) for name, xs in series.items() for point in zip(days, xs)]
    df = make_dataframe(
        spark, "metric string, event_date date, metric_value double", values
    ).dropna()
    latest = with_changes(df, ["metric"]).where("event_date = '2024-01-29'")
    assert rows(latest.select("metric", "dod", "wow")) == [
        ("full", -0.2, 0.25),
        ("gap", None, 0.25),
        ("zero", -0.2, None),
    ]


def test_mix_shift_alone_can_lower_ctr(spark, data):
    def make_events(date: str, ios: int, android: int) -> list[dict]:
        high_ctr_events = [view(1, date), view(1, date), make_like(1, date)]
        return high_ctr_events * ios + [view(2, date, os="Android")] * 2 * android

    data.add(
        feed_actions=make_events("2024-04-14", 3, 1) + make_events("2024-04-21", 1, 3)
    )
    effects = jobs.ctr_change_by_slice(spark, data.path, ["os"]).select(
        "mix_effect", "rate_effect"
    )
    assert rows(effects) == [(-18.75, 0), (-6.25, 0)]


def test_new_users_are_first_seen_per_service_in_90_day_lookback(spark, data):
    data.add(
        feed_actions=[
            view(1, "2024-04-15"),
            *[view(2, time, source="organic") for time in ("2024-01-22", "2024-04-16")],
            *[view(3, "2024-04-15"), view(3, "2024-04-18", source="organic")],
            *[view(4, "2024-01-23"), view(4, "2024-04-19")],
        ],
        message_actions=[make_message(1, 5, "2024-04-17")],
    )
    assert rows(jobs.new_users_by_source(spark, data.path)) == [
        (day("2024-04-15"), 2, 2, 1),
        (day("2024-04-16"), 1, 0, 1),
        (day("2024-04-17"), 1, 1, 0),
    ]


def test_feed_report_is_published_once_with_its_chart(
    spark, data, target, warehouse, fail_write
):
    report_events = [view(user, "2024-04-21") for user in range(1600)] + [
        make_like(1, "2024-04-21")
    ] * 50
    data.add(
        feed_actions=[*report_events, make_like(1, "2024-04-15"), view(1, "2024-04-22")]
    )
    fail_write("outbox/kind=feed_report")
    with pytest.raises(OSError):
        jobs.feed_daily_report(spark, data.path, target=target)
    for _ in range(2):
        jobs.feed_daily_report(spark, data.path, target=target)

    expected_text = (
        "Metrics for 2024-04-21:\nDAU: 1,600\nViews: 1,600\nLikes: 50\nCTR: 3.12%"
    )
    assert [
        row[1:] for row in rows(read_published_messages(warehouse, "feed_report"))
    ] == [("2024-04-21", "digest", expected_text)]
    chart_path = warehouse.table(CHART_POINTS).path
    [file] = list_data_files(chart_path)
    chart_data = (
        pq.ParquetFile(f"{chart_path}/{file}")
        .read(["series", "label", "y"])
        .to_pydict()
    )
    assert chart_data == {
        "series": ["ctr", "ctr", "dau", "dau", "likes", "likes", "views", "views"],
        "label": ["15 Apr", "21 Apr"] * 4,
        "y": [None, 3.12, 0.001, 1.6, 0.001, 0.05, 0.0, 1.6],
    }


def test_backfill_publishes_only_missing_reports(spark, data, target, warehouse):
    data.add(feed_actions=[view(1, "2024-04-21"), make_like(1, "2024-04-20")])
    jobs.feed_daily_report(spark, data.path, target=target)
    alert = {
        "day": F.lit(day("2024-04-20")),
        "key": F.lit("digest"),
        "text": F.lit("unrelated"),
    }
    publish(warehouse, spark.range(1), kind="alert", **alert)
    data.add(feed_actions=[view(2, "2024-04-21")])

    backfilled, existing = rows(
        jobs.feed_report_backfill(spark, data.path, target=target)
    )
    assert backfilled[2].endswith("CTR: n/a")
    assert "DAU: 1\n" in existing[2]
    assert rows(read_published_messages(warehouse, "alert")) == [
        ("alert", "2024-04-20", "digest", "unrelated")
    ]


def test_app_backfill_includes_days_without_events(spark, data):
    data.add(feed_actions=[view(1, "2024-04-18"), view(1, "2024-04-20")])
    digests = dict(rows(jobs.app_report_backfill(spark, data.path).drop("kind")))
    assert list(digests) == [
        f"2024-04-{day_of_month}" for day_of_month in (18, 19, 20, 21)
    ]
    assert "DAU: 0 (-100.00% on the day" in digests["2024-04-19"]


@pytest.mark.parametrize("job", [jobs.feed_report_backfill, jobs.app_report_backfill])
def test_backfill_scans_only_missing_days_and_lookback_window(
    spark, data, tmp_path, target, job
):
    data.add(
        feed_actions=[
            view(1, time) for time in ("2024-01-01", "2024-01-22", "2024-04-21")
        ],
        message_actions=[make_message(1, 2, "2024-01-01")],
    )
    store_path = str(tmp_path / "store")
    log_store_compaction(spark, data.path, batches=1, target=store_path)
    initial_count = job(spark, store_path, day("2024-04-21"), target).count()
    corrupt_parquet(f"{store_path}/feed_actions.parquet/event_date=2024-01-22")
    assert job(spark, store_path, target=target).count() == initial_count + 1


def test_app_report_text_with_no_messenger_activity(spark, data, target, warehouse):
    data.add(
        feed_actions=[
            *[view(user, "2024-04-14") for user in (1, 2, 3, 4)],
            *[view(1, "2024-04-20"), make_like(1, "2024-04-20")],
            *[view(1, "2024-04-21"), make_like(1, "2024-04-21")],
            *[view(5, "2024-04-21", os="Android", source="organic")] * 1999,
        ],
        message_actions=[make_message(1, 2, "2024-04-20")],
    )
    for _ in range(2):
        jobs.app_daily_report(spark, data.path, target=target)
    [(kind, period, _, text)] = rows(read_published_messages(warehouse, "app_report"))
    assert (kind, period) == ("app_report", "2024-04-21")
    assert text.splitlines() == [
        "App report for 2024-04-21",
        "",
        "Both services:",
        "Events: 2,001",
        "DAU: 2 (+100.00% on the day, -50.00% on the week)",
        "DAU by platform:",
        "    iOS: 1 (+0.00% on the day, -75.00% on the week)",
        "    Android: 1 (n/a on the day, n/a on the week)",
        "New users: 1 (+0.00% on the day, -75.00% on the week)",
        "New users by source:",
        "    ads: 0 (-100.00% on the day, -100.00% on the week)",
        "    organic: 1 (n/a on the day, n/a on the week)",
        "",
        "Feed:",
        "DAU: 2 (+100.00% on the day, -50.00% on the week)",
        "Likes: 1 (+0.00% on the day, n/a on the week)",
        "Views: 2,000 (+199900.00% on the day, +49900.00% on the week)",
        "CTR: 0.05% (-99.95% on the day, n/a on the week)",
        "Likes per user: 0.50 (-50.00% on the day, n/a on the week)",
        "",
        "Messenger:",
        "DAU: 0 (-100.00% on the day, n/a on the week)",
        "Messages: 0 (-100.00% on the day, n/a on the week)",
        "Messages per user: n/a (n/a on the day, n/a on the week)",
    ]
    point_counts = (
        warehouse.table(CHART_POINTS).read().groupBy("event_date", "figure").count()
    )
    complete_day = day("2024-04-20")
    assert rows(point_counts) == [
        (complete_day, "app", 7),
        (complete_day, "feed", 4),
        (complete_day, "messenger", 3),
    ]


@pytest.mark.parametrize(
    ("folder", "days", "checked"),
    [
        (
            "odd_dir",
            113,
            ["2023-12-31", "2024-02-02", "2024-04-14", "2024-04-20", "2024-04-21"],
        ),
        ("sample_dir", 112, ["2024-04-06", "2024-04-21"]),
    ],
)
def test_backfilled_app_digests_match_daily_runs(
    spark, request, target, warehouse, folder, days, checked
):
    data_dir = request.getfixturevalue(folder)
    for period in checked:
        jobs.app_daily_report(spark, data_dir, day(period) + timedelta(1), target)
    daily = rows(read_published_messages(warehouse, "app_report").drop("key"))
    backfilled = rows(jobs.app_report_backfill(spark, data_dir))
    assert len(backfilled) == days
    assert [row for row in backfilled if row[1] in checked] == daily
    assert rows(jobs.app_report_backfill(spark, data_dir, target=target)) == backfilled
