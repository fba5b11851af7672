"""Test the anomaly alert rule, alert messages and root cause analysis."""

from datetime import timedelta
from itertools import product

import pytest

from appvitals.defaults import RUN_INSTANT
from appvitals.plans.alerts import jobs
from appvitals.sources.outbox import read_published_messages
from tests.builders import to_datetime, make_like, make_message, view
from tests.compare import to_sorted_records, rows

BUCKETS = [RUN_INSTANT - timedelta(minutes=15 * lag) for lag in (5, 4, 3, 2, 1)]


def test_alerts_only_outside_bounds_and_counts_empty_bucket_as_zero(spark, data):
    series = {
        "on lower": [10, 12, 14, 16, 7],
        "on upper": [10, 12, 14, 16, 19],
        "below": [10, 12, 14, 16, 6],
        "above": [10, 12, 14, 16, 20],
        "flat": [5, 5, 5, 5, 5],
        "flat then more": [5, 5, 5, 5, 6],
        "stopped": [10, 12, 14, 16, 0],
        None: [1, 1, 1, 1, 50],
    }
    data.add(
        message_actions=[
            make_message(None, 2, start, city=city)
            for city, counts in series.items()
            for start, count in zip(BUCKETS, counts)
            for _ in range(count)
        ]
    )
    alerts = jobs.anomaly_alert_run(spark, data.path, splits=["city"])
    assert rows(alerts.drop("alert_text")) == [
        ("messages", "city", city, series[city][:4], series[city][4])
        for city in ("above", "below", "flat then more", "stopped")
    ]


def test_ctr_alert_is_skipped_when_baseline_bucket_has_no_views(spark, data):
    feed = [view(1, start, os=os) for start, os in product(BUCKETS, ["iOS", "Android"])]
    missing_view = view(1, BUCKETS[1], os="Android")
    likes = [make_like(1, BUCKETS[4], os=os) for os in ("iOS", "Android")]
    data.add(feed_actions=[row for row in feed if row != missing_view] + likes)
    alerts = jobs.anomaly_alert_run(spark, data.path, splits=["os"]).where(
        "metric = 'ctr'"
    )
    assert rows(alerts.select("category", "current_x")) == [("iOS", 100.0)]


def test_alert_publishing_is_idempotent(spark, data, target, warehouse):
    data.add(
        message_actions=[
            make_message(None, 2, BUCKETS[4]),
            *[make_message(None, 2, RUN_INSTANT)] * 3,
        ]
    )
    for minutes in (0, 0, 15, 600):
        now = RUN_INSTANT + timedelta(minutes=minutes)
        jobs.anomaly_alert_run(spark, data.path, now, ["gender"], target)
    first, second = to_sorted_records(read_published_messages(warehouse, "alert"))
    assert first["text"] == (
        "Alert!\n"
        'Metric "messages" for gender = 0, bucket from 2024-04-22 19:47:17 UTC\n'
        "The current value 1.00 lies outside the expected range from 0.00 to 0.00"
    )
    assert "20:02:17" in second["text"] and "3.00" in second["text"]


def _make_feed_events(get_current_views, get_current_likes=lambda user: 1):
    """Build feed events for 480 users, each with four views and one like per bucket.

    The callbacks override each user's view and like counts in the last bucket.
    """
    combinations = product(
        [0, 1], ["Aton", "Bton", "Cton", None], [20, 30, 40], range(20)
    )
    users = [
        {"gender": gender, "city": city, "age": age}
        for gender, city, age, _ in combinations
    ]
    return [
        row
        for user_id, user in enumerate(users)
        for start in BUCKETS
        for row in [view(user_id, start, **user)]
        * (get_current_views(user) if start == BUCKETS[4] else 4)
        + [make_like(user_id, start, **user)]
        * (get_current_likes(user) if start == BUCKETS[4] else 1)
    ]


def _get_root_causes(spark, data, feed, metric):
    causes = jobs.anomaly_root_cause(spark, data.add(feed_actions=feed), splits=["os"])
    metric_causes = [
        row for row in to_sorted_records(causes) if row["metric"] == metric
    ]
    return [(row["cause"], round(row["explained_share"], 6)) for row in metric_causes]


def test_root_cause_identifies_injected_attribute_pair(spark, data):
    feed = _make_feed_events(
        lambda user: 40 if (user["gender"], user["city"]) == (1, "Bton") else 4
    )
    assert _get_root_causes(spark, data, feed, "views") == [
        ("os=iOS, gender=1, city=Bton", 1.0)
    ]


def test_root_cause_explains_recorded_incident(spark, large_dir, tmp_path):
    for filename in ("feed_actions.parquet", "message_actions.parquet"):
        (tmp_path / filename).symlink_to(f"{large_dir}/incident_{filename}")
    causes = jobs.anomaly_root_cause(spark, str(tmp_path), splits=["os"])
    android_causes = to_sorted_records(causes.where("category = 'Android'"))
    spike_causes = [row["cause"] for row in android_causes if row["metric"] == "views"]
    assert spike_causes == ["os=Android, gender=0, age=24, city=Velavik, source=ads"]
    outage_rows = [
        row
        for row in android_causes
        if row["metric"] == "message_users" and row["current"] == 0
    ]
    cities = {row["cause"].rpartition("city=")[2] for row in outage_rows}
    assert cities == {"Oskorna", "Tirimeth", "Zhanudar", "Ulmessel", "Dorvogrod"}


def test_root_cause_identifies_both_outage_locations(spark, data):
    def is_online(user):
        return user["city"] not in ("Aton", None)

    feed = _make_feed_events(lambda user: 4 * is_online(user), is_online)
    assert _get_root_causes(spark, data, feed, "feed_users") == [
        ("os=iOS, city unknown", 0.5),
        ("os=iOS, city=Aton", 0.5),
    ]


@pytest.mark.parametrize("down", [4, 5, 8])
def test_root_cause_identifies_every_city_in_outage(spark, data, down):
    feed = [
        view(user_id, start, city=f"town {user_id % 10}")
        for user_id, start in product(range(1000), BUCKETS)
        if user_id % 10 >= down or start != BUCKETS[4]
    ]
    assert _get_root_causes(spark, data, feed, "views") == [
        (f"os=iOS, city=town {i}", round(1 / down, 6)) for i in range(down)
    ]


def test_root_cause_can_include_all_attributes(spark, data):
    attribute_values = {
        "gender": [0, 1],
        "age": [20, 30],
        "country": "AB",
        "city": "CD",
        "source": "EF",
    }
    segments = [
        dict(zip(attribute_values, values))
        for values in product(*attribute_values.values())
    ]
    feed = [
        view(user_id, start, **segments[user_id % 32])
        for user_id, start in product(range(1600), BUCKETS)
    ]
    feed += [view(user_id, BUCKETS[4], **segments[0]) for user_id in range(2000, 2500)]
    top_cause = _get_root_causes(spark, data, feed, "feed_users")[0]
    assert top_cause == ("os=iOS, gender=0, age=20, country=A, city=C, source=E", 1.0)


def test_root_cause_explains_ctr_change(spark, data):
    feed = _make_feed_events(lambda user: 4, lambda user: user["age"] != 30)
    assert _get_root_causes(spark, data, feed, "ctr") == [("os=iOS, age=30", 1.0)]


def test_root_cause_traces_source_drop_to_platform_outage(spark, large_dir):
    causes = jobs.anomaly_root_cause(
        spark, large_dir, to_datetime("2024-04-03 18:15"), ["source"]
    )
    top_cause = causes.where("metric = 'feed_users' AND cause_rank = 1")
    assert rows(top_cause.select("cause", "current")) == [("source=organic, os=iOS", 0)]


def test_uniform_change_has_no_narrower_root_cause(spark, data):
    assert _get_root_causes(
        spark, data, _make_feed_events(lambda user: 8), "views"
    ) == [("os=iOS", 1.0)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_alert_has_a_root_cause(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_cols = ["metric", "split", "category"]
    causes = jobs.anomaly_root_cause(spark, data_dir).where("cause_rank = 1")
    assert rows(causes.select(*key_cols)) == rows(
        jobs.anomaly_alert_run(spark, data_dir).select(*key_cols)
    )
