"""Tests for the main time series, dashboards and statistical tests against hand-computed values."""

import math
from hashlib import md5

import pytest

from appvitals.catalog import JOBS
from tests.builders import (
    DataFolder,
    make_assignment,
    to_datetime,
    day,
    make_experiment,
    make_like,
    make_message,
    view,
)
from tests.compare import to_sorted_records, rows

SUNDAY = day("2024-03-31")
MONDAY = day("2024-04-01")
TUESDAY_PARAMS = {"run_date": day("2024-04-02")}
OTHER_USER_ATTRIBUTES = {"os": "Android", "source": "organic"}


@pytest.fixture(scope="module")
def two_days(tmp_path_factory) -> str:
    """Create logs for Sunday and Monday.

    User 1 is active on both days and in both services, user 2 only views the feed, and user 3
    only sends messages, starting on Monday.
    """
    return DataFolder(tmp_path_factory.mktemp("two_days")).add(
        feed_actions=[
            *[view(1, "2024-03-31 10:00"), make_like(1, "2024-03-31 10:14:59")],
            view(2, "2024-03-31 23:59:59", **OTHER_USER_ATTRIBUTES),
            *[view(1, "2024-04-01 00:00")] * 2,
            *[view(None, "2024-04-01 00:05"), view(None, "2024-04-01 00:31")],
            make_like(1, "2024-04-01 00:30", os="Android"),
            view(1, "2024-04-01 00:30", action="View"),
        ],
        message_actions=[
            *[make_message(1, 2, "2024-04-01 09:00")] * 2,
            *[
                make_message(3, 9, "2024-04-01 09:10"),
                make_message(None, 1, "2024-04-01 09:15"),
            ],
        ],
        ad_campaigns=[{"campaign_id": 5, "campaign_date": SUNDAY}],
    )


CASES = {
    "feed_daily_metrics": (
        {},
        [(SUNDAY, 2, 2, 1, 3, 50, 0.5, 1), (MONDAY, 1, 2, 1, 3, 50, 1, 2)],
    ),
    "messenger_daily_metrics": ({}, [(MONDAY, 2, 3, 1.5)]),
    "app_dau_by_os": ({}, [(SUNDAY, 2, 1, 1), (MONDAY, 2, 2, 1)]),
    "audience_overview": (
        {},
        [
            *[("day", SUNDAY, 2, 2, 1, 50), ("day", MONDAY, 1, 4, 1, 25)],
            *[
                ("month", day("2024-03-01"), 2, 2, 1, 50),
                ("month", MONDAY, 1, 4, 1, 25),
            ],
            *[("week", day("2024-03-25"), 2, 2, 1, 50), ("week", MONDAY, 1, 4, 1, 25)],
        ],
    ),
    "intraday_metrics": (
        {"run_instant": to_datetime("2024-04-01 00:31")},
        [
            (to_datetime("2024-04-01 00:00"), 1, 1, 3, 0, 0),
            (to_datetime("2024-04-01 00:15"), 0, 1, 0, 0, None),
            (to_datetime("2024-04-01 00:30"), 1, 1, 0, 1, None),
        ],
    ),
    "service_overlap": (
        {"grains": ["day", "all"]},
        [
            *[
                ("all", None, name, 1, 1 / 3)
                for name in ("both", "feed_only", "messenger_only")
            ],
            ("day", SUNDAY, "feed_only", 2, 1),
            *[
                ("day", MONDAY, "both", 1, 0.5),
                ("day", MONDAY, "messenger_only", 1, 0.5),
            ],
        ],
    ),
    "retention_by_source": (
        TUESDAY_PARAMS,
        [
            *[("ads", SUNDAY, 0, 1, 1, 1), ("ads", SUNDAY, 1, 1, 1, 1)],
            *[("ads", MONDAY, 0, 1, 1, 1), ("organic", SUNDAY, 0, 1, 1, 1)],
        ],
    ),
    "campaign_retention": (
        TUESDAY_PARAMS,
        [
            *[(5, "campaign", 0, 1, 1, 1), (5, "campaign", 1, 1, 1, 1)],
            *[(5, "other_ads", 0, 1, 1, 1), (5, "other_ads", 1, 0, 0, None)],
        ],
    ),
    "audience_drop": (
        {"examined_date": MONDAY, "dimensions": ["source"]},
        [
            ("source", "ads", 2, 1 / 7, 13 / 7, 2),
            ("source", "organic", 0, 1 / 7, -1 / 7, 1),
        ],
    ),
    "user_messages_daily": (
        {},
        [
            *[(MONDAY, 1, 2, 1, 1, 0, 0), (MONDAY, 2, 0, 2, 0, 1, 0)],
            *[(MONDAY, 3, 1, 0, 1, 0, 0), (MONDAY, 9, 0, 1, 0, 1, 0)],
        ],
    ),
    "cross_service_adoption": (
        {},
        [
            (day("2024-03-25"), "feed", 2, 1, 1, 23),
            (MONDAY, "messenger", 1, 0, 0, None),
        ],
    ),
    "user_base_growth": (
        {},
        [(SUNDAY, "ads", 1, 1), (SUNDAY, "organic", 1, 1), (MONDAY, "ads", 1, 2)],
    ),
    "rolling_active_users": (
        TUESDAY_PARAMS,
        [
            *[("app", SUNDAY, 2, 2, 2, 1), ("app", MONDAY, 2, 3, 3, 2 / 3)],
            *[("feed", SUNDAY, 2, 2, 2, 1), ("feed", MONDAY, 1, 2, 2, 0.5)],
            ("messenger", MONDAY, 2, 2, 2, 1),
        ],
    ),
    "outage_gaps": (
        {"run_instant": to_datetime("2024-04-01 01:00")},
        [
            (
                "feed",
                "Android",
                to_datetime("2024-03-31 23:59:59"),
                to_datetime("2024-04-01 00:30"),
                1801,
                False,
            ),
            (
                "feed",
                "Android",
                to_datetime("2024-04-01 00:30"),
                to_datetime("2024-04-01 01:00"),
                1800,
                True,
            ),
            (
                "feed",
                "all",
                to_datetime("2024-03-31 10:14:59"),
                to_datetime("2024-03-31 23:59:59"),
                49500,
                False,
            ),
            (
                "feed",
                "iOS",
                to_datetime("2024-03-31 10:14:59"),
                to_datetime("2024-04-01 00:00"),
                49501,
                False,
            ),
        ],
    ),
    "top_posts": (
        {},
        [(day("2024-03-25"), 1, 1, 2, 1, 2, 50), (MONDAY, 1, 1, 4, 1, 1, 25)],
    ),
    "engagement_quartiles": (
        {},
        [
            *[
                (SUNDAY, "likes", 2, 0.25, 0.5, 0.75, 1),
                (SUNDAY, "views", 2, 1, 1, 1, 1),
            ],
            *[
                (MONDAY, "likes", 1, 1, 1, 1, 1),
                (MONDAY, "messages", 2, 1.25, 1.5, 1.75, 2),
            ],
            (MONDAY, "views", 1, 2, 2, 2, 2),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(spark, two_days, name):
    options, expected = CASES[name]
    assert rows(JOBS[name](spark, two_days, **options)) == expected


def test_15_minute_buckets_cover_full_days(spark, two_days):
    feed_df = JOBS["feed_bucket_metrics"](spark, two_days).where("category = 'iOS'")
    actual = [row[2:] for row in rows(feed_df)]
    assert len(actual) == 2 * 96
    assert [row for row in actual if row[1:] != (0, 0, 0, None)] == [
        (to_datetime("2024-03-31 10:00"), 1, 1, 1, 100),
        (to_datetime("2024-04-01 00:00"), 1, 3, 0, 0),
        (to_datetime("2024-04-01 00:30"), 1, 1, 0, 0),
    ]
    actual = rows(
        JOBS["message_bucket_metrics"](spark, two_days).where("split = 'source'")
    )
    assert len(actual) == 96
    assert [row[2:] for row in actual if row[4]] == [
        (to_datetime("2024-04-01 09:00"), 2, 3),
        (to_datetime("2024-04-01 09:15"), 0, 1),
    ]


def test_backtest_flags_series_start_and_end(spark, data):
    counts = {"10:00": 10, "10:15": 6, "10:30": 8, "10:45": 12}
    messages = [make_message(None, 1, f"2024-04-01 {time}", os=None) for time in counts]
    data.add(
        message_actions=[
            row for row, n in zip(messages, counts.values()) for _ in range(n)
        ]
    )
    assert [row[3:] for row in rows(JOBS["anomaly_backtest"](spark, data.path))] == [
        (to_datetime("2024-04-01 10:00"), [0, 0, 0, 0], 10, 0, 0),
        (to_datetime("2024-04-01 11:00"), [10, 6, 8, 12], 0, 3, 15),
    ]


def test_consecutive_upward_alerts_merge_into_one_episode(spark, data):
    events = [(1, "10:00"), (1, "10:15"), (2, "10:15"), (3, "10:29"), (3, "10:29")]
    data.add(
        message_actions=[
            make_message(user, 9, f"2024-04-01 {t}", os=None) for user, t in events
        ]
    )
    # The upper IQR fence for the history [0, 0, 0, 1] is 0.625.
    assert [row[3:] for row in rows(JOBS["alert_episodes"](spark, data.path))] == [
        (
            to_datetime("2024-04-01 10:00"),
            to_datetime("2024-04-01 10:30"),
            "up",
            2,
            2.375,
        )
    ]


def test_activity_outlier_must_strictly_exceed_upper_fence(spark, data):
    for date, counts in {
        "2024-03-31": (1, 2, 3, 4, 7),
        "2024-04-01": (1, 2, 3, 4, 30),
    }.items():
        data.add(feed_actions=[view(n, date) for n in counts for _ in range(n)])
    assert rows(JOBS["user_activity_outliers"](spark, data.path)) == [
        (MONDAY, 30, 30, 7, 0.75)
    ]


def test_absent_regular_is_attributed_to_latest_city(spark, data):
    last_days = {1: 3, 2: 5, 3: 3}
    views = [
        view(user, f"2024-04-0{n + 1}")
        for user, end in last_days.items()
        for n in range(end)
    ]
    data.add(
        feed_actions=views,
        message_actions=[make_message(1, 3, "2024-04-04", city="Bton")],
    )
    assert rows(
        JOBS["absent_regulars"](spark, data.path, run_date=day("2024-04-06"))
    ) == [
        (day("2024-04-05"), "Aland", "Aton", 1, 0, 0),
        (day("2024-04-05"), "Aland", "Bton", 1, 1, 1),
    ]


def test_welch_t_test_on_full_sample_and_subsamples(spark, data):
    likes = {1: 0, 2: 1, 3: 2, 4: 3}
    data.add(
        experiments=[make_experiment(1, "2024-04-01", "2024-04-01", kind="aa")],
        experiment_assignments=[
            make_assignment(1, user, user // 3) for user in (*likes, 5)
        ],
        feed_actions=[view(user, "2024-04-01") for user in likes] * 4
        + [
            make_like(user, "2024-04-01")
            for user, count in likes.items()
            for _ in range(count)
        ]
        + [make_like(1, "2024-04-02"), make_like(5, "2024-04-01")],
    )
    # With two degrees of freedom, p is 1 - t / sqrt(2 + t * t).
    stats = (math.sqrt(8), 2, 1 - math.sqrt(0.8))
    [ab_result] = rows(JOBS["ab_test_ctr"](spark, data.path))
    assert ab_result == pytest.approx((1, 2, 2, 0.125, 0.625, 0.5, *stats))
    replicates = to_sorted_records(
        JOBS["aa_test"](spark, data.path, replicates=20, fraction=0.75)
    )
    assert len(replicates) == 20
    for row in replicates:
        sampled = [
            md5(f"1:{row['replicate']}:{user}".encode()).hexdigest() < "c"
            for user in likes
        ]
        assert (row["n_control"], row["n_test"]) == (sum(sampled[:2]), sum(sampled[2:]))
        assert (row["t"], row["df"], row["p"]) == pytest.approx(
            stats if all(sampled) else (None,) * 3
        )
        assert row["rejected_share"] == 0
