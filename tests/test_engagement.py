"""Tests for sessions, likes and replies, covering boundary conditions and data skew."""

from datetime import timedelta
from random import Random

import pytest

from appvitals.plans.engagement import jobs, sql
from appvitals.plans.etl.jobs import metric_cube_by_receiver
from appvitals.plans.etl.sql import METRIC_CUBE_BY_RECEIVER
from tests.builders import to_datetime, make_like, make_message, make_profile, view
from tests.compare import assert_matches_sql, rows


def test_gap_equal_to_timeout_does_not_split_session(spark, data):
    data.add(
        feed_actions=[
            view(1, "2024-04-20 23:45"),
            make_like(1, "2024-04-21 00:45:00.000001"),
        ],
        message_actions=[make_message(1, 2, "2024-04-21 00:15")],
    )
    first, second = rows(jobs.user_sessions(spark, data.path))
    assert first == (
        1,
        to_datetime("2024-04-20 23:45"),
        to_datetime("2024-04-21 00:15"),
        2,
        1,
        0,
        1,
    )
    assert second[3:] == (1, 0, 1, 0)


def test_like_matches_latest_view_at_or_before_it(spark, data):
    data.add(
        feed_actions=[
            *[
                view(1, time)
                for time in ("2024-01-01", "2024-04-21 10:00", "2024-04-21 11:00")
            ],
            *[
                make_like(1, time)
                for time in ("2024-04-21 10:00", "2024-04-21 10:00:30")
            ],
            make_like(1, "2024-04-21 12:00", post_id=2),
            *[view(None, "2024-04-21"), make_like(None, "2024-04-21")],
        ]
    )
    assert rows(jobs.likes_matched_to_views(spark, data.path))[0][1:] == (4, 2, 2, 15.0)


def test_reply_must_be_strictly_later_and_within_one_day(spark, data):
    data.add(
        message_actions=[
            *[
                make_message(1, 2, "2024-04-20 10:00"),
                make_message(2, 1, "2024-04-20 10:00"),
            ],
            *[
                make_message(3, 4, "2024-04-20 10:00"),
                make_message(4, 3, "2024-04-21 10:00"),
            ],
            *[
                make_message(5, 6, "2024-04-20 10:00"),
                make_message(6, 5, "2024-04-21 10:00:00.000001"),
            ],
        ]
    )
    daily_metrics = [
        row[1:] for row in rows(jobs.messenger_reply_rate(spark, data.path))
    ]
    assert daily_metrics == [(4, 1, 0.25, 86400.0), (2, 0, 0.0, None)]


def test_like_matching_is_exact_for_skewed_user_post_key(spark, data):
    times = [
        to_datetime("2024-04-21") + timedelta(seconds=2 * step)
        for step in range(40_000)
    ]
    views = [view(1, time) for step, time in enumerate(times) if step % 100 < 20]
    data.add(
        feed_actions=views
        + [make_like(1, time) for time in times]
        + [make_like(2, times[5])]
    )
    assert rows(jobs.likes_matched_to_views(spark, data.path))[0][1:] == (
        40_001,
        40_000,
        1,
        61.0,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (metric_cube_by_receiver, METRIC_CUBE_BY_RECEIVER),
        (jobs.user_sessions, sql.USER_SESSIONS),
    ],
    ids=["profiles", "sessions"],
)
def test_job_matches_sql_with_skewed_recipient(spark, data, job, statement):
    rng = Random(8)

    def random_time():
        return to_datetime("2024-04-19") + timedelta(seconds=rng.randrange(3 * 86400))

    data.add(
        message_actions=[
            make_message(rng.randrange(50), 1, random_time()) for _ in range(50_000)
        ],
        user_profiles=[make_profile(i, 1, random_time(), age=i) for i in range(200)],
    )
    assert_matches_sql(job(spark, data.path), statement, data.path)
