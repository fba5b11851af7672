"""Tests for audience analyses on hand-computed cases, and for sketch accuracy."""

from datetime import timedelta

import pytest

from appvitals.plans.audience import jobs, sql
from tests.builders import to_datetime, day, make_message, view
from tests.compare import (
    assert_rows_equal,
    list_data_files,
    to_sorted_records,
    rows,
    run_sql,
)


def test_lifecycle_tracks_churn_and_reactivation(spark, data):
    data.add(
        feed_actions=[
            view(1, "2024-03-24"),
            view(1, "2024-04-08"),
            view(2, "2024-04-21"),
        ]
    )
    assert rows(jobs.audience_lifecycle(spark, data.path)) == [
        (day("2024-03-18"), "new", 1),
        (day("2024-03-25"), "gone", 1),
        (day("2024-04-08"), "old", 1),
        (day("2024-04-15"), "gone", 1),
        (day("2024-04-15"), "new", 1),
    ]


def test_lifecycle_by_month(spark, data):
    data.add(feed_actions=[view(1, "2024-01-31"), view(1, "2024-02-29")])
    assert rows(
        jobs.audience_lifecycle(spark, data.path, grain="month").drop("users")
    ) == [
        (day("2024-01-01"), "new"),
        (day("2024-02-01"), "old"),
        (day("2024-03-01"), "gone"),
    ]


def test_survival_treats_active_users_as_censored(spark, data):
    spans = [
        ("03-01", "03-01"),
        ("03-01", "03-03"),
        ("04-20", "04-21"),
        ("04-05", "04-08"),
    ]
    data.add(
        feed_actions=[
            view(user, f"2024-{date}")
            for user, span in enumerate(spans)
            for date in span
        ]
    )
    assert rows(jobs.user_survival_by_source(spark, data.path).drop("source")) == [
        (0, 4, 1, 0.75),
        (1, 3, 0, 0.75),
        (2, 2, 1, 0.375),
        (3, 1, 0, 0.375),
    ]


def test_retention_curve_fit_recovers_power_law(spark, data):
    retained_by_day = {0: 16, 1: 8, 4: 4, 16: 2}
    start = to_datetime("2024-03-01")
    data.add(
        feed_actions=[
            view(user, start + timedelta(n))
            for n, user_count in retained_by_day.items()
            for user in range(user_count)
        ]
    )
    [(_, points, *rates)] = rows(jobs.retention_curve_fit(spark, data.path))
    assert (points, rates) == (3, pytest.approx([0.5 / n**0.5 for n in (1, 30, 180)]))


@pytest.fixture
def crowded_dir(data) -> str:
    """Create logs with enough distinct users to force the sketches into estimation mode."""
    return data.add(
        feed_actions=[
            view(user, f"2024-04-{date}")
            for date, first_user in (("09", 0), ("15", 20_000), ("16", 30_000))
            for user in range(first_user, first_user + 40_000)
        ],
        message_actions=[
            make_message(user, 1, "2024-04-16") for user in range(60_000, 100_000)
        ],
    )


@pytest.mark.parametrize("folder", ["crowded_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.approx_active_users, sql.EXACT_ACTIVE_USERS_BY_PLATFORM),
        (jobs.approx_service_overlap, sql.EXACT_WEEKLY_OVERLAP),
    ],
    ids=["active users", "overlap"],
)
def test_sketch_estimates_are_within_three_percent(
    spark, request, folder, job, statement
):
    data_dir = request.getfixturevalue(folder)
    approx = to_sorted_records(job(spark, data_dir))
    exact = to_sorted_records(run_sql(statement, data_dir))
    for approx_row, exact_row in zip(approx, exact, strict=True):
        assert list(approx_row.items())[:2] == list(exact_row.items())[:2]
        for column in list(exact_row)[2:]:
            scale = exact_row["any_users" if column == "both_users" else column]
            assert abs(approx_row[column] - exact_row[column]) <= 0.03 * scale


def test_incremental_run_uses_stored_sketches_without_old_logs(
    spark, data, crowded_dir, target
):
    expected = jobs.approx_active_users(spark, crowded_dir).toArrow()
    jobs.approx_active_users(spark, crowded_dir, day("2024-04-16"), target=target)
    files_before = list_data_files(target)
    last_day_views = [
        view(user, "2024-04-16") for user in reversed(range(30_000, 70_000))
    ]
    data.replace("feed_actions", last_day_views * 2)
    actual = jobs.approx_active_users(
        spark, crowded_dir, first_date=day("2024-04-16"), target=target
    )
    assert_rows_equal(actual, expected)
    assert files_before < list_data_files(target)
