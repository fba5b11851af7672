"""Tests for the daily load and its tables: reruns, failure recovery and late-arriving rows."""

import pytest
from pyspark.errors import StreamingQueryException

from appvitals.plans.etl import jobs, sql, tables
from tests.builders import (
    to_datetime,
    day,
    make_like,
    make_message,
    make_profile,
    corrupt_parquet,
    view,
)
from tests.compare import assert_matches_sql, assert_rows_equal, list_data_files, rows

NOON = "2024-04-21 12:00"
SECOND_USER_ATTRIBUTES = {"gender": 1, "age": 30, "os": "Android"}
THIRD_USER_ATTRIBUTES = {"gender": 1}


@pytest.fixture
def three_users(data) -> str:
    return data.add(
        feed_actions=[
            *[
                view(1, NOON),
                view(1, NOON),
                make_like(1, NOON),
                view(3, NOON, **THIRD_USER_ATTRIBUTES),
            ],
            *[view(1, "2024-04-20 23:59:59"), view(1, "2024-04-22 00:00:00")],
        ],
        message_actions=[
            *[make_message(1, 2, NOON), make_message(1, 2, NOON)],
            *[
                make_message(2, 1, NOON, **SECOND_USER_ATTRIBUTES),
                make_message(3, 2, NOON, **THIRD_USER_ATTRIBUTES),
            ],
        ],
        user_profiles=[
            make_profile(1, 1, "2024-01-01"),
            make_profile(2, 2, NOON, **SECOND_USER_ATTRIBUTES),
            make_profile(3, 2, "2024-04-21 12:00:01", age=99),
        ],
    )


def test_daily_cube_aggregates_by_dimension(spark, three_users):
    assert rows(jobs.daily_metric_cube(spark, three_users).drop("event_date")) == [
        ("age", "20", 3, 1, 3, 3, 2, 2),
        ("age", "30", 0, 0, 1, 1, 1, 1),
        ("gender", "0", 2, 1, 2, 2, 1, 1),
        ("gender", "1", 1, 0, 2, 2, 2, 2),
        ("os", "Android", 0, 0, 1, 1, 1, 1),
        ("os", "iOS", 3, 1, 3, 3, 2, 2),
    ]


def test_receiver_cube_aggregates_by_receiver_profile(spark, three_users):
    assert rows(
        jobs.metric_cube_by_receiver(spark, three_users).drop("event_date")
    ) == [
        ("age", "20", 1, 1),
        ("age", "30", 3, 2),
        ("gender", "0", 1, 1),
        ("gender", "1", 3, 2),
        ("os", "Android", 3, 2),
        ("os", "iOS", 1, 1),
    ]


def test_daily_loads_with_rerun_match_backfill(spark, three_users, target, warehouse):
    jobs.daily_metric_cube(spark, three_users, day("2024-04-21"), target)
    first_day_files = list_data_files(target)
    for _ in range(2):
        jobs.daily_metric_cube(spark, three_users, day("2024-04-22"), target)
    assert first_day_files < list_data_files(target)
    backfill_df = jobs.daily_metric_cube_backfill(
        spark, three_users, last_date=day("2024-04-21")
    )
    assert_rows_equal(warehouse.table(tables.METRIC_CUBE).read(), backfill_df)


def test_catalog_table_exposes_new_partitions(spark, three_users, target):
    counts = []
    for run_date in ("2024-04-01", "2024-04-21", "2024-04-22", "2024-04-22"):
        jobs.daily_metric_cube(
            spark, three_users, day(run_date), target, "daily_metrics"
        )
        counts += rows(
            spark.sql("SELECT count(DISTINCT event_date), count(*) FROM daily_metrics")
        )
    assert counts == [(0, 0), (1, 3), (2, 9), (2, 9)]


def test_catch_up_resumes_after_write_failure(spark, odd_dir, target, fail_write):
    fail_write("metric_cube", skip=2)
    with pytest.raises(OSError):
        jobs.metric_cube_catch_up(spark, odd_dir, target=target)
    committed_files = list_data_files(target)

    result_df = jobs.metric_cube_catch_up(spark, odd_dir, target=target)
    assert committed_files < list_data_files(target)
    archived_count = 5
    loaded_count = len(list_data_files(target)) - 5
    assert len(committed_files) == archived_count + (loaded_count + 1) // 2
    assert_matches_sql(result_df, sql.METRIC_CUBE_CATCH_UP, odd_dir)


def test_restatement_overwrites_only_partitions_with_late_rows(
    spark, data, target, warehouse
):
    data.add(
        feed_actions=[
            view(1, "2024-04-19"),
            view(1, "2024-04-20", loaded_at="2024-04-21 11:30"),
        ]
    )
    jobs.daily_metric_cube_backfill(spark, data.path, target=target)
    files_before = list_data_files(target)
    data.add(
        feed_actions=[view(2, "2024-04-19", loaded_at="2024-04-20 11:30:01", os=None)]
    )
    for _ in range(2):
        changes_df = jobs.metric_cube_late_restatement(spark, data.path, target=target)
        assert rows(
            changes_df.select("dimension_value", "late_rows", "old_views", "views")
        ) == [
            ("0", 1, 1, 2),
            ("20", 1, 1, 2),
            (None, 1, 0, 1),
        ]
        cube_df = warehouse.table(tables.METRIC_CUBE).read()
        assert_matches_sql(cube_df, sql.METRIC_CUBE_HISTORY, data.path)
    assert [
        "2024-04-20" in file for file in files_before & list_data_files(target)
    ] == [True]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.unified_action_log, sql.UNIFIED_ACTION_LOG),
        (jobs.user_activity_daily, sql.USER_ACTIVITY_DAILY),
        (jobs.metric_archive_repair, sql.METRIC_ARCHIVE_REPAIR),
    ],
    ids=["action log", "user activity", "archive"],
)
def test_rerun_is_idempotent(spark, odd_dir, target, job, statement):
    job(spark, odd_dir, target=target)
    assert_matches_sql(job(spark, odd_dir, target=target), statement, odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_metric_cube_backfill,
        jobs.unified_action_log,
        jobs.user_activity_daily,
    ],
)
def test_single_day_rerun_overwrites_only_its_partition(
    spark, three_users, target, job
):
    expected = rows(job(spark, three_users, target=target))
    files_before = list_data_files(target)
    assert (
        rows(job(spark, three_users, day("2024-04-21"), day("2024-04-21"), target))
        == expected
    )
    assert [
        "2024-04-21" in file for file in files_before - list_data_files(target)
    ] == [True]


@pytest.mark.parametrize(
    "job",
    [jobs.daily_metric_cube, jobs.daily_metric_cube_backfill, jobs.unified_action_log],
)
def test_rerun_clears_partition_without_source_rows(spark, data, target, job):
    assert rows(job(spark, data.add(feed_actions=[view(1, NOON)]), target=target))
    assert rows(job(spark, data.replace("feed_actions", []), target=target)) == []


def test_first_seen_upsert_handles_tied_load_times_and_lagging_source(
    spark, data, target
):
    jobs.user_first_seen_upsert(
        spark, data.add(feed_actions=[view(1, NOON)]), target=target
    )
    data.add(
        feed_actions=[view(2, NOON)],
        message_actions=[make_message(3, 1, "2024-04-21 11:59")],
    )
    merged_df = jobs.user_first_seen_upsert(spark, data.path, target=target)
    assert assert_matches_sql(merged_df, sql.USER_FIRST_SEEN, data.path) == 3


def test_profile_upsert_skips_processed_files(spark, data, target):
    jobs.user_profile_upsert(
        spark, data.add(user_profiles=[make_profile(1, 1, NOON)]), target=target
    )
    corrupt_parquet(f"{data.path}/user_profiles.parquet/part-1.parquet")
    data.add(user_profiles=[make_profile(2, 2, NOON)])
    assert jobs.user_profile_upsert(spark, data.path, target=target).count() == 2


def test_first_seen_upsert_recovers_with_different_batch_counts(
    spark, odd_dir, target, fail_write
):
    fail_write("user_first_seen_merges", skip=2)
    with pytest.raises(StreamingQueryException, match="the job was stopped"):
        jobs.user_first_seen_upsert(spark, odd_dir, batches=3, target=target)
    for batches in (2, 1):
        result_df = jobs.user_first_seen_upsert(spark, odd_dir, batches, target)
        assert_matches_sql(result_df, sql.USER_FIRST_SEEN, odd_dir)


def test_first_seen_upsert_needs_only_new_batch_and_target_table(spark, data, target):
    data.add(feed_actions=[view(1, "2024-04-10")])
    jobs.user_first_seen_upsert(spark, data.path, target=target)
    data.replace(
        "feed_actions", [view(1, "2024-04-08", loaded_at="2024-04-11", source=None)]
    )
    assert rows(jobs.user_first_seen_upsert(spark, data.path, target=target)) == [
        ("feed", 1, to_datetime("2024-04-08"), to_datetime("2024-04-10"), None, 2)
    ]


def test_profile_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, data, target
):
    data.add(
        user_profiles=[
            make_profile(10 + user, user, "2024-03-01", age=None) for user in (1, 2, 3)
        ]
    )
    jobs.user_profile_upsert(spark, data.path, target=target)
    older = (20, 1, "2024-02-01")
    tied = (21, 2, "2024-03-01")
    newer = (5, 3, "2024-04-01")
    data.replace(
        "user_profiles", [make_profile(*change) for change in (older, tied, newer)]
    )
    for _ in range(2):
        current_df = jobs.user_profile_upsert(spark, data.path, target=target)
        assert rows(current_df.select("user_id", "change_id", "age")) == [
            (1, 11, None),
            (2, 21, 20),
            (3, 5, 20),
        ]
