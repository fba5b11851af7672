"""Tests for streaming jobs with out-of-order input, incremental runs and mid-batch failures."""

from concurrent.futures import ThreadPoolExecutor
from queue import Queue
from random import Random
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from appvitals.catalog import JOBS
from appvitals.defaults import CLOSED_UNTIL
from appvitals.sources.merged import MergedTable
from appvitals.sources.outbox import read_published_messages
from appvitals.streaming import jobs, sql
from appvitals.streaming.tables import late_rows
from tests.builders import (
    make_assignment,
    to_datetime,
    make_experiment,
    make_message,
    view,
)
from tests.compare import assert_matches_sql, list_data_files, to_sorted_records, rows
from tests.odd_data import make_edge_case_tables
from tests.stages import record_stages
from tests.test_against_sql import REFERENCE_QUERIES

STREAMING_TABLES = ("feed_actions", "message_actions", "export_lines")


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_bucket_metrics", "bucket_metrics"),
        ("stream_anomaly_alerts", "outbox/kind=alert"),
        ("stream_metric_cube", "metric_cube"),
        ("stream_daily_audience", "daily_audience"),
        ("stream_experiment_monitor", "experiment_days"),
        ("stream_dedupe_feed", "feed_events"),
        ("stream_ingest_exports", "export_quarantine"),
    ],
)
def test_out_of_order_input_matches_batch_result_after_restart(
    spark, data, target, fail_write, name, last_table
):
    tables = make_edge_case_tables(seed=2)
    for table_name in STREAMING_TABLES:
        Random(7).shuffle(tables[table_name])
    data.add(
        **{
            table: records[::2] if table in STREAMING_TABLES else records
            for table, records in tables.items()
        }
    )
    JOBS[name](spark, data.path, target=target)

    data.add(
        **{table_name: tables[table_name][1::2] for table_name in STREAMING_TABLES}
    )
    fail_write(last_table)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, data.path, target=target)
    assert_matches_sql(
        JOBS[name](spark, data.path, target=target), REFERENCE_QUERIES[name], data.path
    )


def test_micro_batch_rewrites_only_affected_date_partitions(spark, data, target):
    data.add(
        message_actions=[
            make_message(1, 2, "2024-04-19"),
            make_message(1, 2, "2024-04-20"),
        ]
    )
    jobs.stream_metric_cube(spark, data.path, target)
    files_before = list_data_files(f"{target}/metric_cube")
    data.add(message_actions=[make_message(1, 2, "2024-04-20 10:00")])
    cube_df = jobs.stream_metric_cube(spark, data.path, target).where(
        "dimension = 'os'"
    )
    assert rows(cube_df.select("messages_sent", "users_sent")) == [(1, 1), (2, 1)]
    assert [
        "2024-04-19" in file
        for file in files_before & list_data_files(f"{target}/metric_cube")
    ] == [True]


def test_polling_stream_ingests_new_files_until_stopped(spark, data, target):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_dedupe_feed, spark, data.path, target, poll_seconds=0
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        [query] = spark.streams.active
        try:
            for user_id in (1, 2, 1):
                data.add(feed_actions=[view(user_id, "2024-04-20")])
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result().select("user_id")) == [(1,), (2,)]


def test_late_row_moves_new_user_to_earlier_day(spark, data, target):
    data.add(feed_actions=[view(1, "2024-04-20")])
    jobs.stream_daily_audience(spark, data.path, target)
    data.add(message_actions=[make_message(1, 2, "2024-04-10")])
    daily_audience = to_sorted_records(
        jobs.stream_daily_audience(spark, data.path, target)
    )
    assert [(row["users"], row["new_users"]) for row in daily_audience] == [
        (1, 1),
        (1, 0),
    ]


def test_late_rows_correct_and_withdraw_alerts(
    spark, data, target, warehouse, fail_write
):
    def make_messages(event_time: str, count: int) -> list[dict]:
        return [make_message(None, 1, event_time, source=None)] * count

    def run_and_get_alerts() -> list[tuple]:
        alerts_df = jobs.stream_anomaly_alerts(
            spark, data.path, to_datetime("2024-04-21 00:15"), target
        )
        return rows(alerts_df.where("bucket_start = '2024-04-21'").select("current_x"))

    baseline_times = [f"2024-04-20 23:{minute}" for minute in ("00", "15", "30", "45")]
    data.add(message_actions=make_messages("2024-04-21", 2))
    assert run_and_get_alerts() == [(2.0,)]

    data.add(message_actions=make_messages("2024-04-21", 1))
    fail_write("outbox/kind=alert")
    with pytest.raises(StreamingQueryException):
        run_and_get_alerts()
    assert run_and_get_alerts() == [(3.0,)]

    data.add(
        message_actions=[
            row for event_time in baseline_times for row in make_messages(event_time, 3)
        ]
    )
    assert run_and_get_alerts() == run_and_get_alerts() == []
    published = to_sorted_records(
        read_published_messages(warehouse, "alert").where("period = '2024-04-21'")
    )
    headings = [row["text"].splitlines()[0] for row in published]
    assert headings == ["Alert!", "Alert corrected", "Alert withdrawn"]


@pytest.mark.parametrize("rows_of_a_later_day", [0, 1])
def test_bucket_is_evaluated_on_close_without_new_rows_for_its_day(
    spark, data, target, rows_of_a_later_day
):
    data.add(feed_actions=[view(None, "2024-04-10 12:00", source=None)])
    assert (
        rows(
            jobs.stream_anomaly_alerts(
                spark, data.path, to_datetime("2024-04-10 12:14"), target
            )
        )
        == []
    )
    for _ in range(rows_of_a_later_day):
        data.add(feed_actions=[view(None, "2024-04-20", source=None, os=None)])
    for closed_until in (to_datetime("2024-04-20"), None):
        assert rows(
            jobs.stream_anomaly_alerts(spark, data.path, closed_until, target)
        ) == [("views", "os", "iOS", to_datetime("2024-04-10 12:00"), 1.0)]


def test_live_buckets_are_independent_of_batch_boundaries(spark, data, target):
    tables = make_edge_case_tables()
    boundaries = [
        to_datetime(ts)
        for ts in (
            "2020-01-01",
            "2024-04-17 19:47:30",
            "2024-04-22 00:15",
            "2030-01-01",
        )
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        for table_name in STREAMING_TABLES[:2]:
            data.add(
                **{
                    table_name: [
                        row
                        for row in tables[table_name]
                        if start <= row["loaded_at"] < end
                    ]
                }
            )
        buckets_df = jobs.stream_live_buckets(
            spark, data.path, 15, min(end, CLOSED_UNTIL), target
        )
    assert assert_matches_sql(buckets_df, sql.PUNCTUAL_BUCKET_METRICS, data.path) > 0


def test_live_buckets_account_for_every_row_in_any_order(
    spark, data, target, warehouse
):
    delayed_event = view(4, "2024-04-21 08:00", loaded_at="2024-04-21 08:15:01")
    future_event = view(5, "2024-04-21 09:00", loaded_at="2024-04-21 08:59")
    out_of_order_event = view(6, "2024-04-20 00:01")
    for batch in (
        [view(1, "2024-04-20")],
        [
            view(2, "2024-04-19"),
            view(3, "2024-04-21"),
            delayed_event,
            future_event,
            out_of_order_event,
        ],
    ):
        buckets_df = jobs.stream_live_buckets(
            spark, data.add(feed_actions=batch), target=target
        )
    assert rows(buckets_df.where("split = 'os'").select("bucket_start", "views")) == [
        (to_datetime(f"2024-04-{day}"), 1) for day in (19, 20, 21)
    ]
    assert rows(late_rows(warehouse).read().select("user_id")) == [(4,), (5,), (6,)]


@pytest.mark.parametrize(
    "name",
    [
        *("stream_bucket_metrics", "stream_metric_cube", "stream_daily_audience"),
        *("stream_experiment_monitor", "stream_dedupe_feed"),
    ],
)
def test_late_row_does_not_shuffle_existing_date_partition(
    spark, data, target, shuffle_dir, name
):
    user_ids = Random(3).sample(range(2**60), 30_000)
    noon = "2024-04-10 12:00"
    data.add(
        feed_actions=[view(user_id, noon) for user_id in user_ids],
        message_actions=[make_message(user_id, 1, noon) for user_id in user_ids],
        experiments=[make_experiment(1, "2024-04-01", "2024-04-30")],
        experiment_assignments=[
            make_assignment(1, user_id, user_id % 2) for user_id in user_ids
        ],
    )
    JOBS[name](spark, data.path, target=target)
    data.add(feed_actions=[view(user_ids[0], noon), view(1, noon)])
    existing_shuffle_files = set(shuffle_dir.rglob("shuffle_*.data"))
    result_df = JOBS[name](spark, data.path, target=target)
    new_shuffle_files = (
        set(shuffle_dir.rglob("shuffle_*.data")) - existing_shuffle_files
    )
    # Random IDs compress poorly, so shuffling the existing partition would write at least 8 bytes per user.
    assert sum(file.stat().st_size for file in new_shuffle_files) < len(user_ids)
    assert_matches_sql(result_df, REFERENCE_QUERIES[name], data.path)


def test_deduplication_task_count_scales_with_event_volume(
    spark, data, target, monkeypatch
):
    original_merge_batch = MergedTable.merge_batch
    max_partition_sizes = []

    def merge_batch_spy(table: MergedTable, events_df, *args: int) -> None:
        partition_counts_df = events_df.groupBy(F.spark_partition_id()).count()
        max_partition_sizes.append(partition_counts_df.agg(F.max("count")).first()[0])
        original_merge_batch(table, events_df, *args)

    monkeypatch.setattr(MergedTable, "merge_batch", merge_batch_spy)
    monkeypatch.setattr("appvitals.session.ROWS_PER_TASK", 200)
    for user_count in (2000, 6000):
        data.add(
            feed_actions=[view(user_id, "2024-04-20") for user_id in range(user_count)]
        )
        assert jobs.stream_dedupe_feed(spark, data.path, target).count() == user_count
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 300


@pytest.mark.parametrize(("configured", "limit"), [("1g", 1024), ("1KB", 2**30)])
def test_backlog_is_deduplicated_in_small_input_splits(
    spark, data, target, settings, monkeypatch, configured, limit
):
    original_add_new_events = jobs.add_new_events
    split_row_counts = []

    def add_new_events_spy(table: MergedTable, batch_df, batch_id: int) -> None:
        split_row_counts.extend(
            rows(batch_df.groupBy(F.spark_partition_id()).count().select("count"))
        )
        original_add_new_events(table, batch_df, batch_id)

    monkeypatch.setattr(jobs, "add_new_events", add_new_events_spy)
    monkeypatch.setattr("appvitals.session.SPLIT_BYTES", limit)
    config_key = "spark.sql.files.maxPartitionBytes"
    settings({config_key: configured})
    for user_id in (1, 2) * 6:
        data.add(feed_actions=[view(user_id, "2024-04-20")])
    assert jobs.stream_dedupe_feed(spark, data.path, target).count() == 2
    assert split_row_counts == [(1,)] * 12
    assert spark.conf.get(config_key) == configured


def test_deduplication_reads_each_batch_once(spark, data, target):
    for day, expected_count in (("2024-04-19", 3000), ("2024-04-20", 6000)):
        data.add(feed_actions=[view(user_id, day) for user_id in range(3000)])
        with record_stages(spark) as stages:
            events_df = jobs.stream_dedupe_feed(spark, data.path, target)
        assert sum(stage.rows_read for stage in stages) // 3000 == 1
        assert events_df.count() == expected_count


def test_deduplication_handles_nulls_and_empty_batches(spark, data, target):
    events = [
        view(None, "2024-04-20", city=city)
        for city in (None, "", "Aton", "aton", "Aton ")
    ]
    redelivered = [event | {"loaded_at": to_datetime("2024-04-22")} for event in events]
    for batch, expected_count in (
        ([], 0),
        (events[:2] * 2, 2),
        ([], 2),
        (redelivered + events, 5),
    ):
        result_df = jobs.stream_dedupe_feed(spark, data.add(feed_actions=batch), target)
        assert (
            assert_matches_sql(result_df, sql.DISTINCT_FEED_EVENTS, data.path)
            == expected_count
        )


def test_polling_stream_alerts_during_total_outage(spark, data, target, warehouse):
    data.add(
        feed_actions=[
            view(None, f"2024-04-10 11:{minute}", os=None)
            for minute in ("00", 15, 30, 45)
        ]
    )
    polling_states = Queue()

    def clock():
        is_polling = any(
            not query.status["isTriggerActive"] for query in spark.streams.active
        )
        polling_states.put(is_polling)
        return to_datetime("2024-04-10 12:15" if is_polling else "2024-04-10 12:00")

    with ThreadPoolExecutor(1) as pool:
        options = {"target": target, "poll_seconds": 1, "clock": clock}
        future = pool.submit(jobs.stream_anomaly_alerts, spark, data.path, **options)
        try:
            while not polling_states.get(timeout=300):
                pass
            polling_states.get(timeout=300)
            alert_keys = rows(read_published_messages(warehouse, "alert").select("key"))
            assert (
                "2024-04-10 12:00:00|views|source|ads",
            ) in alert_keys and not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_scheduled_alerts_use_point_in_time_data_and_recover_from_failure(
    spark, data, target, warehouse, fail_write
):
    def make_message_at(event_time: str, loaded_at: str | None = None) -> dict:
        event_ts = f"2024-04-10 {event_time}"
        load_ts = f"2024-04-10 {loaded_at or event_time}"
        return make_message(None, 1, event_ts, os=None, loaded_at=load_ts)

    def clock():
        yield to_datetime("2024-04-10 12:15")
        data.add(
            message_actions=[
                make_message_at("12:00", loaded_at="12:20"),
                make_message_at("12:15"),
            ]
        )
        yield to_datetime("2024-04-10 12:31")

    data.add(
        message_actions=[
            make_message_at(f"11:{minute}") for minute in ("00", 15, 30, 45)
        ]
    )
    fail_write("outbox/kind=alert")
    with pytest.raises(OSError):
        jobs.stream_alerts_by_clock(spark, data.path, target=target, clock=clock())
    alerts_df = jobs.stream_alerts_by_clock(
        spark, data.path, target=target, clock=clock()
    )
    assert rows(alerts_df.select("run_at", "current_x")) == [
        (to_datetime("2024-04-10 11:15"), 1.0),
        (to_datetime("2024-04-10 11:30"), 1.0),
        (to_datetime("2024-04-10 12:15"), 0.0),
    ]
    assert read_published_messages(warehouse, "alert").count() == 3
