"""Date-partitioned log ingestion and compaction, including failure recovery and reruns."""

from contextlib import suppress
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from appvitals.catalog import JOBS
from appvitals.defaults import RUN_DATE
from appvitals.plans.ingest.jobs import log_store_compaction
from appvitals.plans.ingest.sql import STORED_LOG_DAYS
from appvitals.plans.ingest.store import LogStore
from appvitals.sources.inputs import Inputs, StreamInputs
from appvitals.sources.warehouse import Table
from tests.builders import make_message, view
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    to_sorted_records,
    rows,
)
from tests.stages import record_stages
from tests.test_against_sql import REFERENCE_QUERIES


def test_store_matches_source_after_failure_and_supports_downstream_jobs(
    spark, odd_dir, target, fail_write
):
    fail_write("feed_actions.parquet", skip=1)
    with pytest.raises(StreamingQueryException):
        log_store_compaction(spark, odd_dir, batches=3, target=target)
    daily_stats = log_store_compaction(spark, odd_dir, target=target)
    assert_matches_sql(
        daily_stats.drop("files_before", "files_after"), STORED_LOG_DAYS, odd_dir
    )
    for day in to_sorted_records(daily_stats):
        assert day["files_after"] == (
            1 if day["event_date"] < RUN_DATE else day["files_before"]
        )
    assert_rows_equal(Inputs(spark, target).actions(), Inputs(spark, odd_dir).actions())
    for name in ("daily_metric_cube", "feed_daily_report", "anomaly_alert_run"):
        assert_matches_sql(JOBS[name](spark, target), REFERENCE_QUERIES[name], odd_dir)


def test_compaction_retry_rewrites_only_fragmented_closed_partitions(
    spark, data, target, fail_write
):
    def make_batch(loaded_at: str, *days: int) -> list[dict]:
        return [view(1, f"2024-04-{day}", loaded_at=loaded_at) for day in days] * 2

    data.add(
        feed_actions=make_batch("2024-04-22", 19, 20, 22)
        + make_batch("2024-04-23", 20, 22)
    )
    fail_write("feed_actions.parquet", skip=2)
    with pytest.raises(OSError):
        log_store_compaction(spark, data.path, target=target)
    ingested_files = list_data_files(f"{target}/feed_actions.parquet")

    data.add(feed_actions=make_batch("2024-04-23", 20))
    daily_stats = log_store_compaction(spark, data.path, target=target).drop("service")
    assert [row[1:] for row in rows(daily_stats)] == [
        (2, 2, 1, 1, 1),
        (6, 6, 1, 2, 1),
        (4, 2, 1, 2, 2),
    ]
    rewritten_files = ingested_files - list_data_files(f"{target}/feed_actions.parquet")
    assert ["2024-04-20" in file for file in rewritten_files] == [True, True]


def test_ingestion_and_counting_shuffle_each_row_once(
    spark, data, target, shuffle_dir, monkeypatch
):
    original_append, shuffle_sizes = Table.append, {}

    # Spark cleans up completed shuffle files, so record their sizes while the job runs.
    def record_shuffle_sizes() -> None:
        for file in shuffle_dir.rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                shuffle_sizes[file] = file.stat().st_size

    def append_and_record_sizes(table: Table, batch) -> None:
        original_append(table, batch)
        record_shuffle_sizes()

    monkeypatch.setattr(Table, "append", append_and_record_sizes)
    # Use random city values so that shuffle compression cannot shrink them.
    rng = Random(5)
    feed = [
        view(user, f"2024-04-{day}", city=rng.randbytes(250).hex())
        for day in (10, 20)
        for user in range(2000)
    ]
    data.add(feed_actions=[*feed, view(1, "2024-04-10", loaded_at="2024-04-20")])
    existing_files = set(shuffle_dir.rglob("shuffle_*.data"))
    daily_stats = log_store_compaction(
        spark, data.path, rows_per_file=1000, target=target
    )
    assert_matches_sql(
        daily_stats.drop("files_before", "files_after"), STORED_LOG_DAYS, data.path
    )
    record_shuffle_sizes()
    payload_bytes = sum(len(row["city"]) for row in feed)
    assert (
        sum(shuffle_sizes[file] for file in shuffle_sizes.keys() - existing_files)
        < 1.3 * payload_bytes
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 1])
def test_hash_collisions_are_not_counted_as_duplicates(
    spark, data, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("appvitals.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    # Spark's hash functions skip nulls, so these two events collide.
    collisions = [
        view(1, "2024-04-20", gender=None, age=1),
        view(1, "2024-04-20", gender=1, age=None),
    ]
    duplicates = [
        view(None, "2024-04-20", loaded_at=f"2024-04-{day}") for day in (20, 20, 21)
    ]
    data.add(feed_actions=[view(1, "2024-04-19"), *collisions, *duplicates])
    store = LogStore(warehouse, "feed_actions")
    store.land(StreamInputs(spark, data.path).table("feed_actions"), batches=1)
    assert [row[1:] for row in rows(store.daily_counts())] == [(1, 0, 1), (5, 1, 3)]


def test_large_partition_is_split_into_task_sized_files(
    spark, data, warehouse, monkeypatch
):
    monkeypatch.setattr("appvitals.session.ROWS_PER_TASK", 2048)
    data.add(feed_actions=[view(1, "2024-04-20")] * 6 * 2048)
    store = LogStore(warehouse, "feed_actions")
    store.land(StreamInputs(spark, data.path).table("feed_actions"), batches=1)
    file_row_counts = (
        spark.read.parquet(store.table.path).groupBy("_metadata.file_path").count()
    )
    assert rows(file_row_counts.select("count")) == [(2048,)] * 6


def test_retry_completes_partially_written_batch(spark, data, warehouse, monkeypatch):
    original_append = Table.append

    def fail_after_partial_write(table: Table, batch) -> None:
        original_append(table, batch.where("user_id % 2 = 0"))
        raise OSError("the job was stopped")

    data.add(
        feed_actions=[
            view(n, "2024-04-10", loaded_at=f"2024-04-1{n}") for n in range(7)
        ]
        * 2
    )
    store = LogStore(warehouse, "feed_actions")
    inputs = StreamInputs(spark, data.path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_after_partial_write)
        store.land(inputs.table("feed_actions"), batches=1)
    store.land(inputs.table("feed_actions"), batches=3)
    assert_rows_equal(
        Inputs(spark, warehouse.root).feed(), Inputs(spark, data.path).feed()
    )


@pytest.mark.parametrize(("stored_before", "other_passes"), [(0, 2), (1, 3)])
def test_input_is_counted_once_per_load_not_per_batch(
    spark, data, warehouse, stored_before, other_passes
):
    store = LogStore(warehouse, "feed_actions")
    inputs = StreamInputs(spark, data.path)
    data.add(feed_actions=[view(1, "2024-04-10")] * stored_before)
    store.land(inputs.table("feed_actions"), batches=1)
    data.add(feed_actions=[view(user, f"2024-04-1{user % 3}") for user in range(3000)])
    with record_stages(spark) as stages:
        store.land(inputs.table("feed_actions"), batches=3)
    assert sum(stage.rows_read for stage in stages) // 3000 == 3 + other_passes
    assert store.table.read().count() == 3000 + stored_before


def test_unchanged_partitions_are_not_recounted(spark, data, target, warehouse):
    fragmented = [view(1, "2024-04-11", loaded_at=f"2024-04-{day}") for day in (11, 20)]
    data.add(
        feed_actions=[view(user, "2024-04-10") for user in range(3000)] + fragmented
    )
    store = LogStore(warehouse, "feed_actions")
    store.land(StreamInputs(spark, data.path).table("feed_actions"), batches=2)
    with record_stages(spark) as stages:
        daily_stats = rows(log_store_compaction(spark, data.path, target=target))
    assert [day[2:] for day in daily_stats] == [(3000, 0, 3000, 1, 1), (2, 1, 1, 2, 1)]
    # Three scans: count rows and files, hash the events, and compare candidate duplicates.
    assert sum(stage.rows_read for stage in stages) // 3000 == 3


def test_ingestion_and_counts_handle_nulls_duplicates_and_empty_batches(
    spark, data, target
):
    null_row = make_message(None, None, "2024-04-10", city=None, os="")
    late_duplicate = make_message(
        None, None, "2024-04-10", city=None, os="", loaded_at="2024-04-20"
    )
    data.add(
        message_actions=[
            null_row,
            null_row,
            late_duplicate,
            null_row | {"os": None},
            null_row | {"time": None},
        ]
    )
    daily_stats = log_store_compaction(spark, data.path, batches=3, target=target)
    assert rows(daily_stats.drop("event_date")) == [("messenger", 4, 1, 2, 2, 1)]
    assert_rows_equal(
        Inputs(spark, target).messages(), Inputs(spark, data.path).messages()
    )
