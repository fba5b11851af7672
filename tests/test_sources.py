"""Reading raw tables and writing derived tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from appvitals.functions.periods import in_last_days
from appvitals.operators.lineage import materialize
from appvitals.session import estimate_row_count, get_shared_dir, estimate_task_count
from appvitals.sources.inputs import Inputs
from appvitals.sources.merged import MergedTable
from appvitals.sources.outbox import publish
from appvitals.sources.schemas import SchemaMismatch
from appvitals.sources.warehouse import TableSpec, Warehouse
from appvitals.streaming.jobs import stream_dedupe_feed
from tests.builders import day, make_dataframe, make_message, view
from tests.compare import list_data_files, get_physical_plan, rows
from tests.stages import record_stages

COLUMNS = "event_date date, name string, n bigint"
DAILY_SPEC = TableSpec("daily", COLUMNS, partition_by=("event_date",), summary=True)
MONDAY = day("2024-04-15")
TUESDAY = day("2024-04-16")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("os"), "column os is missing"),
        (lambda df: df.withColumn("age", F.lit("20")), "column age is string, not int"),
    ],
)
def test_rejects_log_with_schema_mismatch(spark, data, tmp_path, damage, complaint):
    data.add(feed_actions=[view(1, "2024-04-21")])
    events = Inputs(spark, data.path).table("feed_actions")
    damage(events).write.parquet(f"{tmp_path}/feed_actions.parquet")
    with pytest.raises(SchemaMismatch, match=complaint):
        Inputs(spark, str(tmp_path)).feed()


def test_dates_are_utc_regardless_of_session_time_zone(spark, data, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    data.add(message_actions=[make_message(1, 2, "2024-04-15 23:59:59")])
    events = Inputs(spark, data.path).actions()
    assert rows(events.select("service", "event_date", "receiver_id")) == [
        ("messenger", MONDAY, 2)
    ]


def test_date_partitioned_log_supports_pruning_and_streaming(spark, data, tmp_path):
    data.add(feed_actions=[view(1, "2024-04-15 10:00"), view(2, "2024-04-16 10:00")])
    events = (
        Inputs(spark, data.path)
        .table("feed_actions")
        .withColumn("event_date", F.to_date("time"))
    )
    events.write.partitionBy("event_date").parquet(f"{tmp_path}/feed_actions.parquet")
    monday_users = (
        Inputs(spark, str(tmp_path))
        .feed()
        .where(in_last_days(TUESDAY, 1))
        .select("user_id")
    )
    assert rows(monday_users) == [(1,)]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(monday_users)
    assert stream_dedupe_feed(spark, str(tmp_path)).count() == 2


def test_reads_orc_tables_from_catalog(spark, data, tmp_path):
    data.add(feed_actions=[view(1, "2024-04-15 23:59:59")] * 2)
    spark.sql(f"CREATE DATABASE raw LOCATION '{tmp_path}/database'")
    events = spark.read.parquet(f"{data.path}/feed_actions.parquet")
    events.write.saveAsTable("raw.feed_actions", "orc")
    assert rows(Inputs(spark, "catalog:raw").feed()) == rows(
        Inputs(spark, data.path).feed()
    )
    assert stream_dedupe_feed(spark, "catalog:raw").count() == 1


def test_row_estimate_avoids_scanning_files_and_counts_other_sources(
    spark, data, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    for user in range(9):
        data.add(feed_actions=[view(user, "2024-04-15")])
    feed = Inputs(spark, data.path).feed()
    with record_stages(spark) as stages:
        assert estimate_task_count(estimate_row_count(feed)) == len(feed.inputFiles())
    assert stages == []
    assert estimate_row_count(spark.createDataFrame(feed.rdd, feed.schema)) == 9


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table(DAILY_SPEC)
    assert table.read().dtypes == [
        ("event_date", "date"),
        ("name", "string"),
        ("n", "bigint"),
    ]
    assert rows(table.read()) == rows(table.read_days([MONDAY])) == []


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.append(
        make_dataframe(
            spark, COLUMNS, [(MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)]
        )
    )
    table.replace_partitions(make_dataframe(spark, COLUMNS, [(TUESDAY, "c", 4)]))
    assert rows(table.read()) == [(MONDAY, "a", 1), (TUESDAY, "c", 4)]
    assert len(list_data_files(table.path)) == 2


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    table = warehouse.table(
        TableSpec("log", "event_date date, id bigint", ("event_date",))
    )
    event_date = F.when(F.col("id") % 1000 == 0, TUESDAY).otherwise(MONDAY)
    table.append(
        spark.range(200_000, numPartitions=8).withColumn("event_date", event_date)
    )
    assert len(list_data_files(f"{table.path}/event_date={MONDAY}")) >= 4
    assert len(list_data_files(f"{table.path}/event_date={TUESDAY}")) == 1


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse):
    with pytest.raises(ValueError, match="no partitions"):
        warehouse.table(TableSpec("flat", COLUMNS)).replace_partitions(
            make_dataframe(spark, COLUMNS, [])
        )


def test_uncommitted_partition_is_ignored(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.append(make_dataframe(spark, COLUMNS, [(MONDAY, "a", 1)]))
    staging_writer = make_dataframe(
        spark, COLUMNS, [(TUESDAY, "a", 2)]
    ).write.partitionBy("event_date")
    staging_writer.parquet(f"{table.path}/.spark-staging-1")
    Path(table.path, f"event_date={TUESDAY}").mkdir()
    assert table.days() == {MONDAY}
    assert rows(table.read()) == [(MONDAY, "a", 1)]


@pytest.mark.parametrize("limit", [0, 1000], ids=["large batch", "small batch"])
def test_insert_missing_completes_a_partial_write(spark, warehouse, monkeypatch, limit):
    monkeypatch.setattr("appvitals.operators.joins.BROADCAST_BYTES", limit)
    table = warehouse.table(DAILY_SPEC)
    all_rows = [(MONDAY, "a", 1), (MONDAY, None, 2), (TUESDAY, "b", 3)]
    table.append(make_dataframe(spark, COLUMNS, all_rows[1:2]))
    for _ in range(2):
        table.insert_missing(make_dataframe(spark, COLUMNS, all_rows), ["name"])
        assert rows(table.read()) == all_rows


def test_outbox_deduplicates_messages_keeping_first(spark, warehouse):
    for kind, text in (("report", "first"), ("alert", "other"), ("report", "second")):
        content = {"day": F.lit(MONDAY), "key": F.lit("k"), "text": F.lit(text)}
        publish(warehouse, spark.range(1), kind=kind, **content)
    outbox = spark.read.parquet(f"{warehouse.root}/outbox")
    assert rows(outbox.select("kind", "period", "key", "text")) == [
        ("alert", "2024-04-15", "k", "other"),
        ("report", "2024-04-15", "k", "first"),
    ]


@pytest.mark.parametrize("failing_table", ["sums", "sums_merges"])
def test_merge_is_idempotent_when_replayed_after_failure(
    spark, warehouse, fail_write, failing_table
):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    def open_table():
        return MergedTable(warehouse, "sums", "id bigint", sum_ids)

    open_table().merge_batch(spark.range(1, 2), 1)
    fail_write(failing_table)
    with pytest.raises(OSError):
        open_table().merge_batch(spark.range(10, 11), 2)
    assert rows(open_table().read()) == [(1,)]
    for batch_id, amount in ((2, 10), (2, 10), (1, 1), (3, 100)):
        open_table().merge_batch(spark.range(amount, amount + 1), batch_id)
    assert rows(open_table().read()) == [(111,)]


def test_small_merges_do_not_rewrite_large_files_and_limit_file_count(spark, warehouse):
    table = MergedTable(warehouse, "ids", "id bigint, event_date date", by_day=True)
    table.merge_batch(spark.range(1000).withColumn("event_date", F.lit(MONDAY)), 0)
    initial_files = list_data_files(f"{warehouse.root}/ids")
    for i in range(1000, 1012):
        table.merge_batch(
            make_dataframe(spark, "id bigint, event_date date", [(i, MONDAY)]), i
        )
    assert rows(table.read([MONDAY]).select("id")) == [(i,) for i in range(1012)]
    assert (
        initial_files < list_data_files(f"{warehouse.root}/ids")
        and len(list_data_files(warehouse.root)) <= 7
    )


def test_temporary_warehouses_get_unique_paths_in_shared_dir(spark):
    first_root = Warehouse(spark).root
    second_root = Warehouse(spark).root
    assert first_root != second_root
    assert Path(first_root).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert materialize(spark.range(3)).count() == 3
    assert not any(tmp_path.rglob("part-*"))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
