"""Jobs that ingest exported lines and run data quality checks on the logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import RUN_DATE
from appvitals.functions.metrics import FEED, MESSENGER
from appvitals.functions.periods import between_dates
from appvitals.plans.ingest import loading, merge, parsing, quality, store, tables
from appvitals.session import tune_shuffle_partitions, with_small_splits
from appvitals.sources.inputs import Inputs, StreamInputs
from appvitals.sources.warehouse import Warehouse


def ingest_feed_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load exported feed lines into a typed, date-partitioned table and quarantine invalid ones.

    The load is keyed on `line_id`, so reruns are idempotent. Returns the typed table.
    """
    return _ingest(Inputs(spark, data_dir), Warehouse(spark, target), FEED)


def ingest_message_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load exported message lines into a typed, date-partitioned table and quarantine invalid ones.

    The load is keyed on `line_id`, so reruns are idempotent. Returns the typed table.
    """
    return _ingest(Inputs(spark, data_dir), Warehouse(spark, target), MESSENGER)


def export_reject_reasons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return invalid exported lines, each with the first check it failed."""
    warehouse = Warehouse(spark, target)
    loading.load_lines(
        warehouse, Inputs(spark, data_dir).table("export_lines"), services=[]
    )
    return warehouse.table(tables.QUARANTINE).read().drop("exported_at", "export_month")


def export_merge_into_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge recovered feed events into a copy of the feed log, inserting only the new ones.

    Returns daily row counts before and after the merge, and counts of inserted and skipped lines.
    """
    inputs = Inputs(spark, data_dir)
    merged_feed = Warehouse(spark, target).table(tables.MERGED_FEED)
    merge.refresh_feed_copy(merged_feed, inputs.feed())
    parsed = parsing.parse_lines(inputs.table("export_lines"))
    return merge.merge_events(merged_feed, parsing.get_valid_lines(parsed, FEED))


def log_store_compaction(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    batches: int = 2,
    rows_per_file: int = store.ROWS_PER_FILE,
    target: str | None = None,
) -> DataFrame:
    """Ingest new log files into date-partitioned tables and compact fragmented past partitions.

    New rows are appended in `batches` ranges of `loaded_at`. `target` can then serve as the data
    directory of any job that reads the logs, which enables partition pruning. Returns daily counts
    of rows, late rows and distinct events, and file counts before and after compaction.
    """
    warehouse = Warehouse(spark, target)
    inputs = StreamInputs(spark, data_dir)

    def ingest_and_compact(service: str, table_name: str) -> DataFrame:
        log_store = store.LogStore(warehouse, table_name)
        log_store.land(inputs.table(table_name), batches)
        daily_counts = log_store.daily_counts(
            log_store.compact(run_date, rows_per_file)
        )
        return daily_counts.select(F.lit(service).alias("service"), "*")

    return ingest_and_compact(FEED, "feed_actions").union(
        ingest_and_compact(MESSENGER, "message_actions")
    )


def log_quality_report(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Count duplicate, late, early, anonymous and malformed rows per day in both logs.

    Duplicate detection keeps nearly all of a task's rows in memory, so the task count scales with
    the input size. These settings are applied to a copy of the session, which owns the result.
    """
    spark = with_small_splits(spark)
    actions = (
        Inputs(spark, data_dir).actions().where(between_dates(first_date, last_date))
    )
    tune_shuffle_partitions(actions)
    return quality.compute_daily_quality(actions)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delays, to decide how long jobs should wait for late data."""
    return quality.estimate_arrival_delays(Inputs(spark, data_dir).actions())


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find accounts with a large share of all feed rows, sent messages or received messages."""
    return quality.find_heavy_hitters(Inputs(spark, data_dir).actions(), share)


def _ingest(inputs: Inputs, warehouse: Warehouse, service: str) -> DataFrame:
    lines = inputs.table("export_lines").where(F.col("service") == service)
    loading.load_lines(warehouse, lines, [service])
    return (
        warehouse.table(tables.EXPORT_TABLES[service])
        .read()
        .drop("exported_at", "event_date")
    )
