"""Jobs that load and maintain the metric table and the per-user tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import RUN_DATE
from appvitals.functions.periods import DAY, between_dates, in_last_days
from appvitals.operators.lineage import materialize
from appvitals.plans.etl import corrections, cube, tables, users
from appvitals.sources.inputs import Inputs, StreamInputs
from appvitals.sources.warehouse import Warehouse
from appvitals.streaming.running import merge_new_files


def daily_metric_cube(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Load yesterday's six counters by gender, age and OS into the metric table.

    The table is created if it does not exist and registered in the catalog if `catalog_name` is
    set. The day's partition is overwritten, so retries are idempotent. Returns the stored partition.
    """
    table = Warehouse(spark, target).table(tables.METRIC_CUBE)
    actions = Inputs(spark, data_dir).actions()
    is_yesterday = in_last_days(run_date, 1)
    table.replace_where(is_yesterday, cube.metric_cube(actions.where(is_yesterday)))
    if catalog_name:
        table.register(catalog_name)
    return table.read_days([run_date - DAY])


def daily_metric_cube_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the metric table for a date range (all dates by default) and return the table."""
    table = Warehouse(spark, target).table(tables.METRIC_CUBE)
    actions = Inputs(spark, data_dir).actions()
    date_filter = between_dates(first_date, last_date)
    table.replace_where(date_filter, cube.metric_cube(actions.where(date_filter)))
    return table.read()


def metric_cube_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Backfill complete days missing from the metric table and return its daily totals.

    Missing days are first copied unchanged from the archive. The backfill then stops after the
    older half of the remaining days and resumes from the table's state, as it would after a
    failure.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, target).table(tables.METRIC_CUBE)
    table.add_missing_days(inputs.table("metric_archive"))
    if corrections.load_missing_days(inputs.actions(), table, run_date, share=0.5):
        corrections.load_missing_days(inputs.actions(), table, run_date)
    return corrections.compute_stored_totals(table.read())


def metric_cube_late_restatement(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Restate metric table partitions that have late-arriving rows and return the changes.

    Missing days are first written as the daily load would have computed them. The final table
    matches a full rebuild, although only partitions with late rows are overwritten.
    """
    table = Warehouse(spark, target).table(tables.METRIC_CUBE)
    actions = (
        Inputs(spark, data_dir).actions().where(between_dates(first_date, last_date))
    )
    versions = materialize(corrections.build_cube_versions(actions))
    changes = corrections.get_restated_slices(versions)
    table.add_missing_days(versions.where(~F.col("final")))
    table.replace_partitions(
        versions.where("final").join(changes, "event_date", "left_semi")
    )
    return changes


def metric_archive_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the metric archive, flagging incomplete loads."""
    table = Warehouse(spark, target).table(tables.REPAIRED_ARCHIVE)
    archive = Inputs(spark, data_dir).table("metric_archive")
    table.replace_partitions(
        corrections.with_balanced_flag(corrections.deduplicate_archive(archive))
    )
    return table.read()


def metric_cube_by_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute received messages to the recipient's gender, age and OS as of the message time."""
    inputs = Inputs(spark, data_dir)
    return cube.aggregate_by_recipient_profile(
        inputs.messages(), inputs.table("user_profiles")
    )


def user_activity_daily(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write each user's daily feed and messenger counters, and return the table."""
    table = Warehouse(spark, target).table(tables.USER_ACTIVITY)
    actions = Inputs(spark, data_dir).actions()
    date_filter = between_dates(first_date, last_date)
    table.replace_where(
        date_filter, users.aggregate_user_activity(actions.where(date_filter))
    )
    return table.read()


def user_messages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's daily messages, distinct recipients and senders, and mutual contacts."""
    return users.aggregate_user_messages(Inputs(spark, data_dir).messages())


def unified_action_log(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Union the feed and messenger logs into one table partitioned by day, and return it."""
    table = Warehouse(spark, target).table(tables.ACTION_LOG)
    actions = Inputs(spark, data_dir).actions()
    date_filter = between_dates(first_date, last_date)
    table.replace_where(date_filter, actions.where(date_filter))
    return table.read()


def user_first_seen_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2, target: str | None = None
) -> DataFrame:
    """Upsert each user's first and last activity per service from newly loaded log rows.

    New rows are detected by file, regardless of `loaded_at`. A late-arriving row with an earlier
    event time moves the user's first-seen time back. Returns the table.
    """
    warehouse = Warehouse(spark, target)
    table = users.first_seen_table(warehouse)
    checkpoint = warehouse.stream_checkpoint("first_seen")
    actions = StreamInputs(spark, data_dir).actions()
    actions = actions.select("service", "user_id", "time", "source", "loaded_at")
    merge_new_files(
        actions, table, users.compute_first_seen, checkpoint, "loaded_at", batches
    )
    return table.read()


def user_profile_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2, target: str | None = None
) -> DataFrame:
    """Upsert profile changes from new files into the current profiles table, and return it.

    The latest version by effective time is kept in full, regardless of arrival order or duplicates.
    """
    warehouse = Warehouse(spark, target)
    table = users.current_profiles_table(warehouse)
    changes = StreamInputs(spark, data_dir).table("user_profiles")
    checkpoint = warehouse.stream_checkpoint("profiles")
    merge_new_files(changes, table, table.combine, checkpoint, "change_id", batches)
    return table.read()
