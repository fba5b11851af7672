"""Metric table corrections for missing partitions, late-arriving rows and duplicate loads."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import sum_if, sum_counters
from appvitals.functions.periods import before_date, on_dates
from appvitals.operators.joins import broadcast_if_small
from appvitals.plans.etl.cube import (
    COUNTERS,
    DIMENSIONS,
    SLICE_KEY,
    aggregate_contacts,
    build_cube_from_contacts,
    metric_cube,
)
from appvitals.sources.warehouse import Table, collect_distinct_dates

# Each daily partition is loaded at 11:30 the next day.
LOAD_DELAY = timedelta(days=1, hours=11, minutes=30)


def load_missing_days(
    actions: DataFrame, cube: Table, run_date: date, share: float = 1.0
) -> int:
    """Backfill the oldest `share` of missing days before `run_date`; return how many remain.

    Progress is tracked only by the table itself. Each partition is a single file moved into place
    on commit, so an interrupted write leaves the day missing for the next call. Log partitions for
    days already loaded are not scanned.
    """
    missing = collect_distinct_dates(
        actions.where(before_date(run_date) & ~on_dates(cube.days()))
    )
    dates_to_load = missing[: math.ceil(share * len(missing))]
    if dates_to_load:
        cube.replace_partitions(metric_cube(actions.where(on_dates(dates_to_load))))
    return len(missing) - len(dates_to_load)


def compute_stored_totals(cube: DataFrame) -> DataFrame:
    """Return the row count and total views, likes and sent messages per day and dimension."""
    return cube.groupBy("event_date", "dimension").agg(
        F.count("*").alias("stored_rows"),
        *sum_counters("views", "likes", "messages_sent")
    )


def build_cube_versions(
    actions: DataFrame, load_delay: timedelta = LOAD_DELAY
) -> DataFrame:
    """Build two versions of the cube in one scan: as of the daily load, and including late rows.

    The column `final` is false for the first version and true for the second.
    """
    is_late = F.col("loaded_at") > F.col("event_date").cast("timestamp") + load_delay
    version_flags = F.when(is_late, F.lit([True])).otherwise(F.lit([True, False]))
    versioned = actions.withColumn("final", F.explode(version_flags))
    return build_cube_from_contacts(
        aggregate_contacts(versioned, by=["final"]), by=["final"]
    )


def get_restated_slices(versions: DataFrame) -> DataFrame:
    """Return old and new counters for the `build_cube_versions` slices that have late rows."""
    is_final = F.col("final")
    late_row_count = sum_if(is_final, "log_rows") - sum_if(~is_final, "log_rows")
    counter_aggs = [
        sum_if(condition, name).alias(prefix + name)
        for name in ("views", "likes", "messages_sent", "users_sent")
        for prefix, condition in (("old_", ~is_final), ("", is_final))
    ]
    changes = versions.groupBy(*SLICE_KEY).agg(
        late_row_count.alias("late_rows"), *counter_aggs
    )
    return changes.where(F.col("late_rows") > 0)


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Keep only the latest load for each day and drop duplicate rows."""
    latest = archive.groupBy("event_date").agg(F.max("loaded_at").alias("loaded_at"))
    latest_rows = archive.join(
        broadcast_if_small(latest), ["event_date", "loaded_at"], "left_semi"
    )
    return latest_rows.select(*SLICE_KEY, *COUNTERS).distinct()


def with_balanced_flag(cube: DataFrame) -> DataFrame:
    """Add `balanced`: true if the day has every dimension and all totals reconcile across them."""
    totals = F.when(F.col("dimension").isin(*DIMENSIONS), F.struct(*COUNTERS))
    is_balanced = (F.count(totals) == len(DIMENSIONS)) & (
        F.min(totals) == F.max(totals)
    )
    daily_flags = (
        cube.groupBy("event_date", "dimension")
        .agg(*sum_counters(*COUNTERS))
        .groupBy("event_date")
        .agg(is_balanced.alias("balanced"))
    )
    return cube.join(broadcast_if_small(daily_flags), "event_date")
