"""Streaming state tables that keep micro-batch cost proportional to size, even for late data."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from appvitals.functions.metrics import sum_counters
from appvitals.operators.joins import prefilter_by_keys, null_safe_anti_join
from appvitals.operators.lineage import cached
from appvitals.session import bounded_tasks, estimate_row_count
from appvitals.sources.merged import MergedTable
from appvitals.sources.warehouse import Warehouse


def counter_table(
    warehouse: Warehouse, name: str, key_columns: Sequence[str], counters: Sequence[str]
) -> MergedTable:
    """Return a table that accumulates counters per date and key across batches."""
    columns = [
        "event_date date",
        *key_columns,
        *[f"{counter} bigint" for counter in counters],
    ]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop(*counters).columns).agg(*sum_counters(*counters))

    return MergedTable(warehouse, name, ", ".join(columns), sum_by_key, by_day=True)


def add_new_events(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Deduplicate a batch and insert its new rows into a date-partitioned table sorted by `time`.

    Only the batch's time range is read from each partition, and little of that data is shuffled.
    Nearly every row is a distinct key, so the task count scales with the batch size.
    The batch's files are scanned once; all counts come from the deduplicated rows.
    """
    spark = batch.sparkSession
    with bounded_tasks(spark, estimate_row_count(batch)), cached(
        batch.distinct()
    ) as events_df:
        if not table.size():
            table.merge_batch(events_df, batch_id)
            return
        daily_ranges = _collect_daily_time_ranges(events_df)
        row_count = sum(day.rows for day in daily_ranges) + table.size(
            day.event_date for day in daily_ranges
        )
        with bounded_tasks(spark, row_count):
            existing_df = _read_matching_state(table, events_df, daily_ranges)
            table.merge_batch(
                null_safe_anti_join(events_df, existing_df, table.columns), batch_id
            )


class StatefulAggregator:
    """Maintains daily totals with exact distinct counts, backed by per-key state.

    `key_columns` identifies an entity, such as a user on a given day. `summarize` converts state
    rows into `counters` that are additive across keys. Each batch therefore updates the totals by
    a delta: the summary of its keys after the batch minus their summary before it. State for those
    keys is filtered during the scan; state for other keys is neither shuffled nor rewritten.
    """

    def __init__(
        self,
        state_table: MergedTable,
        key_columns: Sequence[str],
        summarize: Callable[[DataFrame], DataFrame],
        totals_table: MergedTable,
        counters: Sequence[str],
    ):
        self.sums = totals_table
        self._states = state_table
        self._subject = key_columns
        self._summarize = summarize
        self._counters = counters

    def record(self, updates_df: DataFrame, batch_id: int) -> list[date]:
        """Merge a batch's state updates exactly once and return the dates whose totals changed.

        Totals are committed before state, so a retry still reads the pre-batch state.
        """
        with cached(updates_df):
            if self._states.position:
                daily_counts = self._states.rows_per_day(updates_df)
                existing_df = self._states.uncombined(daily_counts)
                matching_df = prefilter_by_keys(
                    existing_df, updates_df, sum(daily_counts.values()), self._subject
                )
                with cached(self._states.combine(matching_df)) as old_state_df:
                    self.sums.merge_batch(
                        self._change(old_state_df, updates_df), batch_id
                    )
            else:
                self.sums.merge_batch(self._summarize(updates_df), batch_id)
            self._states.merge_batch(updates_df, batch_id)
        return self.sums.changed_days()

    def _change(self, old_state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        new_state_df = self._states.combine(
            old_state_df.unionByName(updates_df.select(*old_state_df.columns))
        )
        retractions_df = self._summarize(old_state_df).withColumns(
            {c: -F.col(c) for c in self._counters}
        )
        deltas_df = self._summarize(new_state_df).unionByName(retractions_df)
        return self.sums.combine(deltas_df.select(*self.sums.columns))


def _collect_daily_time_ranges(events_df: DataFrame) -> list[Row]:
    row_count = F.count("*").alias("rows")
    time_micros = F.unix_micros("time")
    return (
        events_df.groupBy("event_date")
        .agg(row_count, F.min(time_micros), F.max(time_micros))
        .collect()
    )


def _read_matching_state(
    table: MergedTable, events_df: DataFrame, daily_ranges: list[Row]
) -> DataFrame:
    predicates = [
        f"time BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        for *_, min_micros, max_micros in daily_ranges
    ]
    existing_df = table.uncombined([day[0] for day in daily_ranges]).where(
        " OR ".join(predicates) or "false"
    )
    return prefilter_by_keys(
        existing_df, events_df, sum(day[1] for day in daily_ranges), table.columns
    )
