"""Date-partitioned Parquet log storage that any job can read in place of the raw table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.constants import complex_literal
from appvitals.functions.metrics import sum_counters
from appvitals.functions.periods import before_date, on_dates
from appvitals.operators.joins import null_safe_join, prefilter_by_keys
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import dimension_grid, repartition_for_parallelism
from appvitals.session import bounded_tasks, get_parallelism, estimate_task_count
from appvitals.sources.merged import split_into_batches
from appvitals.sources.schemas import RAW_TABLES
from appvitals.sources.warehouse import TableSpec, Warehouse, collect_distinct_dates
from appvitals.streaming.running import run_batches

ROWS_PER_FILE = 250_000

# Source file and row index, which distinguish a replayed row from a duplicate in the source log.
_LINEAGE_COLUMNS = ("origin_file", "origin_row")

# Number of consecutive source file rows sent to the same task, since they compress well together.
_RUN_ROWS = 1024

_DAY_FILES_SCHEMA = "array<struct<event_date: date, first_file: int, files: int>>"


class LogStore:
    """Stores the raw table `name` in a warehouse, which can then be used as a data directory.

    Compaction copies partitions to a staging table and clears it once the originals are replaced.
    An interrupted compaction is completed when the store is opened.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        schema = f"{RAW_TABLES[name]}, origin_file string, origin_row bigint, event_date date"
        spec = TableSpec(f"{name}.parquet", schema, ("event_date",), sort_by=("time",))
        staging_schema = f"{schema}, day_rows bigint, file bigint, slot int"
        self.table = warehouse.table(spec)
        self._as_arranged = warehouse.table(replace(spec, rebalance=False))
        self._spare = warehouse.table(
            TableSpec(
                f"{name}_compaction",
                staging_schema,
                ("slot",),
                rebalance=False,
                filled="time",
            )
        )
        self._checkpoint = warehouse.stream_checkpoint(name)
        self._finish_compaction()

    def land(self, stream: DataFrame, batches: int) -> None:
        """Ingest new files from a Parquet stream, split into `batches` ranges of `loaded_at`."""

        def write_micro_batch(micro_batch: DataFrame, _: int) -> None:
            splits = list(split_into_batches(micro_batch, "loaded_at", batches))
            if not splits:
                return
            batch_end = F.coalesce(
                *[F.when(_arrived_by(cutoff), cutoff) for _, cutoff in splits]
            )
            counts = self.table.rows_per_day(micro_batch, batch_end)
            pending_filter = replay_filter = self._earlier_attempts(
                micro_batch, {day for _, day in counts}
            )
            for batch, cutoff in splits:
                rows_per_day = {
                    day: count for (end, day), count in counts.items() if end == cutoff
                }
                self._add(
                    batch, rows_per_day, among=pending_filter & _arrived_by(cutoff)
                )
                pending_filter = replay_filter & ~_arrived_by(cutoff)

        lineage = F.col("_metadata.file_path"), F.col("_metadata.row_index")
        df = stream.withColumns(
            {"event_date": F.to_date("time"), **dict(zip(_LINEAGE_COLUMNS, lineage))}
        )
        with bounded_tasks(stream.sparkSession):
            run_batches(df, write_micro_batch, self._checkpoint)

    def compact(self, run_date: date, rows_per_file: int) -> DataFrame:
        """Compact partitions before `run_date` with more than `ceil(rows / rows_per_file)` files.

        Returns `files_before`, `files_after` and the post-compaction `day_rows` and `late_rows` for
        every partition. Only rewritten partitions are rescanned to compute these.
        """
        layout = self._layout()
        target_files = F.ceil(F.col("day_rows") / rows_per_file)
        files_before = layout.select("event_date", F.col("files").alias("files_before"))
        fragmented = layout.where(
            before_date(run_date) & (F.col("files") > target_files)
        )
        if days := collect_distinct_dates(fragmented):
            # Safe to broadcast: at most one row per date.
            df = self.table.read_days(days).join(F.broadcast(fragmented), "event_date")
            staging_columns = {
                "file": F.pmod(F.xxhash64(*_LINEAGE_COLUMNS), target_files),
                "slot": F.lit(0),
            }
            self._spare.replace_partitions(df.withColumns(staging_columns))
            self._finish_compaction()
            layout = layout.where(~on_dates(days)).union(self._layout(days))
        layout = layout.withColumnRenamed("files", "files_after")
        return F.broadcast(files_before).join(layout, "event_date")

    def daily_counts(self, compaction_stats: DataFrame | None = None) -> DataFrame:
        """Count stored rows, late rows (loaded on a later date) and distinct events per day.

        Pass the result of `compact` as `compaction_stats` only if nothing has been ingested since.
        This avoids a scan and adds its file counts to the output.
        """
        df, stats = self.table.read(), (
            self._layout() if compaction_stats is None else compaction_stats
        )
        file_counts = (
            () if compaction_stats is None else ("files_before", "files_after")
        )
        distinct_events = (F.col("day_rows") - F.coalesce("repeats", F.lit(0))).alias(
            "distinct_events"
        )
        row_counts = (
            F.col("day_rows").alias("stored_rows"),
            "late_rows",
            distinct_events,
        )
        with bounded_tasks(
            df.sparkSession, sum(n for (n,) in stats.select("day_rows").collect())
        ):
            duplicate_counts = materialize(
                _count_daily_duplicates(df.drop("loaded_at", *_LINEAGE_COLUMNS))
            )
        stats = null_safe_join(
            stats, F.broadcast(duplicate_counts), ["event_date"], "left"
        )
        return stats.select("event_date", *row_counts, *file_counts)

    def _earlier_attempts(self, micro_batch: DataFrame, days: set[date]) -> Column:
        """Build a filter for rows already written from this micro-batch's source files.

        The filter is always false if the table has no data for `days`.
        """
        if self.table.read_days(days).isEmpty():
            return F.lit(False)
        source_files = [
            file for (file,) in micro_batch.select("origin_file").distinct().collect()
        ]
        return F.col("origin_file").isin(source_files)

    def _add(
        self, batch: DataFrame, rows_per_day: dict[date, int], among: Column
    ) -> None:
        """Append the batch's missing rows; `among` selects rows written by earlier attempts."""
        with bounded_tasks(batch.sparkSession, sum(rows_per_day.values())):
            new_rows = self.table.missing(batch, _LINEAGE_COLUMNS, among, rows_per_day)
            self._as_arranged.append(_repartition_into_files(new_rows, rows_per_day))

    def _layout(self, days: list[date] | None = None) -> DataFrame:
        df = self.table.read() if days is None else self.table.read_days(days)
        by_day = df.withColumn("file", F.input_file_name()).groupBy("event_date")
        is_late = F.to_date("loaded_at") > F.col("event_date")
        counts = F.count("*").alias("day_rows"), F.count_if(is_late).alias("late_rows")
        return materialize(by_day.agg(F.count_distinct("file").alias("files"), *counts))

    def _finish_compaction(self) -> None:
        staged = self._spare.read()
        counts = staged.groupBy("event_date", "day_rows").count().collect()
        if complete_days := {
            day: actual for day, expected, actual in counts if expected == actual
        }:
            df = staged.where(on_dates(complete_days))
            num_tasks = estimate_task_count(sum(complete_days.values()))
            repartitioned = repartition_for_parallelism(
                df, "event_date", "file", min_tasks=num_tasks
            )
            with bounded_tasks(df.sparkSession):
                self._as_arranged.replace_partitions(repartitioned)
        if counts:
            self._spare.empty_partitions([0])


def _arrived_by(cutoff_micros: int) -> Column:
    return F.col("loaded_at") <= F.timestamp_micros(F.lit(cutoff_micros))


def _repartition_into_files(df: DataFrame, rows_per_day: dict[date, int]) -> DataFrame:
    """Repartition each day into the fewest files that tasks can sort in memory.

    Spark's built-in rebalancing splits across date boundaries, which leaves many date partitions
    in need of compaction.
    """
    spark = df.sparkSession
    file_ranges = []
    file_offset = 0
    # Assign files round-robin in order of size, so the largest ones go to different tasks.
    for day, count in sorted(
        rows_per_day.items(), key=lambda item: item[1] / estimate_task_count(item[1])
    ):
        num_files = estimate_task_count(count)
        file_ranges.append(
            {
                "event_date": day and str(day),
                "first_file": file_offset,
                "files": num_files,
            }
        )
        file_offset += num_files
    # Safe to broadcast: at most one row per date.
    file_plan = F.broadcast(
        dimension_grid(spark).select(
            F.inline(complex_literal(file_ranges, _DAY_FILES_SCHEMA))
        )
    )
    chunk_id = F.hash("origin_file") + F.floor(F.col("origin_row") / _RUN_ROWS)
    file_id = (F.col("first_file") + F.pmod(chunk_id, "files")).cast("int")
    num_tasks = max(
        get_parallelism(spark), estimate_task_count(sum(rows_per_day.values()))
    )
    return null_safe_join(df, file_plan, ["event_date"], "left").repartitionById(
        num_tasks, file_id
    )


def _count_daily_duplicates(events: DataFrame) -> DataFrame:
    """Return the exact number of duplicate rows per day. Days without duplicates may be omitted.

    For most rows only a hash is shuffled. Rows with matching hashes are then compared in full.
    """
    hashed = events.withColumn("event_hash", F.xxhash64(*events.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("event_hash").count().where("count > 1").drop("count")
    )
    return (
        prefilter_by_keys(
            hashed, duplicate_hashes, duplicate_hashes.count(), ["event_hash"]
        )
        .groupBy(*events.columns)
        .agg((F.count("*") - 1).alias("repeats"))
        .groupBy("event_date")
        .agg(*sum_counters("repeats"))
    )
