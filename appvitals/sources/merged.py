"""A keyed table with exactly-once batch merges, at a cost roughly proportional to batch size."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.constants import complex_literal
from appvitals.functions.periods import on_dates
from appvitals.operators.lineage import cached
from appvitals.operators.slices import dimension_grid
from appvitals.sources.warehouse import TableSpec, Warehouse

# Aggregates to one row per key. Pre-aggregating a subset of rows must not change the result.
CombineFn = Callable[[DataFrame], DataFrame]

_PARTS_SCHEMA = "array<struct<day: date, slot: int, rows: bigint, newest: boolean>>"


class _Part(NamedTuple):
    day: date | None
    slot: int
    rows: int
    newest: bool


class MergedTable:
    """Stores the `combine` aggregate of all merged batches in a few parts (per day if `by_day`).

    Each batch is written as a new part and compacted only with parts at most twice its size, so a
    small batch never rewrites a large table and the part count grows logarithmically. The new part
    is written to an unused slot before the commit log records the active parts. An interrupted
    merge therefore leaves committed data intact. Replayed batches are detected by their position.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        combine: CombineFn = lambda df: df,
        by_day: bool = False,
        sort_by: tuple[str, ...] = (),
    ):
        partition_by = ("event_date", "slot") if by_day else ("slot",)
        log_schema = f"position array<bigint>, parts {_PARTS_SCHEMA}, turn int"
        self.combine = combine
        self.by_day = by_day
        self._rows = warehouse.table(
            TableSpec(name, f"{columns}, slot int", partition_by, sort_by)
        )
        self._log = warehouse.table(
            TableSpec(f"{name}_merges", log_schema, ("turn",), rebalance=False)
        )
        position, parts, self._turn = max(
            self._log.read().collect(), default=([], [], 1)
        )
        self.position = tuple(position)
        self._parts = [_Part(*part) for part in parts]

    @property
    def columns(self) -> list[str]:
        """The table's column names, excluding the internal `slot` column."""
        return self._rows.schema.names[:-1]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table as of the last committed merge, optionally restricted to `days`."""
        parts = self._parts_of(days)
        is_compacted = len(parts) == len({part.day for part in parts})
        return self._scan(parts) if is_compacted else self.combine(self._scan(parts))

    def uncombined(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read committed rows without the `combine` shuffle; a key may appear once per part."""
        return self._scan(self._parts_of(days))

    def size(self, days: Iterable[date] | None = None) -> int:
        """Return an upper bound on the row count of `uncombined`, using only metadata."""
        return sum(part.rows for part in self._parts_of(days))

    def changed_days(self) -> list[date]:
        """Return the dates affected by the last committed merge."""
        return sorted(part.day for part in self._parts if part.newest)

    def rows_per_day(self, batch_df: DataFrame) -> dict[date | None, int]:
        """Count a batch's rows per date, or under the single key None if `by_day` is false."""
        date_col = F.col("event_date") if self.by_day else F.lit(None).cast("date")
        return dict(batch_df.groupBy(date_col).count().collect())

    def merge_batch(self, batch_df: DataFrame, *position: int) -> None:
        """Merge a batch with one row per key; skip it if the table is at or past `position`."""
        if position <= self.position:
            return
        active_parts = [part._replace(newest=False) for part in self._parts]
        to_compact = []
        days_by_slot = {}
        with cached(batch_df):
            for day, row_count in self.rows_per_day(batch_df).items():
                day_parts = sorted(
                    (part for part in active_parts if part.day == day),
                    key=lambda p: p.rows,
                )
                slot = next(
                    n for n in count() if all(part.slot != n for part in day_parts)
                )
                while day_parts and day_parts[0].rows <= 2 * row_count:
                    row_count += day_parts[0].rows
                    active_parts.remove(day_parts[0])
                    to_compact.append(day_parts.pop(0))
                active_parts.append(_Part(day, slot, row_count, newest=True))
                days_by_slot.setdefault(slot, []).append(day)
            if days_by_slot:
                self._write(batch_df.select(*self.columns), to_compact, days_by_slot)
        manifest = [
            part._asdict() | {"day": part.day and str(part.day)}
            for part in active_parts
        ]
        log_entry = {
            "position": complex_literal(position, "array<bigint>"),
            "parts": complex_literal(manifest, _PARTS_SCHEMA),
        }
        log_partition = 1 - self._turn
        self._log.replace_partitions(
            dimension_grid(self._log.spark, turn=[log_partition]).withColumns(log_entry)
        )
        self.position, self._parts, self._turn = position, active_parts, log_partition

    def _write(
        self, df: DataFrame, to_compact: list[_Part], days_by_slot: dict[int, list]
    ) -> None:
        if to_compact:
            df = self.combine(df.unionByName(self._scan(to_compact)))
        *other_slots, last_slot = days_by_slot
        slot_col = F.coalesce(
            *[F.when(on_dates(days_by_slot[slot]), slot) for slot in other_slots],
            F.lit(last_slot),
        )
        self._rows.replace_partitions(df.withColumn("slot", slot_col))

    def _parts_of(self, days: Iterable[date] | None) -> list[_Part]:
        selected_days = None if days is None else set(days)
        return [
            part
            for part in self._parts
            if selected_days is None or part.day in selected_days
        ]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        days = {part.day for part in parts}
        df = self._rows.read() if None in days else self._rows.read_days(days)
        partition_keys = [
            f"{part.day}/{part.slot}" if self.by_day else str(part.slot)
            for part in parts
        ]
        key_col = F.concat_ws("/", *self._rows.spec.partition_by)
        return df.where(
            F.array_contains(complex_literal(partition_keys, "array<string>"), key_col)
        ).drop("slot")


def split_into_batches(
    df: DataFrame, column: str, num_batches: int, after: int | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Split `df` into equal-width ranges of `column`, yielding each batch and its end position.

    The position is the value itself for integers and epoch microseconds for timestamps. To resume
    an interrupted run on identical input, pass the last completed position as `after`.
    """
    if num_batches < 1:
        raise ValueError("batches must be at least 1")
    split_col = F.col(column)
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    position_col = F.unix_micros(split_col) if is_timestamp else split_col

    def to_literal(position: int) -> Column:
        return F.timestamp_micros(F.lit(position)) if is_timestamp else F.lit(position)

    pending_df = df if after is None else df.where(split_col > to_literal(after))
    min_pos, max_pos = pending_df.agg(F.min(position_col), F.max(position_col)).first()
    if min_pos is None:
        return
    for end_pos in sorted(
        {
            min_pos + (max_pos - min_pos) * n // num_batches
            for n in range(1, num_batches + 1)
        }
    ):
        yield pending_df.where(split_col <= to_literal(end_pos)), end_pos
        pending_df = df.where(split_col > to_literal(end_pos))
