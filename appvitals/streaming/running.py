"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame

from appvitals.functions.periods import QUARTER_HOUR, floor_to_quarter_hour
from appvitals.sources.merged import MergedTable, split_into_batches

BatchHandler = Callable[[DataFrame, int], object]


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def quarter_hour_ticks() -> Iterator[datetime]:
    """Yield the current time immediately, then again at each quarter-hour boundary."""
    while True:
        yield (now := wall_clock())
        time.sleep(
            max(
                (
                    floor_to_quarter_hour(now) + QUARTER_HOUR - wall_clock()
                ).total_seconds(),
                0,
            )
        )


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    poll_seconds: int | None = None,
    on_idle: Callable[[], object] | None = None,
) -> None:
    """Call `handler` with each micro-batch and its id. A batch may be replayed after a restart.

    All available files are processed; with `poll_seconds`, the stream then polls for new ones.
    `on_idle` is called after the initial backlog and then every `poll_seconds`, whether or not
    files arrive, but never during a batch. Spark cannot prune the scan to the columns the handler
    uses, so select those columns beforehand.
    """
    if on_idle:
        run_batches(stream, handler, checkpoint)
        on_idle()
        if poll_seconds is None:
            return
    batch_lock = Lock()

    def process_batch_with_lock(batch: DataFrame, batch_id: int) -> None:
        # A failed batch deliberately keeps the lock so that nothing acts on its partial writes.
        batch_lock.acquire()
        handler(batch, batch_id)
        batch_lock.release()

    writer = stream.writeStream.foreachBatch(process_batch_with_lock).option(
        "checkpointLocation", checkpoint
    )
    if poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    try:
        while not query.awaitTermination(poll_seconds or 1):
            if on_idle and batch_lock.acquire(timeout=poll_seconds or 1):
                try:
                    on_idle()
                finally:
                    batch_lock.release()
    finally:
        query.stop()


def merge_new_files(
    stream: DataFrame,
    table: MergedTable,
    reduce_batch: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    arrival_col: str,
    num_batches: int,
) -> None:
    """Merge files not yet in the checkpoint, split into `num_batches` ranges of `arrival_col`.

    New data is detected by file only, so rows may have arrival times equal to or earlier than
    those of previous loads.
    """

    def merge_load(load_df: DataFrame, load_id: int) -> None:
        merged_until = table.position[1] if table.position[:1] == (load_id,) else None
        for batch, until in split_into_batches(
            load_df, arrival_col, num_batches, after=merged_until
        ):
            table.merge_batch(reduce_batch(batch), load_id, until)

    run_batches(stream, merge_load, checkpoint)
