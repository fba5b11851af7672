"""Checkpointing and caching of intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from appvitals.session import new_scratch_path, get_shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def as_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table, giving the planner accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative self-joins those estimates multiply
    until the planner spends minutes on big-integer arithmetic.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block, leaving an existing cache in place."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
