"""As-of join: match each row to the nearest preceding or following row with the same key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import sum_counters
from appvitals.functions.periods import to_micros
from appvitals.operators.joins import broadcast_if_small

HOT_KEY_ROWS = 20_000

_HOT_KEY_SAMPLE_HITS = 20
_SLOT_WIDTH = timedelta(minutes=1)


def as_of_join(
    df: DataFrame,
    join_keys: Sequence[str],
    *,
    weight: str,
    offer: str,
    forward: bool = False,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the left-side rows with the `offer` column filled from the matching right-side row.

    `df` is the union of both sides and has a `time` column. Left rows have a non-null `weight`, and
    right rows a non-null `offer`. Each left row gets its key's latest value at or before its time
    or, with `forward`, the earliest at or after it. Ties go to the greatest value, and unmatched
    rows get null. Duplicate rows may be merged, with their weights summed.

    Each key is sorted and forward-filled in one pass, without generating row pairs. Hot keys are
    first split into one-minute slots so that no single task processes an entire hot key.
    """
    time_micros = F.unix_micros("time")
    ordered = df.withColumn("_order", -time_micros if forward else time_micros)
    hot_keys = _find_hot_keys(df, join_keys, hot_key_rows)
    key_matches = F.xxhash64(*join_keys) == F.col("_hot")
    hot_df, regular_df = (
        ordered.join(hot_keys, key_matches, how) for how in ("left_semi", "left_anti")
    )
    combined = regular_df.unionByName(
        _assign_time_slots(hot_df, join_keys, weight, offer), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*join_keys, "_slot")
        .orderBy(F.asc_nulls_first("_order"), F.asc_nulls_last(offer))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = combined.withColumn(
        offer, F.last(offer, ignorenulls=True).over(fill_window)
    )
    return filled.where(F.col(weight).isNotNull()).select(*df.columns)


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return hot key hashes estimated from a sample. They affect partitioning, not correctness."""
    key_hash = F.xxhash64(*join_keys).alias("_hot")
    min_hits = min(_HOT_KEY_SAMPLE_HITS, min_rows)
    counts = df.sample(min_hits / min_rows, seed=0).groupBy(key_hash).count()
    return broadcast_if_small(counts.where(F.col("count") >= min_hits).drop("count"))


def _assign_time_slots(
    df: DataFrame, join_keys: Sequence[str], weight: str, offer: str
) -> DataFrame:
    """Merge duplicate rows, assign a `_slot`, and seed each slot with the last earlier `offer`."""
    slotted = (
        df.groupBy(*df.drop(weight).columns)
        .agg(*sum_counters(weight))
        .withColumn(
            "_slot", F.col("_order") - F.pmod("_order", F.lit(to_micros(_SLOT_WIDTH)))
        )
    )
    last_value = F.max(F.when(F.col(offer).isNotNull(), F.struct("_order", offer)))[
        offer
    ]
    preceding_slots = (
        Window.partitionBy(*join_keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        slotted.groupBy(*join_keys, "_slot")
        .agg(last_value.alias(offer), F.count(weight).alias("_askers"))
        .withColumn(offer, F.last(offer, ignorenulls=True).over(preceding_slots))
        .where(F.col("_askers") > 0)
        .drop("_askers")
    )
    return slotted.unionByName(seed_rows, allowMissingColumns=True)
