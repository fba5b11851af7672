"""Join helpers: size-aware broadcasts, null-safe joins and key prefiltering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.operators.lineage import materialize

BROADCAST_BYTES = 32 * 2**20

_HASH_BYTES = 16


def broadcast_if_small(lookup: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize the lookup side of a join, and broadcast it if it is at most `limit` bytes.

    A larger lookup falls back to a shuffle join. Because it is a plain scan once materialized,
    adaptive query execution can split skewed partitions on the other side.
    """
    materialized = materialize(lookup)
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(materialized) if size_bytes <= limit else materialized


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on the shared `key` columns, using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in `other`, using null-safe equality.

    Keys in `other` are deduplicated before the shuffle, and the join reuses that shuffle.
    """
    key_struct = F.struct(*key).alias("_key")
    distinct_keys = other.select(key_struct).distinct()
    return (
        rows.select("*", key_struct)
        .join(distinct_keys, "_key", "left_anti")
        .drop("_key")
    )


def prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, count: int, key: Sequence[str]
) -> DataFrame:
    """Drop most rows of `large_df` that have no match in `small_df`, without shuffling `large_df`.

    `count` is the row count of `small_df`. Only 64-bit hashes of its keys are broadcast. If those
    exceed the broadcast limit, they are packed into a fixed-size bitmap, which gives more false
    positives. In both cases, rows with the same key are kept or dropped together.
    """
    key_hash = F.xxhash64(*key)
    max_entries = max(BROADCAST_BYTES // _HASH_BYTES, 1)
    if count <= max_entries:
        hashes = F.broadcast(small_df.select(key_hash.alias("_hash")))
        return large_df.join(hashes, key_hash == F.col("_hash"), "left_semi")
    word_index = F.pmod(key_hash, F.lit(max_entries))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = F.broadcast(
        small_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.bit_get("_bits", bit_index) == 1)
    return large_df.join(bitmap, is_set, "left_semi")
