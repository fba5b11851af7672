"""Deterministic hash bucketing and sampling, reproducible in other systems from the same IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(num_buckets: int, *id_cols: str) -> Column:
    """Hash the ID columns to a bucket in the range [0, `num_buckets`)."""
    return (F.conv(_hash_ids(*id_cols), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def in_hash_sample(fraction: float, *id_cols: str) -> Column:
    """Match a deterministic sample of approximately `fraction` of the distinct ID combinations."""
    if not 0 < fraction <= 1:
        raise ValueError("a sample's fraction must be above 0 and at most 1")
    return _hash_ids(*id_cols) <= f"{round(fraction * 2**32) - 1:08x}"


def _hash_ids(*id_cols: str) -> Column:
    """Return the first eight hex digits of the MD5 hash of the colon-joined ID columns."""
    return F.md5(
        F.concat_ws(":", *[F.col(name).cast("string") for name in id_cols])
    ).substr(1, 8)
