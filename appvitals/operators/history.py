"""Judging each point of a sparse time series against the points before it."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.fences import IQR_MULTIPLIER, iqr_fences, sorted_quantile


def with_history(
    points: DataFrame,
    series: Sequence[str],
    at: str,
    values: Mapping[str, Column],
    *,
    step: timedelta,
    length: int,
) -> DataFrame:
    """Give each position of each series its value and the `length` values before it.

    Every point is sent to its own position and to the `length` that follow, `step` apart. So the
    result covers exactly the positions with a point in sight, gaps become zeros without a calendar
    being built, and no series is ever sorted or held by one task.

    Each entry of `values` yields the columns `<name>` and `<name>_history` (oldest first). Its
    expression may use the column `lag`: the steps from the point to the position that sees it.
    Points at the same position add up.
    """
    lag = F.col("lag")

    def seen_at(back: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(lag == back, value)), F.lit(0))

    def history(value: Column) -> Column:
        return F.array(*[seen_at(back, value) for back in range(length, 0, -1)])

    position = (F.col(at) + F.lit(step) * lag).cast(points.schema[at].dataType)
    sent = points.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(length))))
    return sent.groupBy(*series, position.alias(at)).agg(
        *[seen_at(0, value).alias(name) for name, value in values.items()],
        *[history(value).alias(f"{name}_history") for name, value in values.items()],
    )


def with_fences(
    rows: DataFrame, history: Column | str, factor: Column | float = IQR_MULTIPLIER
) -> DataFrame:
    """Add `lower_fence`, `upper_fence` and the median, `usual`, of an array of past values."""
    # As the output of a generator the sorted array is computed once, not again in every filter.
    ordered = rows.withColumn("_sorted", F.explode(F.array(F.sort_array(history))))
    q25, median, q75 = (sorted_quantile(F.col("_sorted"), q) for q in (0.25, 0.5, 0.75))
    return ordered.withColumns({"usual": median, **iqr_fences(q25, q75, factor)}).drop(
        "_sorted"
    )
