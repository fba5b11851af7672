"""Exact ranks and quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.operators.joins import null_safe_join

# Values are sorted within log-scale ranges about 0.1% wide; roughly 20,000 cover 0 to a billion.
_RANGES_PER_LOG_UNIT = 1024


def with_ranks(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add `weight_below` (the total weight of smaller values in the group) and `weight_total`.

    `histogram` has one row per group and value. Rows with a null value are kept but contribute no
    weight. Each narrow value range is sorted independently, then offset by the cumulative weight
    of the preceding ranges.
    """
    log_value = F.signum(value_col) * F.log1p(F.abs(value_col))
    weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    binned = histogram.withColumn("_range", F.floor(log_value * _RANGES_PER_LOG_UNIT))
    group_window = Window.partitionBy(*group_cols)
    range_offset = F.sum("_weight").over(group_window.orderBy("_range")) - F.col(
        "_weight"
    )
    offsets = (
        binned.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .withColumns(
            {"_base": range_offset, "weight_total": F.sum("_weight").over(group_window)}
        )
    )
    local_offset = (
        F.sum(weight).over(Window.partitionBy(*group_cols, "_range").orderBy(value_col))
        - weight
    )
    return (
        null_safe_join(
            binned.withColumn("_within", local_offset), offsets, [*group_cols, "_range"]
        )
        .withColumn("weight_below", F.col("_base") + F.col("_within"))
        .drop("_range", "_weight", "_base", "_within")
    )


def ranked_quantile(value_col: str, weight_col: str, quantile: float) -> Column:
    """Return an aggregate for a linearly interpolated quantile over `with_ranks` output."""
    position = (F.col("weight_total") - 1) * quantile
    start_rank = F.col("weight_below")
    end_rank = F.col("weight_below") + F.col(weight_col)
    lower, upper = (
        F.max(F.when((start_rank <= rank) & (rank < end_rank), F.col(value_col)))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
