"""Daily summaries of the time between two events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import sum_if, sum_counters
from appvitals.operators.ranks import ranked_quantile, with_ranks


def compute_daily_wait_stats(
    events: DataFrame, wait: Column, weight_col: str
) -> DataFrame:
    """Compute the total weight, matched weight (`ended`) and `median_wait` per date of `time`.

    `wait` is null for unmatched events. The median is exact and weighted by `weight_col`.
    """
    histogram = events.groupBy(
        F.to_date("time").alias("event_date"), wait.alias("wait")
    ).agg(*sum_counters(weight_col))
    return (
        with_ranks(histogram, ["event_date"], "wait", weight_col)
        .groupBy("event_date")
        .agg(
            *sum_counters(weight_col),
            sum_if(F.col("wait").isNotNull(), weight_col).alias("ended"),
            ranked_quantile("wait", weight_col, 0.5).alias("median_wait"),
        )
    )
