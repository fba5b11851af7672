"""Effect of each user attribute on the odds of a like, controlling for the other attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import feed_counts
from appvitals.operators.logit import ridge_logit

# The L2 penalty shrinks the odds ratios of rare values towards 1 and makes the solution unique.
REG_PARAM = 0.0005


def estimate_odds_ratios(feed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the view count and the odds ratio of a like for each dimension value."""
    grouped_counts = (
        feed.groupBy(*dimensions)
        .agg(*feed_counts())
        .where(F.col("views") > 0)
        .withColumns({"successes": F.least("likes", "views"), "trials": F.col("views")})
    )
    return ridge_logit(grouped_counts, dimensions, REG_PARAM).select(
        F.col("factor").alias("dimension"),
        F.col("level").alias("dimension_value"),
        F.col("trials").alias("view_count"),
        F.exp("coefficient").alias("odds_ratio"),
    )
