"""Power analysis for choosing an experiment's duration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import ctr, has_user, is_like, is_view
from appvitals.functions.periods import in_last_days
from appvitals.operators.slices import explode_slices, dimension_grid
from appvitals.plans.experiments.study import with_linearized_likes

# Sum of the z-scores for 5% two-sided significance and 80% power.
_MDE_Z_SCORE = 2.8


def compute_min_detectable_lifts(
    feed: DataFrame, run_date: date, durations: Sequence[int]
) -> DataFrame:
    """Compute the minimum detectable relative CTR lift for a 50/50 split of recent users."""
    duration_slices = [
        {
            "duration_days": F.lit(days),
            "views": F.count_if(is_view() & in_last_days(run_date, days)),
            "likes": F.count_if(is_like() & in_last_days(run_date, days)),
        }
        for days in durations
    ]
    users = (
        feed.where(has_user() & in_last_days(run_date, max(durations)))
        .groupBy("user_id")
        .agg(explode_slices(duration_slices))
        .where(F.col("views") > 0)
    )

    def min_detectable_lift(metric: Column, baseline: Column) -> Column:
        std_error = F.stddev_samp(metric) * F.sqrt(4 / F.count("*"))
        return F.try_divide(_MDE_Z_SCORE * std_error, baseline)

    lifts = (
        with_linearized_likes(users, ["duration_days"], base=F.lit(True))
        .groupBy("duration_days")
        .agg(
            F.count("*").alias("users"),
            F.avg(ctr()).alias("mean_ctr"),
            F.max("k").alias("k"),
            min_detectable_lift(ctr(), F.avg(ctr())).alias("lift_ctr"),
            min_detectable_lift(F.col("linearized"), F.avg("likes")).alias(
                "lift_linearized"
            ),
        )
    )
    duration_grid = dimension_grid(feed.sparkSession, duration_days=durations)
    return duration_grid.join(lifts, "duration_days", "left").fillna(0, ["users"])
