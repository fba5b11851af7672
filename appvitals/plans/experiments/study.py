"""Experiment membership and member activity during the experiment period."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import feed_counts, is_view_or_like, sum_counters
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.two_sample import CONTROL, TEST
from appvitals.sources.inputs import Inputs

EXPERIMENT_KEY = ["experiment_id"]
GROUP_KEY = ["experiment_id", "exp_group"]
MEMBER_KEY = ["experiment_id", "user_id", "exp_group"]

SIGNIFICANCE_LEVEL = 0.05


@dataclass(frozen=True)
class ExperimentDataset:
    """The feed log, the recorded assignments and the list of experiments to analyse."""

    feed: DataFrame
    assignments: DataFrame
    experiments: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> Self:
        """Load the dataset for all experiments."""
        return cls(
            inputs.feed(),
            inputs.table("experiment_assignments"),
            inputs.table("experiments"),
        )

    def where(self, condition: Column) -> Self:
        """Return a copy restricted to the experiments that match `condition`."""
        return replace(self, experiments=self.experiments.where(condition))

    def members(self) -> DataFrame:
        """Return the members of each experiment; see `get_experiment_members`."""
        return get_experiment_members(self.assignments, self.experiments)

    def spanned(self, log: DataFrame, days_before: int = 0) -> DataFrame:
        """Filter a log to the experiments' overall date range, extended back by `days_before`."""
        bounds = self.experiments.agg(
            F.min("start_date") - days_before, F.max("end_date")
        ).first()
        return log.where(F.col("event_date").between(*bounds))

    def member_days(self, by: Sequence[str] = (), days_before: int = 0) -> DataFrame:
        """Return daily views and likes per member; see `aggregate_member_days`."""
        feed = self.spanned(self.feed, days_before)
        return aggregate_member_days(feed, self.members(), by, days_before)

    def viewers(self) -> DataFrame:
        """Return total `views` and `likes` for each member with at least one view."""
        totals = (
            self.member_days().groupBy(*MEMBER_KEY).agg(*sum_counters("views", "likes"))
        )
        return totals.where(F.col("views") > 0)

    def all_members(self) -> DataFrame:
        """Return total `views` and `likes` for every member, including inactive ones."""
        totals = (
            self.member_days().groupBy(*MEMBER_KEY).agg(*sum_counters("views", "likes"))
        )
        return (
            self.members()
            .select(*MEMBER_KEY)
            .join(totals, MEMBER_KEY, "left")
            .fillna(0)
        )

    def outcomes(self) -> DataFrame:
        """Count `users` per group and combination of `views` and `likes`.

        This frequency table is sufficient for resampling and model fitting, and it barely grows
        with the number of users.
        """
        return (
            self.viewers()
            .groupBy(*GROUP_KEY, "views", "likes")
            .agg(F.count("*").alias("users"))
        )

    def per_experiment(
        self, results: DataFrame, counts: Sequence[str] = ("n_control", "n_test")
    ) -> DataFrame:
        """Left join `results` onto all experiments, filling nulls with 0 in `counts` only."""
        experiment_ids = self.experiments.select(*EXPERIMENT_KEY)
        return experiment_ids.join(results, EXPERIMENT_KEY, "left").fillna(
            0, list(counts)
        )


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Return one row per experiment and user, with the lowest `exp_group` and a `conflict` flag.

    `conflict` marks users assigned to multiple groups. Both columns are null if all of a user's
    assignments have a null group.
    """
    min_group = F.min("exp_group")
    max_group = F.max("exp_group")
    return assignments.groupBy("experiment_id", "user_id").agg(
        min_group.alias("exp_group"), (min_group != max_group).alias("conflict")
    )


def get_experiment_members(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return users assigned only to control or only to test, with their experiment's dates."""
    return (
        deduplicate_assignments(assignments)
        .where(~F.col("conflict") & F.col("exp_group").isin(CONTROL, TEST))
        .join(experiments, EXPERIMENT_KEY)
        .select(*MEMBER_KEY, "start_date", "end_date")
    )


def aggregate_member_days(
    feed: DataFrame, members: DataFrame, by: Sequence[str] = (), days_before: int = 0
) -> DataFrame:
    """Count daily views and likes per member over the experiment and a `days_before` pre-period.

    The log is pre-aggregated by user and day, so crawlers do not skew the join and a single scan
    covers all experiments.
    """
    return (
        feed.where(is_view_or_like())
        .groupBy("user_id", "event_date", *by)
        .agg(*feed_counts())
        .join(members, "user_id")
        .where(
            F.col("event_date").between(
                F.col("start_date") - days_before, F.col("end_date")
            )
        )
    )


def overall_ctr(condition: Column | None = None) -> Column:
    """Aggregate total likes divided by total views, optionally filtered by `condition`."""
    row_filter = F.lit(True) if condition is None else condition
    return F.try_divide(
        *[F.sum(F.when(row_filter, F.col(name))) for name in ("likes", "views")]
    )


def with_linearized_likes(
    users: DataFrame, by: Sequence[str], base: Column
) -> DataFrame:
    """Add `k`, the overall CTR of the `base` users, and `linearized` likes: `likes - k * views`.

    The difference in means has the same sign as the difference in overall CTR, but the metric is
    per user, so a t-test applies (Budylin et al., WSDM 2018). Users without views are excluded from
    `k` and get a null `linearized`.
    """
    users = materialize(users)
    has_views = F.col("views") > 0
    baseline_ctr = users.groupBy(*by).agg(overall_ctr(base & has_views).alias("k"))
    residual = F.when(has_views, F.col("likes") - F.col("k") * F.col("views"))
    without_rounding_error = F.when(F.abs(residual) <= 1e-9, 0.0).otherwise(residual)
    return users.join(broadcast_if_small(baseline_ctr), list(by)).withColumn(
        "linearized", without_rounding_error
    )
