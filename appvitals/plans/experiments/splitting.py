"""Experiment group assignment and randomization checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.distributions import chi_square_p_value
from appvitals.functions.hashing import hash_bucket, in_hash_sample
from appvitals.functions.metrics import ctr, has_user
from appvitals.functions.periods import explode_range
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import repartition_for_parallelism
from appvitals.operators.two_sample import (
    CONTROL,
    TEST,
    in_control,
    in_test,
    welch_test,
)
from appvitals.plans.experiments.study import (
    EXPERIMENT_KEY,
    SIGNIFICANCE_LEVEL,
    ExperimentDataset,
    deduplicate_assignments,
)


def assign_users(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Assign each user seen by an experiment's end date to one of 100 buckets; half are control.

    The bucket is a hash of the experiment and user IDs, so assignments are deterministic and
    independent across experiments.
    """
    users = materialize(
        feed.where(has_user())
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_date"))
    )
    min_date, max_date = users.agg(F.min("first_date"), F.max("first_date")).first()
    # Explode each experiment's eligible first-seen dates to turn the range join into an equi-join.
    eligible_date = explode_range(
        F.lit(min_date).cast("date"), F.least("end_date", F.lit(max_date))
    )
    experiment_dates = experiments.select(
        "experiment_id", eligible_date.alias("first_date")
    )
    bucket = hash_bucket(100, "experiment_id", "user_id")
    return (
        users.join(broadcast_if_small(experiment_dates), "first_date")
        .select("experiment_id", "user_id", bucket.alias("bucket"))
        .withColumn("exp_group", F.when(F.col("bucket") < 50, CONTROL).otherwise(TEST))
    )


def check_split(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count each experiment's users by assignment status and test for sample ratio mismatch."""
    has_conflict = F.col("conflict")
    status_filters = {
        "n_control": ~has_conflict & in_control(),
        "n_test": ~has_conflict & in_test(),
        "n_other": ~has_conflict & ~in_control() & ~in_test(),
        "n_conflict": has_conflict,
        "n_missing": has_conflict.isNull(),
    }
    status_counts = (
        deduplicate_assignments(assignments)
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in status_filters.items()
            ]
        )
    )
    n_control = F.col("n_control")
    n_test = F.col("n_test")
    return (
        experiments.select(*EXPERIMENT_KEY, F.lit(True).alias("known"))
        .join(status_counts, EXPERIMENT_KEY, "full")
        .fillna({"known": False, **dict.fromkeys(status_filters, 0)})
        .withColumn("chi2", F.try_divide((n_test - n_control) ** 2, n_test + n_control))
        .withColumn("p", chi_square_p_value(F.col("chi2")))
    )


def run_subsample_tests(
    dataset: ExperimentDataset, num_replicates: int, fraction: float
) -> DataFrame:
    """Run Welch's t-test on per-user CTR over repeated subsamples and report the rejection rate.

    In an A/A test, the rejection rate should be close to the significance level.
    """
    replicate_id = explode_range(F.lit(1), F.lit(num_replicates)).alias("replicate")
    group_cols = [*EXPERIMENT_KEY, "replicate"]
    replicated_viewers = repartition_for_parallelism(
        dataset.viewers(), "user_id"
    ).select("*", replicate_id)
    results = welch_test(
        replicated_viewers.where(in_hash_sample(fraction, *group_cols, "user_id")),
        group_cols,
        ctr(),
    )
    rejection_rate = F.avg((F.col("p") < SIGNIFICANCE_LEVEL).cast("int")).over(
        Window.partitionBy(*EXPERIMENT_KEY)
    )
    return (
        dataset.experiments.select(*EXPERIMENT_KEY, replicate_id)
        .join(results, group_cols, "left")
        .fillna(0, ["n_control", "n_test"])
        .select(
            *group_cols,
            "n_control",
            "n_test",
            "t",
            "df",
            "p",
            rejection_rate.alias("rejected_share")
        )
    )
