"""Significance tests for an experiment's effect on CTR, and the readout built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.distributions import Z_95, normal_p_value, student_t_p_value
from appvitals.functions.hashing import hash_bucket
from appvitals.functions.metrics import action_counts, ctr, sum_counters
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import explode_slices
from appvitals.operators.two_sample import (
    in_control,
    in_test,
    joint_moments,
    moments,
    rank_sum_test,
    residual_moments,
    welch_statistics,
    welch_test,
    with_adjusted_p,
)
from appvitals.plans.experiments.study import (
    EXPERIMENT_KEY,
    GROUP_KEY,
    MEMBER_KEY,
    SIGNIFICANCE_LEVEL,
    ExperimentDataset,
    overall_ctr,
    with_linearized_likes,
)

GUARDRAIL_METRICS = ("views", "likes", "messages", "active_days")

_SAMPLE_SIZE_COLUMNS = ["n_control", "n_test"]
_TEST_RESULT_COLUMNS = ["t", "df", "p"]


def compare_mean_ctr(dataset: ExperimentDataset) -> DataFrame:
    """Run Welch's t-test on per-user CTR."""
    return dataset.per_experiment(welch_test(dataset.viewers(), EXPERIMENT_KEY, ctr()))


def compare_ctr_ranks(dataset: ExperimentDataset) -> DataFrame:
    """Run the Mann-Whitney U (rank-sum) test on per-user CTR."""
    return dataset.per_experiment(
        rank_sum_test(dataset.viewers(), EXPERIMENT_KEY, ctr()),
        [*_SAMPLE_SIZE_COLUMNS, "u"],
    )


def compare_linearized_likes(dataset: ExperimentDataset) -> DataFrame:
    """Run Welch's t-test on `likes - k * views`, where `k` is the control group's overall CTR."""
    results = _run_linearized_test(dataset)
    return dataset.per_experiment(
        results.select(
            *EXPERIMENT_KEY, *_SAMPLE_SIZE_COLUMNS, "k", "diff", *_TEST_RESULT_COLUMNS
        )
    )


def compare_bucketed_ctr(dataset: ExperimentDataset, num_buckets: int) -> DataFrame:
    """Hash each group's users into buckets and run Welch's t-test on per-bucket CTR."""
    bucket = hash_bucket(num_buckets, "user_id")
    bucket_totals = (
        dataset.viewers()
        .groupBy(*GROUP_KEY, bucket)
        .agg(*sum_counters("views", "likes"))
    )
    results = dataset.per_experiment(
        welch_test(bucket_totals, EXPERIMENT_KEY, ctr()).drop("diff")
    )
    return results.withColumnsRenamed(
        {"n_control": "buckets_control", "n_test": "buckets_test"}
    )


def compare_cuped_ctr(dataset: ExperimentDataset, days_before: int) -> DataFrame:
    """Run Welch's t-test on CUPED-adjusted CTR: per-user CTR minus `theta` times pre-period CTR.

    Users with no pre-period views are imputed with the mean pre-period CTR. They do not affect the
    regression slope, so it is fitted on the other users only (Deng et al., WSDM 2013).
    """
    has_started = F.col("event_date") >= F.col("start_date")
    users = materialize(
        dataset.member_days(days_before=days_before)
        .groupBy(*MEMBER_KEY)
        .agg(
            overall_ctr(has_started).alias("during"),
            overall_ctr(~has_started).alias("earlier"),
        )
        .where(F.col("during").isNotNull())
    )
    slope = F.when(
        F.min("earlier") < F.max("earlier"), F.regr_slope("during", "earlier")
    )
    cuped_params = users.groupBy(*EXPERIMENT_KEY).agg(
        slope.otherwise(0.0).alias("theta"), F.avg("earlier").alias("usual")
    )
    adjusted_ctr = F.col("during") - F.col("theta") * F.coalesce(
        "earlier", "usual", F.lit(0.0)
    )
    group_cols = [*EXPERIMENT_KEY, "theta"]
    results = welch_test(
        users.join(broadcast_if_small(cuped_params), EXPERIMENT_KEY),
        group_cols,
        adjusted_ctr,
    )
    return dataset.per_experiment(
        results.select(*group_cols, "diff", *_TEST_RESULT_COLUMNS), ["theta"]
    )


def compute_delta_method_intervals(dataset: ExperimentDataset) -> DataFrame:
    """Compute the difference in overall CTR with a delta method 95% interval and p-value.

    Views from the same user are correlated, so the standard error is estimated from per-user
    residuals around each group's own CTR (Deng, Knoblich and Lu, KDD 2018).
    """
    variance = F.var_samp("linearized") / F.count("*") / F.avg("views") ** 2
    group_stats = (
        with_linearized_likes(dataset.viewers(), GROUP_KEY, base=F.lit(True))
        .groupBy(*GROUP_KEY, "k")
        .agg(variance.alias("variance"))
    )
    control, test = (
        F.max(F.when(in_group, F.struct("k", "variance")))
        for in_group in (in_control(), in_test())
    )
    diff = test["k"] - control["k"]
    std_error = F.sqrt(control["variance"] + test["variance"])
    intervals = group_stats.groupBy(*EXPERIMENT_KEY).agg(
        diff.alias("diff"),
        (diff - Z_95 * std_error).alias("ci_low"),
        (diff + Z_95 * std_error).alias("ci_high"),
        F.try_divide(diff, std_error).alias("z"),
    )
    return dataset.per_experiment(
        intervals.withColumn("p", normal_p_value(F.col("z"))), counts=[]
    )


def compare_guardrail_metrics(
    dataset: ExperimentDataset, actions: DataFrame
) -> DataFrame:
    """Run Welch's t-test on per-member `GUARDRAIL_METRICS`, adjusting for multiple comparisons.

    Inactive members are zero-filled so that survivorship bias does not favor a treatment that
    causes churn.
    """
    user_days = (
        dataset.spanned(actions)
        .groupBy(F.col("user_id").alias("actor_id"), "event_date")
        .agg(*action_counts())
    )
    join_condition = [
        F.col("actor_id") == F.col("user_id"),
        F.col("event_date").between(F.col("start_date"), F.col("end_date")),
    ]
    metric_values = explode_slices(
        [{"metric": F.lit(name), "value": F.col(name)} for name in GUARDRAIL_METRICS]
    )
    member_totals = (
        dataset.members()
        .join(user_days, join_condition, "left")
        .groupBy(*MEMBER_KEY)
        .agg(
            *sum_counters("views", "likes", "messages"),
            F.count("event_date").alias("active_days"),
        )
        .fillna(0)
    )
    results = welch_test(
        member_totals.select(*GROUP_KEY, metric_values),
        [*EXPERIMENT_KEY, "metric"],
        F.col("value"),
    )
    return with_adjusted_p(results.drop("t", "df"), EXPERIMENT_KEY)


def build_readout(dataset: ExperimentDataset) -> DataFrame:
    """Return both groups' overall CTR, two p-values and a verdict for each experiment.

    The verdict is based on the linearized test. A significant difference in an A/A test is
    reported as a broken split.
    """
    group_filters = {"rate_control": in_control(), "rate_test": in_test()}
    results = (
        _run_linearized_test(
            dataset,
            *[
                moments(ctr(), in_group).alias(name)
                for name, in_group in group_filters.items()
            ],
        )
        .withColumns(welch_statistics(*map(F.col, group_filters)))
        .select(
            *EXPERIMENT_KEY,
            *_SAMPLE_SIZE_COLUMNS,
            F.col("k").alias("ctr_control"),
            F.try_divide("test.y", "test.x").alias("ctr_test"),
            student_t_p_value(F.col("t"), F.col("df")).alias("p_ctr"),
            F.col("p").alias("p_linearized"),
        )
    )
    p = F.col("p_linearized")
    verdict = (
        F.when(p.isNull(), "no data")
        .when(p >= SIGNIFICANCE_LEVEL, "no difference")
        .when(F.col("kind") == "aa", "split broken")
        .when(F.col("ctr_test") > F.col("ctr_control"), "better")
        .otherwise("worse")
    )
    all_experiments = dataset.experiments.join(results, EXPERIMENT_KEY, "left").fillna(
        0, _SAMPLE_SIZE_COLUMNS
    )
    return all_experiments.select(*results.columns, verdict.alias("verdict"))


def _run_linearized_test(dataset: ExperimentDataset, *extra_aggs: Column) -> DataFrame:
    """Compute `k`, the linearized likes test and `extra_aggs` in one pass over the viewers."""
    group_filters = {"control": in_control(), "test": in_test()}
    views, likes = F.col("views"), F.col("likes")
    return (
        dataset.viewers()
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            *[
                joint_moments(views, likes, in_group).alias(name)
                for name, in_group in group_filters.items()
            ],
            *extra_aggs,
        )
        .withColumns({f"n_{name}": F.col(name)["n"] for name in group_filters})
        .withColumn("k", F.try_divide("control.y", "control.x"))
        .withColumns(
            welch_statistics(
                *[residual_moments(F.col(name), F.col("k")) for name in group_filters]
            )
        )
        .withColumn("p", student_t_p_value(F.col("t"), F.col("df")))
    )
