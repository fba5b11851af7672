"""Jobs that plan, validate and evaluate experiments.

An experiment's members are the users assigned exclusively to control or exclusively to test. Tests
use the members with at least one view during the experiment.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.defaults import RUN_DATE
from appvitals.functions.metrics import ctr
from appvitals.operators.two_sample import in_control
from appvitals.plans.experiments import (
    bootstrap,
    breakdowns,
    effects,
    mixture,
    planning,
    splitting,
    tables,
)
from appvitals.plans.experiments.study import (
    EXPERIMENT_KEY,
    ExperimentDataset,
    deduplicate_assignments,
    with_linearized_likes,
)
from appvitals.sources.inputs import Inputs
from appvitals.sources.warehouse import Warehouse


def experiment_readout(
    spark: SparkSession,
    data_dir: str,
    experiment_ids: Sequence[int] = (),
    target: str | None = None,
) -> DataFrame:
    """Write a CTR verdict for every experiment and return the readout table.

    Users assigned to multiple groups are excluded from the tests and written to a conflicts table.
    If `experiment_ids` is given, only those experiments are analysed and overwritten.
    """
    dataset = _read_experiment_dataset(spark, data_dir, experiment_ids)
    warehouse = Warehouse(spark, target)
    predicate = _experiment_filter(experiment_ids)
    conflicts = deduplicate_assignments(dataset.assignments.where(predicate)).where(
        "conflict"
    )
    warehouse.table(tables.CONFLICTS).replace_where(predicate, conflicts)
    readout = warehouse.table(tables.READOUT)
    readout.replace_where(predicate, effects.build_readout(dataset))
    return readout.read()


def experiment_user_metrics(
    spark: SparkSession,
    data_dir: str,
    experiment_ids: Sequence[int] = (),
    target: str | None = None,
) -> DataFrame:
    """Write every member's views, likes, CTR and linearized likes, and return the table."""
    table = Warehouse(spark, target).table(tables.USER_METRICS)
    dataset = _read_experiment_dataset(spark, data_dir, experiment_ids)
    members = with_linearized_likes(
        dataset.all_members(), EXPERIMENT_KEY, base=in_control()
    )
    table.replace_where(
        _experiment_filter(experiment_ids), members.withColumn("ctr", ctr())
    )
    return table.read()


def experiment_assign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed users to control or test, deterministically and independently per experiment."""
    inputs = Inputs(spark, data_dir)
    return splitting.assign_users(inputs.feed(), inputs.table("experiments"))


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recorded assignments for users in multiple groups and for sample ratio mismatch."""
    inputs = Inputs(spark, data_dir)
    return splitting.check_split(
        inputs.table("experiment_assignments"), inputs.table("experiments")
    )


def aa_test(
    spark: SparkSession, data_dir: str, replicates: int = 200, fraction: float = 0.25
) -> DataFrame:
    """Estimate the false positive rate by testing repeated subsamples of A/A experiments."""
    aa_dataset = _read_experiment_dataset(spark, data_dir).where(F.col("kind") == "aa")
    return splitting.run_subsample_tests(aa_dataset, replicates, fraction)


def ab_test_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each experiment changes the mean of per-user CTR."""
    return effects.compare_mean_ctr(_read_experiment_dataset(spark, data_dir))


def ab_test_linearized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test linearized likes, a more sensitive per-user form of overall CTR."""
    return effects.compare_linearized_likes(_read_experiment_dataset(spark, data_dir))


def ab_test_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank-sum test on per-user CTR, for distributions too skewed for a t-test."""
    return effects.compare_ctr_ranks(_read_experiment_dataset(spark, data_dir))


def ab_test_bucketed(
    spark: SparkSession, data_dir: str, buckets: int = 50
) -> DataFrame:
    """Test overall CTR by hashing each group's users into buckets and comparing per-bucket CTR."""
    return effects.compare_bucketed_ctr(
        _read_experiment_dataset(spark, data_dir), buckets
    )


def ab_test_pre_period_adjusted(
    spark: SparkSession, data_dir: str, days_before: int = 14
) -> DataFrame:
    """Test per-user CTR with CUPED variance reduction, using pre-period CTR as the covariate."""
    return effects.compare_cuped_ctr(
        _read_experiment_dataset(spark, data_dir), days_before
    )


def ab_test_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 4000
) -> DataFrame:
    """Compute a reproducible 95% bootstrap interval for the difference in overall CTR."""
    return bootstrap.compute_ctr_intervals(
        _read_experiment_dataset(spark, data_dir), resamples
    )


def ab_test_delta_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% interval and p-value for the difference in overall CTR, without resampling."""
    return effects.compute_delta_method_intervals(
        _read_experiment_dataset(spark, data_dir)
    )


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's effect on its members' views, likes, messages and active days."""
    inputs = Inputs(spark, data_dir)
    return effects.compare_guardrail_metrics(
        ExperimentDataset.read(inputs), inputs.actions()
    )


def ab_test_by_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each experiment's cumulative result by day, to detect novelty effects."""
    return breakdowns.by_day(_read_experiment_dataset(spark, data_dir), run_date)


def ab_test_sequential(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    likely_effect: float = 0.02,
) -> DataFrame:
    """Compute a daily sequential p-value per experiment that stays valid under early stopping."""
    daily_results = breakdowns.by_day(
        _read_experiment_dataset(spark, data_dir), run_date
    )
    sequential_results = breakdowns.with_sequential_p(daily_results, likely_effect)
    return sequential_results.select(
        *EXPERIMENT_KEY, "event_date", "diff", "p", "p_sequential"
    )


def ab_test_by_segment(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("gender", "os", "source"),
) -> DataFrame:
    """Test CTR within each gender, OS and source, adjusting for multiple comparisons."""
    return breakdowns.compare_ctr_by_segment(
        _read_experiment_dataset(spark, data_dir), dimensions
    )


def experiment_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's per-user CTR histogram, to show effects not visible in the mean."""
    return breakdowns.compute_ctr_histogram(_read_experiment_dataset(spark, data_dir))


def experiment_ctr_mixture(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit a low/high CTR mixture to each group, to detect effects in opposite directions."""
    return mixture.fit_ctr_mixture(
        _read_experiment_dataset(spark, data_dir), iterations
    )


def experiment_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    durations: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Estimate the minimum detectable CTR lift for each duration in days, from recent traffic."""
    return planning.compute_min_detectable_lifts(
        Inputs(spark, data_dir).feed(), run_date, durations
    )


def _read_experiment_dataset(
    spark: SparkSession, data_dir: str, experiment_ids: Sequence[int] = ()
) -> ExperimentDataset:
    return ExperimentDataset.read(Inputs(spark, data_dir)).where(
        _experiment_filter(experiment_ids)
    )


def _experiment_filter(experiment_ids: Sequence[int]) -> Column:
    return (
        F.col("experiment_id").isin(*experiment_ids) if experiment_ids else F.lit(True)
    )
