"""Experiment results broken down by day, by segment and by per-user CTR."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.distributions import MIN_P_VALUE
from appvitals.functions.metrics import ctr, sum_counters
from appvitals.functions.periods import DAY, explode_range
from appvitals.operators.slices import unpivot_columns
from appvitals.operators.two_sample import welch_test, with_adjusted_p
from appvitals.plans.experiments.study import (
    EXPERIMENT_KEY,
    GROUP_KEY,
    MEMBER_KEY,
    ExperimentDataset,
)

HISTOGRAM_BINS = 50


def by_day(dataset: ExperimentDataset, run_date: date) -> DataFrame:
    """Run Welch's t-test on cumulative per-user CTR for each completed day of each experiment."""
    last_day = F.least("end_date", F.lit(run_date - DAY))
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("event_date")
    running_totals = dataset.member_days().select(
        *GROUP_KEY,
        *[F.sum(name).over(member_window).alias(name) for name in ("views", "likes")],
        F.col("event_date").alias("since"),
        F.least(F.lead("event_date").over(member_window) - 1, last_day).alias("until"),
    )
    viewers = running_totals.where(F.col("views") > 0)
    daily_snapshots = viewers.withColumn(
        "event_date", explode_range(F.col("since"), F.col("until"))
    )
    group_cols = [*EXPERIMENT_KEY, "event_date"]
    return (
        dataset.experiments.withColumn(
            "event_date", explode_range(F.col("start_date"), last_day)
        )
        .join(welch_test(daily_snapshots, group_cols, ctr()), group_cols, "left")
        .fillna(0, ["n_control", "n_test"])
        .select(*group_cols, "n_control", "n_test", "diff", "t", "df", "p")
    )


def with_sequential_p(daily_results: DataFrame, likely_effect: float) -> DataFrame:
    """Add an always-valid p-value, `p_sequential`, to the output of `by_day`.

    Stopping on the first day with a small `p` (peeking) inflates the false positive rate. This
    uses the mixture sequential probability ratio test (mSPRT; Johari et al., KDD 2017), which is
    most sensitive to CTR differences of about `likely_effect`.
    """
    t = F.col("t")
    variance_ratio = (likely_effect * F.try_divide(t, "diff")) ** 2
    log_likelihood_ratio = (
        t**2 * variance_ratio / (1 + variance_ratio) - F.log1p(variance_ratio)
    ) / 2
    experiment_window = Window.partitionBy(*EXPERIMENT_KEY).orderBy("event_date")
    running_max = F.greatest(
        F.max(log_likelihood_ratio).over(experiment_window), F.lit(0.0)
    )
    return daily_results.withColumn(
        "p_sequential", F.greatest(F.exp(-running_max), F.lit(MIN_P_VALUE))
    )


def compare_ctr_by_segment(
    dataset: ExperimentDataset, dimensions: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on per-user CTR by dimension value, adjusting for multiple comparisons."""
    segment_cols = ["dimension", "dimension_value"]
    users = (
        dataset.member_days(by=dimensions)
        .groupBy(*MEMBER_KEY, *dimensions)
        .agg(*sum_counters("views", "likes"))
        .select("*", unpivot_columns(dimensions))
        .where(F.col("dimension_value").isNotNull())
        .groupBy(*MEMBER_KEY, *segment_cols)
        .agg(*sum_counters("views", "likes"))
        .where(F.col("views") > 0)
    )
    results = welch_test(users, [*EXPERIMENT_KEY, *segment_cols], ctr())
    return with_adjusted_p(
        results.drop("mean_control", "mean_test", "t", "df"), EXPERIMENT_KEY
    )


def compute_ctr_histogram(
    dataset: ExperimentDataset, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's users in `num_bins` equal-width CTR bins, plus one for CTR >= 100%."""
    bin_index = F.least(F.expr(f"{num_bins} * likes div views"), F.lit(num_bins)).cast(
        "int"
    )
    histograms = (
        dataset.viewers()
        .groupBy(*GROUP_KEY, bin_index.alias("bin"))
        .count()
        .groupBy(*GROUP_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("found"),
            F.sum("count").alias("everyone"),
        )
    )
    user_count = F.coalesce(F.try_element_at("found", "bin"), F.lit(0))
    return histograms.withColumn(
        "bin", explode_range(F.lit(0), F.lit(num_bins))
    ).select(
        *GROUP_KEY,
        "bin",
        user_count.alias("users"),
        (user_count / F.col("everyone")).alias("share"),
    )
