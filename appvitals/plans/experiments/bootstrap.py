"""Poisson bootstrap confidence intervals for the difference in overall CTR.

Each resample gives every user a Poisson(1) weight (Chamandy et al., "Estimating Uncertainty for
Massive Data Streams", 2012). The weights of n users with identical views and likes sum to a
Poisson(n) variable, so only one draw is needed per distinct outcome.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import sum_if
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import repartition_for_parallelism
from appvitals.operators.two_sample import in_control, in_test
from appvitals.plans.experiments.study import (
    EXPERIMENT_KEY,
    ExperimentDataset,
    overall_ctr,
)

_RESAMPLE_SCHEMA = (
    "experiment_id bigint, exp_group int, resample int, views bigint, likes bigint"
)


def compute_ctr_intervals(
    dataset: ExperimentDataset, num_resamples: int, confidence: float = 0.95
) -> DataFrame:
    """Compute `diff` (test minus control) and its interval [`ci_low`, `ci_high`] per experiment."""
    outcomes = materialize(dataset.outcomes())
    diff = (overall_ctr(in_test()) - overall_ctr(in_control())).alias("diff")
    weighted_outcomes = outcomes.withColumns(
        {c: F.col(c) * F.col("users") for c in ("views", "likes")}
    )
    observed = weighted_outcomes.groupBy(*EXPERIMENT_KEY).agg(
        sum_if(in_control(), "users").alias("n_control"),
        sum_if(in_test(), "users").alias("n_test"),
        diff,
    )
    ci_bounds = F.percentile("diff", [(1 - confidence) / 2, (1 + confidence) / 2])
    intervals = (
        _resample(outcomes, num_resamples)
        .groupBy(*EXPERIMENT_KEY, "resample")
        .agg(diff)
        .groupBy(*EXPERIMENT_KEY)
        .agg(ci_bounds[0].alias("ci_low"), ci_bounds[1].alias("ci_high"))
    )
    return dataset.per_experiment(observed.join(intervals, EXPERIMENT_KEY))


def _resample(outcomes: DataFrame, num_resamples: int) -> DataFrame:
    """Return partial sums of views and likes per group and resample.

    The RNG is seeded per outcome and the sums are integers, so the result is deterministic
    regardless of partitioning or task retries.
    """

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (experiment_id, group), rows in batch.groupby(
                ["experiment_id", "exp_group"]
            ):
                sums = np.zeros((num_resamples, 2), dtype=np.int64)
                for views, likes, users in (
                    rows[["views", "likes", "users"]].to_numpy().tolist()
                ):
                    rng = np.random.default_rng(
                        [int(experiment_id) % 2**64, group, views, likes]
                    )
                    sums += np.outer(rng.poisson(users, num_resamples), (views, likes))
                yield pd.DataFrame(sums, columns=["views", "likes"]).assign(
                    experiment_id=experiment_id,
                    exp_group=group,
                    resample=np.arange(num_resamples),
                )

    return repartition_for_parallelism(outcomes, "views", "likes").mapInPandas(
        resample_partition, _RESAMPLE_SCHEMA
    )
