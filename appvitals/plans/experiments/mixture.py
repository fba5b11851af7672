"""Two-component binomial mixture of per-user CTR, fitted by expectation-maximization (EM)."""

from math import log, log1p

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from appvitals.functions.constants import complex_literal
from appvitals.operators.lineage import materialize
from appvitals.plans.experiments.study import GROUP_KEY, ExperimentDataset

_INITIAL_PARAMS = Row(high_share=0.5, low_ctr=0.1, high_ctr=0.3)


def fit_ctr_mixture(dataset: ExperimentDataset, num_iterations: int) -> DataFrame:
    """Estimate the share of high-CTR users and the CTR of both components for each group.

    All groups are fitted together, in one aggregation per iteration. Only each group's three
    parameters are passed between iterations, via the driver.
    """
    outcomes = materialize(
        dataset.outcomes().withColumn("likes", F.least("likes", "views"))
    )
    estimates = _run_em_step(outcomes, F.lit(_log_odds_terms(_INITIAL_PARAMS)))
    for _ in range(num_iterations - 1):
        terms_by_group = {
            f"{row.experiment_id}:{row.exp_group}": _log_odds_terms(row)
            for row in estimates.collect()
        }
        terms_lookup = complex_literal(terms_by_group, "map<string, array<double>>")
        estimates = _run_em_step(outcomes, terms_lookup[F.concat_ws(":", *GROUP_KEY)])
    return estimates


def _log_odds_terms(params: Row) -> list[float]:
    """Return the high-CTR component's log-odds terms: prior, per like and per unliked view."""
    return [
        log(params.high_share) - log1p(-params.high_share),
        log(params.high_ctr) - log(params.low_ctr),
        log1p(-params.high_ctr) - log1p(-params.low_ctr),
    ]


def _run_em_step(outcomes: DataFrame, terms: Column) -> DataFrame:
    """Run one EM iteration.

    Log odds avoid underflow, and Laplace smoothing keeps the rates strictly between 0 and 1.
    """
    users, views, likes, high_weight = (
        F.col(name) for name in ("users", "views", "likes", "high")
    )
    log_odds = terms[0] + terms[1] * likes + terms[2] * (views - likes)

    def smoothed_ctr(weight: Column) -> Column:
        return (F.sum(weight * likes) + 1) / (F.sum(weight * views) + 2)

    return (
        outcomes.withColumn("high", users / (1 + F.exp(-log_odds)))
        .groupBy(*GROUP_KEY)
        .agg(
            F.sum(users).alias("users"),
            ((F.sum(high_weight) + 1) / (F.sum(users) + 2)).alias("high_share"),
            smoothed_ctr(users - high_weight).alias("low_ctr"),
            smoothed_ctr(high_weight).alias("high_ctr"),
        )
    )
