"""Jobs that fit models to the event logs. Predictive jobs also return the actual outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from appvitals.defaults import RUN_DATE
from appvitals.operators.forecast import HISTORY_DAYS
from appvitals.plans.models import bands, churn, forecasts, like_odds, segments
from appvitals.sources.inputs import Inputs


def active_users_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return last week's forecast and actual DAU, training on the preceding `history_days`."""
    return forecasts.forecast_last_week(
        Inputs(spark, data_dir).actions(), run_date, history_days
    )


def campaign_audience_impact(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = 14,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Estimate each ad campaign's incremental DAU against a counterfactual forecast.

    The model is trained on the `history_days` before the campaign.
    """
    inputs = Inputs(spark, data_dir)
    campaigns = inputs.table("ad_campaigns")
    return forecasts.estimate_campaign_impact(
        inputs.actions(), campaigns, run_date, days, history_days
    )


def learned_alert_bands(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    sigmas: float = 2.5,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Fit alert bands for 15-minute active users and evaluate last week against them.

    The bands are fitted on the `history_days` before that week.
    """
    return bands.compute_last_week_bands(
        Inputs(spark, data_dir).actions(), run_date, sigmas, history_days
    )


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    training_weeks: int = 4,
) -> DataFrame:
    """Train a churn model and return active users' scores alongside the actual outcomes.

    `training_weeks` bounds the training set, which has one labelled row per active user per week.
    """
    return churn.scores(Inputs(spark, data_dir).actions(), run_date, training_weeks)


def audience_segments(spark: SparkSession, data_dir: str, kinds: int = 5) -> DataFrame:
    """Cluster users into `kinds` segments by their views, likes, messages and active days."""
    return segments.cluster_users(Inputs(spark, data_dir).actions(), kinds)


def ctr_drivers(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("gender", "age", "country", "os", "source"),
) -> DataFrame:
    """Estimate each attribute's effect on the odds of a like, controlling for the others."""
    return like_odds.estimate_odds_ratios(Inputs(spark, data_dir).feed(), dimensions)
