"""Churn prediction for active users."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import ADS, sum_if
from appvitals.functions.periods import DAY, before_date
from appvitals.operators.lineage import cached, materialize
from appvitals.plans.audience.cohorts import CHURN_INACTIVITY_DAYS, build_user_histories

# A user is scored if they were active within this many days before the cutoff.
ACTIVITY_WINDOW_DAYS = 28

_FEATURES = ["log_idle_days", "missed_days", "log_pace", "log_span", "paid"]


def scores(actions: DataFrame, run_date: date, training_weeks: int) -> DataFrame:
    """Return churn scores as of two weeks before `run_date`, with the observed `departed` label.

    The model is trained on the last `training_weeks` weekly cutoffs whose labels were fully known
    by then, so the last two weeks are a true holdout.
    """
    cutoff = run_date - CHURN_INACTIVITY_DAYS * DAY
    training_cutoffs = [
        cutoff - (CHURN_INACTIVITY_DAYS + 7 * week) * DAY
        for week in range(training_weeks)
    ]
    histories = materialize(build_user_histories(actions.where(before_date(run_date))))
    # The features have low cardinality, so users aggregate to at most a few thousand weighted rows.
    # Sorting them makes training deterministic.
    examples = (
        _build_labeled_examples(histories, training_cutoffs)
        .groupBy(*_FEATURES, "departed")
        .count()
    )
    with cached(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    ) as training:
        score = _fit_churn_model(training)
    return _build_labeled_examples(histories, [cutoff]).select(
        "user_id", score.alias("score"), "departed"
    )


def _build_labeled_examples(histories: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff label for each cutoff and recently active user.

    Inactivity is a stronger signal for daily users than for occasional ones, so the features
    include both its duration and the expected active days missed at the user's own activity rate.
    """
    cutoff = F.col("cutoff")

    def get_active_dates(start_offset: int, end_offset: int) -> Column:
        return F.filter(
            "active_dates",
            lambda day: day.between(cutoff + start_offset, cutoff + end_offset),
        )

    last_seen = F.array_max("month")
    idle_days = F.datediff(cutoff, last_seen)
    span_days = (
        F.datediff(last_seen, F.greatest("first_date", cutoff - ACTIVITY_WINDOW_DAYS))
        + 1
    )
    activity_rate = F.size("month") / (span_days + 1)
    return (
        histories.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("month", get_active_dates(-ACTIVITY_WINDOW_DAYS, -1))
        .where(F.size("month") > 0)
        .select(
            "user_id",
            F.log(idle_days).alias("log_idle_days"),
            ((idle_days - 1) * activity_rate).alias("missed_days"),
            F.log(activity_rate).alias("log_pace"),
            F.log(span_days).alias("log_span"),
            F.col("source").eqNullSafe(ADS).cast("int").alias("paid"),
            (F.size(get_active_dates(0, CHURN_INACTIVITY_DAYS - 1)) == 0).alias(
                "departed"
            ),
        )
    )


def _fit_churn_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Falls back to the Laplace-smoothed churn rate if either class is missing from the training data.
    """
    departed = F.col("departed")
    class_counts = training.agg(
        sum_if(departed, "count"), sum_if(~departed, "count")
    ).first()
    churned, retained = (count or 0 for count in class_counts)
    if not (churned and retained):
        return F.lit((churned + 1) / (churned + retained + 2))
    features = array_to_vector(F.array(*_FEATURES)).alias("features")
    model = LogisticRegression(weightCol="count", regParam=0.001).fit(
        training.select(features, departed.cast("double").alias("label"), "count")
    )
    weights = zip(_FEATURES, model.coefficients.toArray().tolist())
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
