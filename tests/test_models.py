"""ML models: holdout accuracy, data leakage and edge-case inputs."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from appvitals.plans.audience.sql import ROLLING_ACTIVE_USERS
from appvitals.plans.models import jobs
from appvitals.plans.sql import ACTIONS_CTE, VIEWS_AND_LIKES
from tests.builders import to_datetime, day, view
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_records,
    run_sql,
)
from tests.odd_data import make_edge_case_tables


def _query(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def test_forecast_error_is_within_ten_percent_on_holdout_week(spark, large_dir):
    forecast = jobs.active_users_forecast(spark, large_dir)
    actuals_sql = f"""SELECT service, event_date, dau AS actual FROM ({ROLLING_ACTIVE_USERS})
                 WHERE event_date >= '2024-04-15'"""
    assert assert_matches_sql(forecast.drop("forecast"), actuals_sql, large_dir) == 21
    for _, week in forecast.toPandas().groupby("service"):
        assert (week.forecast - week.actual).abs().sum() <= 0.1 * week.actual.sum()


def test_alert_bands_beat_constant_baseline_with_low_alert_rate(spark, large_dir):
    bands = jobs.learned_alert_bands(spark, large_dir)
    buckets_sql = f"""WITH {ACTIONS_CTE}
        SELECT service, os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
               count(DISTINCT user_id) AS users
        FROM actions WHERE os IN ('iOS', 'Android') AND user_id IS NOT NULL
         AND event_date BETWEEN DATE '{{0}}' AND DATE '{{0}}' + 6 GROUP BY ALL"""
    assert_matches_sql(
        bands.where("users > 0").select(bands.columns[:4]),
        buckets_sql.format("2024-04-15"),
        large_dir,
    )
    previous_week = _query(buckets_sql.format("2024-04-08"), large_dir).groupby(
        ["service", "os"]
    )
    for series, week in bands.toPandas().groupby(["service", "os"]):
        mae = (week.expected - week.users).abs().mean()
        baseline = previous_week.get_group(series).users.sum() / len(week)
        assert mae <= 0.8 * (baseline - week.users).abs().mean()
        assert week.alert.mean() <= 0.08
        assert (week.upper_band - week.lower_band).mean() <= 8 * mae


def test_alert_bands_are_robust_to_single_training_spike(spark, data):
    times = [
        to_datetime("2024-03-25 09:00") + timedelta(hours=12 * step)
        for step in range(56)
    ]
    baseline = [view(user, time) for time in times for user in range(10)]
    spikes = [
        view(user, f"2024-04-{date} 09:00")
        for date in ("03", "17")
        for user in range(3000)
    ]
    bands = jobs.learned_alert_bands(
        spark, data.add(feed_actions=baseline + spikes)
    ).toPandas()
    assert bands.expected[bands.users > 0].tolist() == pytest.approx([10] * 14, abs=1)
    assert bands.bucket_start[bands.alert & (bands.users > 10)].tolist() == [
        to_datetime("2024-04-17 09:00")
    ]


def _compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


# With only 500 users in the small sample, sampling noise shifts the AUC by about 0.01.
@pytest.mark.parametrize(
    ("folder", "least_gain"), [("sample_dir", -0.03), ("large_dir", 0)]
)
def test_churn_auc_against_recency_baseline(spark, request, folder, least_gain):
    data_dir = request.getfixturevalue(folder)
    expected = _query(
        f"""WITH {ACTIONS_CTE}
        SELECT user_id, NOT bool_or(event_date BETWEEN '2024-04-08' AND '2024-04-21') AS departed,
               DATE '2024-04-08' - max(event_date) FILTER (event_date < '2024-04-08') AS idle
        FROM actions WHERE user_id IS NOT NULL GROUP BY ALL HAVING idle <= 28 ORDER BY user_id""",
        data_dir,
    )
    actual = jobs.churn_scores(spark, data_dir).orderBy("user_id").toPandas()
    assert actual[["user_id", "departed"]].equals(expected[["user_id", "departed"]])
    model_auc, baseline_auc = (
        _compute_roc_auc(scores, expected.departed)
        for scores in (actual.score, expected.idle)
    )
    assert model_auc - baseline_auc > least_gain
    assert actual.score.mean() == pytest.approx(actual.departed.mean(), abs=0.1)


@pytest.mark.parametrize(
    ("job", "held_out_from", "observed"),
    [
        (jobs.churn_scores, "2024-04-08", ["departed"]),
        (jobs.active_users_forecast, "2024-04-15", ["actual"]),
        (jobs.learned_alert_bands, "2024-04-15", ["users", "alert"]),
    ],
    ids=["churn", "forecast", "bands"],
)
def test_holdout_and_duplicate_rows_do_not_affect_predictions(
    spark, odd_dir, data, job, held_out_from, observed
):
    tables = make_edge_case_tables()
    for log in ("feed_actions", "message_actions"):
        data.add(
            **{
                log: [
                    row
                    for row in tables[log]
                    if row["time"] < to_datetime(held_out_from)
                ]
                * 2
            }
        )
    predictions = job(spark, odd_dir).drop(*observed).toArrow()
    assert_rows_equal(predictions, job(spark, data.path).drop(*observed))
    values = [
        v
        for row in to_sorted_records(predictions)
        for v in row.values()
        if not isinstance(v, str)
    ]
    assert None not in values
    assert all(math.isfinite(v) and v >= 0 for v in values if isinstance(v, float))


def test_campaign_impact_recovers_synthetic_lift(spark, data):
    start = to_datetime("2024-04-18")
    lift = {0: 80, 1: 40, 2: 20, 3: 0}

    def baseline_dau(n: int) -> int:
        return round((200 + n) * (1.2 if (start + timedelta(n)).weekday() >= 5 else 1))

    data.add(
        feed_actions=[
            view(user, start + timedelta(n))
            for n in range(-42, 6)
            for user in [None, *range(baseline_dau(n) + lift.get(n, 0))]
            if n != -9
        ],
        ad_campaigns=[
            {"campaign_id": campaign_id, "campaign_date": day(date)}
            for campaign_id, date in enumerate(
                ["2024-04-18", "2024-01-01", "2024-06-01"]
            )
        ],
    )
    actual = to_sorted_records(jobs.campaign_audience_impact(spark, data.path))
    lift_rows = actual[:4]
    no_history_rows = actual[4:]
    assert [row["extra_users"] for row in lift_rows] == pytest.approx(
        list(lift.values()), abs=3
    )
    assert lift_rows[-1]["extra_user_days"] == pytest.approx(140, abs=6)
    assert {(row["campaign_id"], row["extra_users"]) for row in no_history_rows} == {
        (1, None)
    }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segments_converge_to_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments = jobs.audience_segments(spark, data_dir)
    usage_sql = f"""WITH {ACTIONS_CTE}
        SELECT user_id, {VIEWS_AND_LIKES}, count(*) FILTER (service = 'messenger') AS messages,
               count(DISTINCT event_date) AS active_days
        FROM actions WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(segments.drop("segment"), usage_sql, data_dir)

    users = segments.toPandas()
    points = np.log1p(users.iloc[:, 1:5].to_numpy())
    labels = users.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    quintiles = np.array_split(points[points.sum(axis=1).argsort()], 5)
    assert ((points - centroids[labels]) ** 2).sum() < sum(
        q.var(axis=0).sum() * len(q) for q in quintiles
    )


def test_fewer_distinct_feature_vectors_than_segments(spark, data):
    data.add(feed_actions=[view(user, "2024-04-21") for user in (1, 2, 3, 3, 3)])
    users = to_sorted_records(jobs.audience_segments(spark, data.path))
    assert [user["segment"] for user in users] == [0, 0, 1]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_odds_ratios_minimize_the_penalized_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = _query(
        f"""SELECT 'all' AS intercept, gender::VARCHAR AS gender, age::VARCHAR AS age, country, os,
            source, {VIEWS_AND_LIKES} FROM feed_actions GROUP BY ALL HAVING views > 0""",
        data_dir,
    )
    fit = jobs.ctr_drivers(spark, data_dir).toPandas()
    assert len(fit) == cells.iloc[:, :6].nunique().sum()
    design = np.array(
        [
            cells[name] == value
            for name, value in zip(fit.dimension, fit.dimension_value)
        ]
    )
    views = cells.views.to_numpy()
    likes = np.minimum(cells.likes, cells.views).to_numpy()
    beta = np.log(fit.odds_ratio.to_numpy())
    gradient = (
        design @ (views / (1 + np.exp(-beta @ design)) - likes) / views.sum()
        + 0.001 * beta
    )
    assert np.abs(gradient).max() < 1e-11
    assert fit.view_count.tolist() == (design @ views).tolist()


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (jobs.active_users_forecast, 21),
        (jobs.learned_alert_bands, 2688),
        (jobs.campaign_audience_impact, 0),
        (jobs.churn_scores, 0),
        (jobs.audience_segments, 0),
        (jobs.ctr_drivers, 0),
    ],
)
def test_models_handle_empty_logs(spark, empty_dir, job, count):
    assert len(to_sorted_records(job(spark, empty_dir).dropna())) == count
