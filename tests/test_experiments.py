"""Tests for experiment assignments, verdicts, output tables, bootstrap and the mixture model."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from appvitals.plans.experiments import jobs, sql, tables
from appvitals.plans.experiments.breakdowns import with_sequential_p
from tests.builders import (
    make_assignment,
    day,
    make_experiment,
    make_dataframe,
    make_like,
    view,
)
from tests.compare import list_data_files, to_sorted_records, rows, run_sql


def _add_experiment(data, exp_id, control, test, kind="ab"):
    """Add a one-day experiment from per-user (likes, views) pairs for each group."""
    date = f"2024-04-{exp_id:02}"
    users = [
        (group, *counts)
        for group, sample in enumerate([control, test])
        for counts in sample
    ]
    return data.add(
        experiments=[make_experiment(exp_id, date, date, kind)],
        experiment_assignments=[
            make_assignment(exp_id, n, user[0]) for n, user in enumerate(users)
        ],
        feed_actions=[
            row
            for n, (_, likes, views) in enumerate(users)
            for row in [make_like(n, date)] * likes + [view(n, date)] * views
        ],
    )


def test_linearized_likes_use_control_ctr(spark, data):
    _add_experiment(data, 1, control=[(1, 10), (5, 20), (9, 0)], test=[(3, 5), (0, 0)])
    actual = jobs.experiment_user_metrics(spark, data.path).select(
        "user_id", "ctr", "linearized"
    )
    assert rows(actual) == [
        (0, 0.1, -1),
        (1, 0.25, 1),
        (2, None, None),
        (3, 0.6, 2),
        (4, None, None),
    ]


def test_counts_test_group_when_control_has_no_views(spark, data):
    _add_experiment(data, 1, control=[(1, 0)], test=[(1, 5), (2, 5), (0, 0)])
    assert rows(jobs.ab_test_linearized(spark, data.path)) == [(1, 0, 2, *[None] * 5)]


def test_readout_assigns_each_verdict(spark, data):
    low_ctr = [(1, 10), (2, 10)] * 3
    high_ctr = [(8, 10), (9, 10)] * 3
    _add_experiment(data, 1, low_ctr, high_ctr)
    _add_experiment(data, 2, high_ctr, low_ctr)
    _add_experiment(data, 3, low_ctr, high_ctr, kind="aa")
    _add_experiment(data, 4, low_ctr, low_ctr, kind="aa")
    _add_experiment(data, 5, [(1, 3), (2, 6), (5, 15)], [(3, 9), (7, 21)])
    verdicts = [
        row["verdict"]
        for row in to_sorted_records(jobs.experiment_readout(spark, data.path))
    ]
    assert verdicts == ["better", "worse", "split broken", "no difference", "no data"]


def test_rerun_overwrites_readout_and_records_assignment_conflicts(
    spark, data, target, warehouse
):
    _add_experiment(data, 1, [(1, 10)] * 3, [(2, 10)] * 3)
    jobs.experiment_readout(spark, data.path, target=target)
    data.add(
        experiment_assignments=[
            make_assignment(1, 0, 2),
            make_assignment(1, 1, None),
            make_assignment(1, 2, 0),
        ]
    )
    readout_df = jobs.experiment_readout(spark, data.path, target=target)
    assert rows(readout_df.select("experiment_id", "n_control", "n_test")) == [
        (1, 2, 3)
    ]
    assert rows(warehouse.table(tables.CONFLICTS).read()) == [(1, 0)]


def test_conflicts_table_drops_resolved_conflicts_and_ignores_other_experiments(
    spark, data, target, warehouse
):
    data.add(
        experiments=[make_experiment(n, "2024-04-01", "2024-04-07") for n in (1, 2)]
    )
    conflicting = [
        make_assignment(exp_id, 7, group) for exp_id in (1, 2) for group in (0, 1)
    ]
    for assignments, expected in ((conflicting, [(1, 7)]), (conflicting[1:], [])):
        data.replace("experiment_assignments", assignments)
        jobs.experiment_readout(spark, data.path, [1], target)
        assert rows(warehouse.table(tables.CONFLICTS).read()) == expected


@pytest.mark.parametrize("job", [jobs.experiment_readout, jobs.experiment_user_metrics])
def test_single_experiment_rerun_overwrites_only_its_partition(
    spark, data, target, job
):
    for exp_id in (1, 2):
        _add_experiment(data, exp_id, [(1, 10), (2, 10)], [(3, 10), (5, 10)])
    expected = rows(job(spark, data.path, target=target))
    files_before = list_data_files(target)
    assert rows(job(spark, data.path, [2], target)) == expected
    assert [
        "experiment_id=1" in file for file in files_before & list_data_files(target)
    ] == [True]


def test_mixture_model_recovers_two_simulated_components(spark, data):
    rng = np.random.default_rng(6)
    rates = [0.05] * 140 + [0.5] * 60
    _add_experiment(
        data, 1, [(30_000, 60_000)], [(rng.binomial(60, rate), 60) for rate in rates]
    )
    control_fit, test_fit = rows(jobs.experiment_ctr_mixture(spark, data.path))
    assert test_fit[3:] == pytest.approx((0.3, 0.05, 0.5), abs=0.02)
    assert all(0 < value < 1 for value in control_fit[3:])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_bootstrap_matches_numpy_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for user in to_sorted_records(run_sql(sql.EXPERIMENT_USER_METRICS, data_dir)):
        if user["views"]:
            groups[user["experiment_id"], user["exp_group"]].append(
                (user["likes"], user["views"])
            )
    rng = np.random.default_rng(1)

    def bootstrap_ctr(users):
        likes, views = rng.choice(users, (10_000, len(users))).sum(axis=1).T
        return likes / views

    actual = rows(jobs.ab_test_bootstrap(spark, data_dir))
    assert len(actual) == 7
    for exp_id, n_control, n_test, diff, *interval in actual:
        control = groups[exp_id, 0]
        test = groups[exp_id, 1]
        assert (n_control, n_test) == (len(control), len(test))
        if not (control and test):
            assert [diff, *interval] == [None] * 3
            continue
        assert diff == pytest.approx(
            np.divide(*np.sum(test, 0)) - np.divide(*np.sum(control, 0))
        )
        assert interval[0] <= interval[1]
        if min(n_control, n_test) >= 100:
            low, high = np.quantile(
                bootstrap_ctr(test) - bootstrap_ctr(control), [0.025, 0.975]
            )
            assert interval == pytest.approx([low, high], abs=0.1 * (high - low))


def test_bootstrap_is_independent_of_partitioning_and_batch_size(
    spark, odd_dir, settings
):
    expected = rows(jobs.ab_test_bootstrap(spark, odd_dir, resamples=200))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    assert rows(jobs.ab_test_bootstrap(spark, odd_dir, resamples=200)) == expected


def test_guardrails_detect_churn_in_test_group(spark, data):
    _add_experiment(data, 1, [(1, 9), (2, 11)] * 10, [(5, 10)] * 4 + [(0, 0)] * 16)
    by_metric = {
        row["metric"]: row
        for row in to_sorted_records(jobs.experiment_guardrails(spark, data.path))
    }
    assert by_metric["views"]["diff"] == pytest.approx(-8)
    assert by_metric["views"]["p_adjusted"] < 0.001
    assert by_metric["messages"]["p"] is None


def test_daily_peeking_inflates_false_positives_for_fixed_horizon_but_not_sequential_test(
    spark,
):
    days = np.arange(1, 31)
    std_errors = 0.03 / np.sqrt(days)
    noise = np.random.default_rng(9).normal(0, 0.03, (600, 30)).cumsum(axis=1) / days
    diffs = noise + np.where(np.arange(600) < 500, 0, 0.03)[:, None]
    daily_stats = [
        (exp_id, day("2024-03-01") + timedelta(n), diff, diff / std_errors[n])
        for (exp_id, n), diff in np.ndenumerate(diffs)
    ]
    df = make_dataframe(
        spark,
        "experiment_id bigint, event_date date, diff double, t double",
        daily_stats,
    )
    by_experiment = (
        with_sequential_p(df, likely_effect=0.02).toPandas().groupby("experiment_id")
    )
    fixed_horizon_rejected = by_experiment.t.agg(lambda t: t.abs().max()) > 1.96
    sequential_rejected = by_experiment.p_sequential.min() < 0.05
    assert fixed_horizon_rejected[:500].mean() > 0.2
    assert sequential_rejected[:500].mean() <= 0.05
    assert sequential_rejected[500:].mean() > 0.9
