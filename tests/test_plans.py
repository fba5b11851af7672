"""Scans and shuffles in the physical plans, which determine how jobs scale on a large cluster."""

import re

import pytest

from appvitals.catalog import JOBS
from appvitals.defaults import RUN_DATE
from appvitals.plans.experiments.effects import build_readout
from appvitals.plans.experiments.study import ExperimentDataset
from appvitals.plans.reports.scorecard import build_latest_panel
from appvitals.sources.inputs import Inputs
from tests.compare import get_physical_plan


def _extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: (?:hashpartitioning\(.*\)|SinglePartition)", plan)


@pytest.mark.parametrize(
    ("name", "columns", "first_time"),
    [
        ("feed_chart_series", {"user_id", "action", "time"}, "2024-04-15"),
        ("intraday_metrics", {"user_id", "action", "time"}, "2024-04-22"),
        ("new_users_by_source", {"user_id", "time", "source"}, "2024-01-23"),
        ("ab_test_ctr", {"user_id", "action", "time"}, "2024-02-26"),
    ],
)
def test_feed_scan_prunes_columns_and_pushes_down_time_filter(
    spark, sample_dir, name, columns, first_time
):
    nodes = get_physical_plan(JOBS[name](spark, sample_dir)).split("\n\n")
    [scan] = [node for node in nodes if "feed_actions.parquet" in node]
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns
    assert f"GreaterThanOrEqual(time,{first_time}" in scan


@pytest.mark.parametrize(
    ("name", "slice_column"),
    [
        ("audience_breakdown", "grouped_by"),
        ("audience_overview", "grain"),
        ("service_overlap", "grain"),
        ("audience_drop", "dimension"),
        ("anomaly_backtest", "split"),
    ],
)
def test_users_are_not_shuffled_once_per_slice(spark, sample_dir, name, slice_column):
    shuffles = _extract_shuffle_keys(get_physical_plan(JOBS[name](spark, sample_dir)))
    assert any(slice_column in keys for keys in shuffles)
    assert not any(slice_column in keys and "user_id" in keys for keys in shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "app_kpi_changes",
        "anomaly_backtest",
        "outage_gaps",
        "user_sessions",
        "rolling_active_users",
        "retention_by_source",
        "absent_regulars",
        "engagement_quartiles",
        "log_quality_report",
    ],
)
def test_each_log_is_scanned_once_and_aggregated_before_first_shuffle(
    spark, sample_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == 2
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "SinglePartition" not in plan and "Python" not in plan


def test_app_panel_scans_each_log_once(spark, sample_dir):
    plan = get_physical_plan(
        build_latest_panel(Inputs(spark, sample_dir).actions(), RUN_DATE)
    )
    assert (
        plan.count("feed_actions.parquet") == plan.count("message_actions.parquet") == 1
    )


def test_experiment_readout_scans_feed_and_assignments_once(spark, sample_dir):
    plan = get_physical_plan(
        build_readout(ExperimentDataset.read(Inputs(spark, sample_dir)))
    )
    assert (
        plan.count("feed_actions.parquet")
        == plan.count("experiment_assignments.parquet")
        == 1
    )
    assert "ExistingRDD" not in plan
