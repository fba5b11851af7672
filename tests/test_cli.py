"""Tests for the command-line interface."""

from datetime import UTC

import pytest

from appvitals.catalog import JOBS
from appvitals.cli import build_parser, main
from tests.builders import to_datetime, day, view
from tests.compare import rows

NOW = to_datetime("2025-06-01 10:44:59").replace(tzinfo=UTC)


def _parse_args(command_line: str):
    return build_parser(NOW).parse_args(command_line.split())


def test_date_defaults_derive_from_current_time():
    assert _parse_args("daily_metric_cube --data d --target t").run_date == day(
        "2025-06-01"
    )
    assert _parse_args("audience_drop --data d").examined_date == day("2025-05-31")
    assert _parse_args("outage_gaps --data d").run_instant == NOW.replace(
        minute=30, second=0
    )
    assert _parse_args("seasonal_anomalies --data d").closed_until == NOW
    assert _parse_args("stream_anomaly_alerts --data d --target t").closed_until is None


def test_options_are_parsed_as_job_parameter_types():
    options = _parse_args(
        "alert_rule_sweep --data d --history-lengths 2 3 --factors 0.5"
    )
    assert (options.history_lengths, options.factors) == ([2, 3], [0.5])


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        _parse_args("daily_metric_cube --data d")
    assert "--target" in capsys.readouterr().err


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser(NOW).format_help().split())


def test_main_writes_target_table_and_output(spark, data, target, tmp_path):
    data.add(feed_actions=[view(1, "2025-05-31 10:00")])
    options = f"--data {data.path} --target {target} --output {tmp_path}/result"
    main(f"daily_metric_cube --run-date 2025-06-01 {options}".split())
    for path in (f"{target}/metric_cube", f"{tmp_path}/result"):
        assert (
            rows(spark.read.parquet(path).select("event_date"))
            == [(day("2025-05-31"),)] * 3
        )
