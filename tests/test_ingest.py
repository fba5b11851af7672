"""Tests for export ingestion and data quality checks on the logs."""

import math
from collections import Counter, defaultdict

import pytest

from appvitals.plans.ingest import jobs, sql, tables
from appvitals.plans.ingest.parsing import parse_lines
from appvitals.plans.sql import ACTIONS_CTE
from appvitals.sources.inputs import Inputs
from tests.builders import to_datetime, make_export_line, view
from tests.compare import assert_matches_sql, to_sorted_records, rows, run_sql

# Synthetic edge-case and malformed lines; '|' stands for a tab.
LINES = [
    ("feed", r"2024-02-29 23:59:59|\N|like|-0|007||\N", None),
    ("messenger", r"0001-01-01 00:00:00|-9223372036854775808|\N|\N|\N|x|y", None),
    ("Feed", None, "service"),
    ("feed", None, "empty"),
    ("feed", "", "empty"),
    ("feed", "2024-04-21 10:00:00|1|view|0|20|iOS|ads|", "field_count"),
    ("feed", "2023-02-29 10:00:00|x|swipe|0|20|iOS|ads", "time"),
    ("feed", r"\N|1|view|0|20|iOS|ads", "time"),
    ("feed", "2024-04-21 10:00:00|9223372036854775808|swipe|0|20|iOS|ads", "number"),
    ("feed", "2024-04-21 10:00:00|1|view|0|2147483648|iOS|ads", "number"),
    ("feed", "2024-04-21 10:00:00|1\n|view|0|20|iOS|ads", "number"),
    ("messenger", "2024-04-21 10:00:00|1|view|0|20|iOS|ads", "number"),
    ("feed", r"2024-04-21 10:00:00|1|\N|0|20|iOS|ads", "action"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_lines_reports_first_reject_reason(spark, data, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    data.add(
        export_lines=[
            make_export_line(line_id, service, line and line.replace("|", "\t"))
            for line_id, (service, line, _) in enumerate(LINES)
        ]
    )
    parsed = to_sorted_records(
        parse_lines(Inputs(spark, data.path).table("export_lines"))
    )
    assert [row["reason"] for row in parsed] == [reason for *_, reason in LINES]
    fields = [
        parsed[0][name] for name in ("time", "user_id", "gender", "age", "os", "source")
    ]
    assert fields == [to_datetime("2024-02-29 23:59:59"), None, 0, 7, "", None]


def test_each_line_is_stored_exactly_once_across_reruns(
    spark, odd_dir, target, warehouse
):
    ingest_jobs = [
        jobs.ingest_feed_export,
        jobs.export_reject_reasons,
        jobs.ingest_message_export,
    ]
    for job in [*ingest_jobs, jobs.ingest_feed_export]:
        job(spark, odd_dir, target)
    stored_ids = [
        row
        for spec in (*tables.EXPORT_TABLES.values(), tables.QUARANTINE)
        for row in rows(warehouse.table(spec).read().select("line_id"))
    ]
    assert sorted(stored_ids) == rows(
        run_sql("SELECT line_id FROM export_lines", odd_dir)
    )
    quarantine_df = (
        warehouse.table(tables.QUARANTINE).read().drop("exported_at", "export_month")
    )
    assert_matches_sql(quarantine_df, sql.EXPORT_REJECT_REASONS, odd_dir)


def test_extreme_timestamps_round_trip_through_table(spark, data, target):
    times = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    lines = [f"{time}\t1\tview\t0\t20\tiOS\tads" for time in times]
    data.add(
        export_lines=[make_export_line(n, "feed", line) for n, line in enumerate(lines)]
    )
    for _ in range(2):
        stored_df = jobs.ingest_feed_export(spark, data.path, target)
    assert rows(stored_df.select("time")) == [(to_datetime(time),) for time in times]


def test_later_export_preserves_existing_lines_for_same_day(spark, data, target):
    line = "2024-04-21 10:00:00\t1\tview\t0\t20\tiOS\tads"
    for line_id in (1, 2):
        data.replace("export_lines", [make_export_line(line_id, "feed", line)])
        stored_df = jobs.ingest_feed_export(spark, data.path, target)
    assert rows(stored_df.select("line_id")) == [(1,), (2,)]


def test_export_merge_is_idempotent(spark, data, target):
    existing, new = (
        f"2024-04-21 10:00:00\t\\N\t{action}\t0\t20\tiOS\tads"
        for action in ("view", "like")
    )
    data.add(
        feed_actions=[view(None, "2024-04-21 10:00")] * 2,
        export_lines=[
            make_export_line(n, "feed", line)
            for n, line in enumerate([existing, new, new])
        ],
    )
    runs = [
        rows(jobs.export_merge_into_feed(spark, data.path, target))[0][1:]
        for _ in range(2)
    ]
    assert runs == [(2, 1, 2, 3), (3, 0, 3, 3)]


def test_export_merge_adds_late_rows_and_preserves_recovered_rows(spark, data, target):
    line = make_export_line(1, "feed", "2024-04-21 10:00:00\t1\tview\t0\t20\tiOS\tads")
    data.add(feed_actions=[view(2, "2024-04-21")], export_lines=[line])
    jobs.export_merge_into_feed(spark, data.path, target)
    data.replace("export_lines", [])
    data.add(feed_actions=[view(3, "2024-04-21")])
    assert rows(jobs.export_merge_into_feed(spark, data.path, target))[0][1:] == (
        3,
        0,
        0,
        3,
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_delay_quantile_rank_error_is_within_half_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""WITH {ACTIONS_CTE} SELECT service, event_date,
        list_sort(list((epoch_us(loaded_at) - epoch_us(time)) / 1e6)) FROM actions GROUP BY ALL"""
    exact = rows(run_sql(statement, data_dir))
    approx = rows(jobs.approx_arrival_delay(spark, data_dir))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    for (_, _, total, *estimates, max_delay), (_, _, delays) in zip(approx, exact):
        assert (total, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * total), 1)
            max_rank = min(math.ceil((quantile + 0.005) * total) + 1, total)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_detects_heavy_hitters_and_excludes_low_volume_accounts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = """SELECT role, id, count(*) FROM (
        SELECT 'reader' AS role, user_id AS id FROM feed_actions
        UNION ALL SELECT 'sender', user_id FROM message_actions
        UNION ALL SELECT 'recipient', reciever_id FROM message_actions
    ) WHERE id IS NOT NULL GROUP BY ALL"""
    exact = defaultdict(Counter)
    for role, user, count in rows(run_sql(statement, data_dir)):
        exact[role][user] = count
    approx = rows(jobs.approx_heavy_accounts(spark, data_dir))
    for role, user, estimate, total in approx:
        assert total == exact[role].total()
        assert exact[role][user] >= 0.005 * total
        assert abs(estimate - exact[role][user]) <= 0.001 * total
    for role, counts in exact.items():
        threshold = 0.01 * counts.total()
        heavy_hitters = {
            (role, user) for user, count in counts.items() if count >= threshold
        }
        assert heavy_hitters <= {row[:2] for row in approx}
