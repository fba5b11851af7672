"""Tests for the daily quality report: exact counts on edge cases and bounded rows per task."""

from itertools import product

from appvitals.plans.ingest.jobs import log_quality_report
from appvitals.plans.ingest.sql import LOG_QUALITY_REPORT
from tests.builders import make_message, view
from tests.compare import assert_matches_sql, rows
from tests.stages import record_stages


def test_task_count_scales_with_input_size(spark, data, settings, monkeypatch):
    monkeypatch.setattr("appvitals.session.SPLIT_BYTES", 2**14)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    for offset in (0, 6000):
        for start in range(offset, offset + 6000, 500):
            data.add(
                feed_actions=[view(start + user, "2024-04-20") for user in range(500)]
            )
        with record_stages(spark) as stages:
            [report_row] = rows(log_quality_report(spark, data.path))
        assert report_row[2:4] == (offset + 6000, 0)
        assert all(
            stage.rows_read + stage.rows_fetched <= 1000 * stage.tasks
            for stage in stages
        )


def test_report_inherits_session_config_without_modifying_it(spark, data, settings):
    conf_key = "spark.sql.files.maxPartitionBytes"
    settings({conf_key: "512"})
    data.add(feed_actions=[view(1, "2024-04-20")])
    conf_before = spark.conf.getAll
    assert log_quality_report(spark, data.path).sparkSession.conf.get(conf_key) == "512"
    assert spark.conf.getAll == conf_before


def test_duplicates_must_match_on_every_string_column(spark, data):
    # These synthetic country and city values are chosen to collide under naive concatenation.
    locations = [
        None,
        "",
        " ",
        "a",
        "A",
        "0",
        "|",
        "~",
        "~~",
        "~0",
        "~|",
        "a~",
        "|a",
        "a~|",
        "~|a",
    ]
    views = [
        view(None, "2024-04-20", country=a, city=b)
        for a, b in product(locations, locations)
    ]
    invalid = make_message(1, None, "2024-04-20", os=None, source="ads ")
    late, early = (
        make_message(1, 2, "2024-04-20", loaded_at=f"2024-04-{day}") for day in (21, 19)
    )
    data.add(
        feed_actions=views + views[:3], message_actions=[invalid, invalid, late, early]
    )
    report_df = log_quality_report(spark, data.path)
    assert rows(report_df.drop("event_date")) == [
        ("feed", 228, 3, 0, 0, 228, 0, 0, 0),
        ("messenger", 4, 2, 1, 1, 0, 2, 2, 2),
    ]
    assert_matches_sql(report_df, LOG_QUALITY_REPORT, data.path)
