"""Test every job that has an exact result against its reference SQL query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from appvitals.catalog import JOBS
from appvitals.plans.alerts import sql as alerts
from appvitals.plans.audience import sql as audience
from appvitals.plans.engagement import sql as engagement
from appvitals.plans.etl import sql as etl
from appvitals.plans.experiments import sql as experiments
from appvitals.plans.ingest import sql as ingest
from appvitals.plans.reports import sql as reports
from appvitals.streaming import sql as streaming
from tests.compare import assert_matches_sql

REFERENCE_QUERIES = {
    "daily_metric_cube": etl.DAILY_METRIC_CUBE,
    "daily_metric_cube_backfill": etl.METRIC_CUBE_HISTORY,
    "metric_cube_catch_up": etl.METRIC_CUBE_CATCH_UP,
    "metric_cube_late_restatement": etl.METRIC_CUBE_LATE_RESTATEMENT,
    "metric_archive_repair": etl.METRIC_ARCHIVE_REPAIR,
    "metric_cube_by_receiver": etl.METRIC_CUBE_BY_RECEIVER,
    "user_activity_daily": etl.USER_ACTIVITY_DAILY,
    "user_messages_daily": etl.USER_MESSAGES_DAILY,
    "unified_action_log": etl.UNIFIED_ACTION_LOG,
    "user_first_seen_upsert": etl.USER_FIRST_SEEN,
    "user_profile_upsert": etl.CURRENT_PROFILES,
    "ingest_feed_export": ingest.VALID_FEED_LINES,
    "ingest_message_export": ingest.VALID_MESSAGE_LINES,
    "export_reject_reasons": ingest.EXPORT_REJECT_REASONS,
    "export_merge_into_feed": ingest.EXPORT_MERGE_INTO_FEED,
    "log_quality_report": ingest.LOG_QUALITY_REPORT,
    "feed_daily_report": reports.FEED_DAILY_REPORT,
    "feed_report_backfill": reports.FEED_REPORT_BACKFILL,
    "app_daily_report": reports.APP_DAILY_REPORT,
    "feed_daily_metrics": reports.FEED_DAILY_METRICS,
    "messenger_daily_metrics": reports.MESSENGER_DAILY_METRICS,
    "app_dau_by_os": reports.APP_DAU_BY_OS,
    "app_kpi_changes": reports.APP_KPI_CHANGES,
    "ctr_change_by_slice": reports.CTR_CHANGE_BY_SLICE,
    "new_users_by_source": reports.NEW_USERS_BY_SOURCE,
    "new_users_as_reported": reports.NEW_USERS_AS_REPORTED,
    "feed_chart_series": reports.FEED_CHART_SERIES,
    "app_chart_series": reports.APP_CHART_SERIES,
    "anomaly_alert_run": alerts.ANOMALY_ALERT_RUN,
    "anomaly_backtest": alerts.ANOMALY_BACKTEST,
    "feed_bucket_metrics": alerts.FEED_BUCKET_METRICS,
    "message_bucket_metrics": alerts.MESSAGE_BUCKET_METRICS,
    "alert_episodes": alerts.ALERT_EPISODES,
    "alert_rule_sweep": alerts.ALERT_RULE_SWEEP,
    "alerts_changed_by_late_rows": alerts.ALERTS_CHANGED_BY_LATE_ROWS,
    "seasonal_anomalies": alerts.SEASONAL_ANOMALIES,
    "outage_gaps": alerts.OUTAGE_GAPS,
    "city_daily_anomalies": alerts.CITY_DAILY_ANOMALIES,
    "user_activity_outliers": alerts.USER_ACTIVITY_OUTLIERS,
    "audience_overview": audience.AUDIENCE_OVERVIEW,
    "audience_breakdown": audience.AUDIENCE_BREAKDOWN,
    "intraday_metrics": audience.INTRADAY_METRICS,
    "service_overlap": audience.SERVICE_OVERLAP,
    "rolling_active_users": audience.ROLLING_ACTIVE_USERS,
    "user_base_growth": audience.USER_BASE_GROWTH,
    "retention_by_source": audience.RETENTION_BY_SOURCE,
    "retention_by_week": audience.RETENTION_BY_WEEK,
    "campaign_retention": audience.CAMPAIGN_RETENTION,
    "retention_curve_fit": audience.RETENTION_CURVE_FIT,
    "user_survival_by_source": audience.USER_SURVIVAL_BY_SOURCE,
    "audience_lifecycle": audience.AUDIENCE_LIFECYCLE,
    "cross_service_adoption": audience.CROSS_SERVICE_ADOPTION,
    "audience_drop": audience.AUDIENCE_DROP,
    "absent_regulars": audience.ABSENT_REGULARS,
    "top_posts": engagement.TOP_POSTS,
    "likes_matched_to_views": engagement.LIKES_MATCHED_TO_VIEWS,
    "user_sessions": engagement.USER_SESSIONS,
    "engagement_quartiles": engagement.ENGAGEMENT_QUARTILES,
    "messenger_reply_rate": engagement.MESSENGER_REPLY_RATE,
    "messenger_circles": engagement.MESSENGER_CIRCLES,
    "messenger_influence": engagement.MESSENGER_INFLUENCE,
    "experiment_readout": experiments.EXPERIMENT_READOUT,
    "experiment_user_metrics": experiments.EXPERIMENT_USER_METRICS,
    "experiment_assign_users": experiments.EXPERIMENT_ASSIGN_USERS,
    "experiment_split_check": experiments.EXPERIMENT_SPLIT_CHECK,
    "aa_test": experiments.AA_TEST,
    "ab_test_ctr": experiments.AB_TEST_CTR,
    "ab_test_linearized": experiments.AB_TEST_LINEARIZED,
    "ab_test_rank_sum": experiments.AB_TEST_RANK_SUM,
    "ab_test_bucketed": experiments.AB_TEST_BUCKETED,
    "ab_test_pre_period_adjusted": experiments.AB_TEST_PRE_PERIOD_ADJUSTED,
    "ab_test_delta_method": experiments.AB_TEST_DELTA_METHOD,
    "experiment_guardrails": experiments.EXPERIMENT_GUARDRAILS,
    "ab_test_by_day": experiments.AB_TEST_BY_DAY,
    "ab_test_sequential": experiments.AB_TEST_SEQUENTIAL,
    "ab_test_by_segment": experiments.AB_TEST_BY_SEGMENT,
    "experiment_ctr_histogram": experiments.EXPERIMENT_CTR_HISTOGRAM,
    "experiment_ctr_mixture": experiments.EXPERIMENT_CTR_MIXTURE,
    "experiment_sensitivity": experiments.EXPERIMENT_SENSITIVITY,
    "stream_bucket_metrics": streaming.CLOSED_BUCKET_METRICS,
    "stream_live_buckets": streaming.PUNCTUAL_BUCKET_METRICS,
    "stream_anomaly_alerts": streaming.STANDING_ALERTS,
    "stream_alerts_by_clock": streaming.ALERTS_AS_SEEN_AT_EACH_TICK,
    "stream_metric_cube": etl.METRIC_CUBE_HISTORY,
    "stream_daily_audience": streaming.DAILY_AUDIENCE,
    "stream_experiment_monitor": streaming.EXPERIMENT_DAYS,
    "stream_dedupe_feed": streaming.DISTINCT_FEED_EVENTS,
    "stream_ingest_exports": streaming.EXPORT_LINE_COUNTS,
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Submit all selected comparisons to a thread pool.

    Small jobs spend most of their time in query planning, so several can run concurrently.
    """
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> int:
        data_dir = data_dirs[tables]
        return assert_matches_sql(
            JOBS[name](spark, data_dir), REFERENCE_QUERIES[name], data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(comparisons, name, tables):
    rows_compared = comparisons[name, tables].result()
    assert rows_compared > 0 or tables == "empty"
