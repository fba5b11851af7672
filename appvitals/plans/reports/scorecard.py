"""The app report's fifteen metrics, with day-over-day and week-over-week changes.

A report's *panel* is a wide table with one row per day covered and one column per metric.
`report_date` is the day being reported on, which is the last day in the panel.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import has_user
from appvitals.functions.periods import (
    DAY,
    before_date,
    date_range,
    in_last_days,
    on_dates,
)
from appvitals.operators.slices import dimension_grid
from appvitals.plans.reports import kpis, new_users

# Yesterday plus the seven preceding days, to include the week-over-week baseline.
REPORT_DAYS = 8

METRICS = (
    "events",
    *kpis.AUDIENCE_METRICS,
    *new_users.NEW_USER_METRICS,
    *kpis.FEED_METRICS,
    *kpis.MESSENGER_METRICS,
)


def build_latest_panel(actions: DataFrame, run_date: date) -> DataFrame:
    """Build the panel for the report published on `run_date` in one pass over the lookback window.

    Days before the panel only identify existing users, so they are collapsed to one row per user.
    """
    clamped_date = F.greatest("event_date", F.lit(run_date - (REPORT_DAYS + 1) * DAY))
    lookback_actions = actions.where(in_last_days(run_date, new_users.LOOKBACK_DAYS))
    user_days = kpis.aggregate_user_days(
        lookback_actions.withColumn("event_date", clamped_date),
        *new_users.activity_flag_aggs()
    )
    counts = (
        user_days.withColumns(new_users.new_user_conditions())
        .where(in_last_days(run_date, REPORT_DAYS))
        .groupBy("event_date")
        .agg(
            *kpis.daily_count_aggs(),
            *[F.count_if(m).alias(m) for m in new_users.NEW_USER_METRICS]
        )
    )
    date_spine = _build_report_date_spine(actions, [run_date - DAY], range(REPORT_DAYS))
    return kpis.with_ratios(date_spine.join(counts, "event_date", "left").fillna(0))


def find_unreported_days(
    actions: DataFrame, published_dates: Sequence[date], run_date: date
) -> list[date]:
    """Return completed days not in `published_dates`, from the first day with a user or report."""
    cutoff_date = min([run_date, *published_dates])
    start_date = (
        actions.where(has_user() & before_date(cutoff_date))
        .agg(F.min("event_date"))
        .first()[0]
        or cutoff_date
    )
    return sorted(set(date_range(start_date, run_date - DAY)) - set(published_dates))


def build_historical_panels(
    actions: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Build a panel for each of `report_dates`, limited to the days its scorecard needs."""
    lookback_dates = {
        day - offset * DAY
        for day in report_dates
        for offset in range(new_users.LOOKBACK_DAYS)
    }
    actions = actions.where(on_dates(lookback_dates))
    days_back = (0, 1, 7)
    new_user_counts = new_users.count_new_users_per_report(actions, days_back)
    return kpis.with_ratios(
        _build_report_date_spine(actions, report_dates, days_back)
        .join(kpis.daily_counts(actions), "event_date", "left")
        .join(new_user_counts, ["report_date", "event_date"], "left")
        .fillna(0)
    )


def build_scorecards(panels: DataFrame) -> DataFrame:
    """Return `metric_value`, `dod` and `wow` per report and metric. Changes are null for `events`."""
    metric_values = panels.unpivot(
        ["report_date", "event_date"], METRICS, "metric", "metric_value"
    )
    include_changes = F.col("metric") != "events"
    return (
        kpis.with_changes(metric_values, ["report_date", "metric"])
        .where(F.col("event_date") == F.col("report_date"))
        .withColumns(
            {
                change: F.when(include_changes, F.col(change))
                for change in ("dod", "wow")
            }
        )
        .drop("event_date")
    )


def _build_report_date_spine(
    actions: DataFrame, report_dates: Sequence[date], days_back: Sequence[int]
) -> DataFrame:
    """Return one row per report and day covered, including days with no data."""
    event_date = F.explode(
        F.array(*[F.col("report_date") - offset for offset in days_back])
    )
    return dimension_grid(actions.sparkSession, report_date=report_dates).withColumn(
        "event_date", event_date
    )
