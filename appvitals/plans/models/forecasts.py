"""Baseline forecasts of daily active users: one week ahead and as campaign counterfactuals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.distributions import Z_95
from appvitals.functions.metrics import APP, SERVICES, explode_services, has_user
from appvitals.functions.periods import DAY, before_date, explode_range, in_last_days
from appvitals.operators.forecast import fit_weekly_trend, with_forecast
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import repartition_by_user, dimension_grid

HORIZON_DAYS = 7


def count_daily_users(actions: DataFrame) -> DataFrame:
    """Count daily active users as `actual`, for each service and for the whole app."""
    return (
        actions.where(has_user())
        .select("service", "event_date", "user_id")
        .distinct()
        .transform(repartition_by_user, "event_date")
        .withColumn("service", explode_services())
        .groupBy("service", "event_date")
        .agg(F.count_distinct("user_id").alias("actual"))
    )


def forecast_last_week(
    actions: DataFrame, run_date: date, history_days: int
) -> DataFrame:
    """Return actual and forecast users for the last seven days, fitting only on earlier data."""
    start = F.lit(run_date - HORIZON_DAYS * DAY)
    recent = actions.where(in_last_days(run_date, history_days + HORIZON_DAYS))
    dau = materialize(
        count_daily_users(recent).withColumn("day_n", F.datediff("event_date", start))
    )
    forecast_grid = dimension_grid(
        actions.sparkSession, service=[*SERVICES, APP], day_n=range(HORIZON_DAYS)
    )
    return (
        with_forecast(
            forecast_grid, fit_weekly_trend(dau, ["service"], "actual"), ["service"]
        )
        .join(dau, ["service", "day_n"], "left")
        .select(
            "service",
            (start + F.col("day_n")).alias("event_date"),
            "actual",
            "forecast",
        )
        .fillna(0)
    )


def estimate_campaign_impact(
    actions: DataFrame,
    campaigns: DataFrame,
    run_date: date,
    impact_days: int,
    history_days: int,
) -> DataFrame:
    """Estimate the lift in app users on each completed day of a campaign's first `impact_days`.

    `expected_users` extrapolates the pre-campaign trend and weekly seasonality, and `extra_users`
    is the lift over that baseline. Lift within `margin` may be normal daily noise.
    `extra_user_days` is the cumulative lift. The estimates are null for a campaign without history
    and do not control for other events on the same days.
    """
    campaign_key = ["campaign_id"]
    day_n = F.col("day_n")
    app_dau = count_daily_users(actions.where(before_date(run_date))).where(
        F.col("service") == APP
    )
    campaign_days = materialize(
        campaigns.withColumn(
            "day_n", explode_range(F.lit(-history_days), F.lit(impact_days - 1))
        )
        .withColumn("event_date", F.col("campaign_date") + day_n)
        .where(before_date(run_date))
        .join(app_dau, "event_date", "left")
        .select(*campaign_key, "day_n", "event_date", F.col("actual").alias("users"))
    )
    model = fit_weekly_trend(campaign_days.dropna(), campaign_key, "users")
    lift = F.col("users") - F.col("forecast")
    return with_forecast(
        campaign_days.where(day_n >= 0).fillna(0), model, campaign_key
    ).select(
        *campaign_days.columns,
        F.col("forecast").alias("expected_users"),
        lift.alias("extra_users"),
        (Z_95 * F.col("error") * F.col("forecast")).alias("margin"),
        F.sum(lift)
        .over(Window.partitionBy(*campaign_key).orderBy(day_n))
        .alias("extra_user_days"),
    )
