"""New-user counts for the app report, based on first activity per service in a 90-day lookback.

Services are evaluated independently, so a user can count as new on two days, and counts again after
a long absence. A new user is attributed to every source they have in that service in the lookback.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import SERVICES, SOURCES, has_user
from appvitals.functions.periods import in_last_days
from appvitals.operators.slices import repartition_by_user

LOOKBACK_DAYS = 90
NEW_USER_METRICS = ("users_new", "users_ads", "users_organic")


def count_recent_new_users(
    actions: DataFrame, run_date: date, num_days: int
) -> DataFrame:
    """Count new users for each of the last `num_days` days, as of `run_date`."""
    first_seen = (
        actions.where(has_user() & in_last_days(run_date, LOOKBACK_DAYS))
        .groupBy("service", "user_id")
        .agg(F.min("event_date").alias("event_date"), *_source_flag_aggs())
        .where(in_last_days(run_date, num_days))
    )
    return _count_users(first_seen, ["event_date"], SOURCES)


def activity_flag_aggs() -> list[Column]:
    """Return aggregates that flag a user's daily activity in each service, overall and by source."""
    conditions = {"new": F.lit(True)} | {
        source: F.col("source") == source for source in SOURCES
    }
    return [
        F.bool_or((F.col("service") == service) & condition).alias(f"{service}_{name}")
        for service in SERVICES
        for name, condition in conditions.items()
    ]


def new_user_conditions() -> dict[str, Column]:
    """Map each of `NEW_USER_METRICS` to a predicate on user-day rows with `activity_flag_aggs`."""
    event_date = F.col("event_date")
    user_window = Window.partitionBy("user_id")

    def is_new_in_service(service: str, name: str) -> Column:
        first_date = F.min(F.when(F.col(f"{service}_new"), event_date)).over(
            user_window
        )
        return (event_date == first_date) & F.bool_or(f"{service}_{name}").over(
            user_window
        )

    return {
        f"users_{name}": reduce(
            or_, [is_new_in_service(service, name) for service in SERVICES]
        )
        for name in ("new", *SOURCES)
    }


def count_new_users_per_report(
    actions: DataFrame, days_back: Sequence[int]
) -> DataFrame:
    """Compute point-in-time new-user counts for every past report in one pass over the history.

    Each `report_date` has its own lookback window and covers the days that are `days_back` days
    before it. `users_seen_before` counts the new users who had in fact been active earlier.
    """
    event_date = F.col("event_date")
    report_date = F.col("report_date")
    user_service_window = Window.partitionBy("user_id", "service")
    user_days = (
        actions.where(has_user())
        .groupBy("user_id", "service", "event_date")
        .agg(*_source_flag_aggs())
        .transform(repartition_by_user)
        .select(
            "user_id",
            "event_date",
            (event_date > F.min(event_date).over(Window.partitionBy("user_id"))).alias(
                "seen_before"
            ),
            F.lead(event_date)
            .over(user_service_window.orderBy(event_date.desc()))
            .alias("previous_date"),
            *[
                F.min(F.when(F.col(source), event_date))
                .over(user_service_window.orderBy(event_date.desc()))
                .alias(f"{source}_from")
                for source in SOURCES
            ],
        )
    )
    is_new = F.coalesce(
        F.datediff(report_date, "previous_date") >= LOOKBACK_DAYS, F.lit(True)
    )
    first_seen = (
        user_days.withColumn(
            "report_date",
            F.explode(F.array(*[event_date + offset for offset in days_back])),
        )
        .where(is_new)
        .withColumns(
            {source: F.col(f"{source}_from") <= report_date for source in SOURCES}
        )
    )
    return _count_users(
        first_seen, ["report_date", "event_date"], [*SOURCES, "seen_before"]
    )


def _source_flag_aggs() -> list[Column]:
    return [F.bool_or(F.col("source") == source).alias(source) for source in SOURCES]


def _count_users(
    first_seen: DataFrame, group_keys: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Count users per group, in total and per flag, deduplicating across services."""
    users = first_seen.groupBy(*group_keys, "user_id").agg(
        *[F.bool_or(flag).alias(flag) for flag in flags]
    )
    return users.groupBy(*group_keys).agg(
        F.count("*").alias("users_new"),
        *[F.count_if(flag).alias(f"users_{flag}") for flag in flags],
    )
