"""Batch handlers that incrementally maintain daily tables to match a full batch recomputation.

Each handler aggregates its micro-batch per user, records the result in a ledger, and overwrites the
changed date partitions with the ledger's sums. Replaying a batch recovers from a failure at any step.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ctr,
    has_user,
    is_feed,
    is_message,
    rounded_ctr_percent,
    sum_counters,
)
from appvitals.operators.joins import prefilter_by_keys
from appvitals.operators.lineage import cached
from appvitals.plans.alerts.buckets import (
    COUNTERS,
    SERIES,
    SPLITS,
    bucket_activity,
    bucket_totals,
)
from appvitals.plans.etl import cube
from appvitals.plans.etl.tables import METRIC_CUBE
from appvitals.plans.experiments.study import (
    GROUP_KEY,
    aggregate_member_days,
    get_experiment_members,
)
from appvitals.sources.merged import MergedTable
from appvitals.sources.warehouse import Warehouse
from appvitals.streaming import tables
from appvitals.streaming.ledger import StatefulAggregator, counter_table

# Key columns for a user's activity in a quarter-hour bucket.
USER_BUCKET = (
    "service string, bucket_start timestamp",
    "source string, os string, user_id bigint",
)


class CubeRollup:
    """Incrementally maintains the metric cube table."""

    columns = (
        "service",
        "event_date",
        "user_id",
        "receiver_id",
        "action",
        *cube.DIMENSIONS,
    )

    def __init__(self, warehouse: Warehouse):
        contact_key_schema = [
            "gender int, age int, os string, sender_id bigint, receiver_id bigint"
        ]
        slice_key_schema = ["dimension string, dimension_value string"]
        self._ledger = StatefulAggregator(
            counter_table(
                warehouse, "metric_cube_ledger", contact_key_schema, cube.CONTACT_COUNTS
            ),
            ["event_date", *cube.DIMENSIONS, *cube.CONTACT_KEY],
            cube.build_cube_from_contacts,
            counter_table(
                warehouse, "metric_cube_sums", slice_key_schema, cube.COUNTERS
            ),
            cube.COUNTERS,
        )
        self.table = warehouse.table(METRIC_CUBE)

    def __call__(self, actions: DataFrame, batch_id: int) -> None:
        changed_days = self._ledger.record(cube.aggregate_contacts(actions), batch_id)
        self.table.replace_partitions(self._ledger.sums.read(changed_days))


class BucketRollup:
    """Maintains the quarter-hour totals of the monitored series in the merged table `name`."""

    columns = ("service", "event_date", "time", "user_id", "action", *SPLITS)

    def __init__(self, warehouse: Warehouse, name: str):
        bucket_key_schema = [
            "service string, split string, category string, bucket_start timestamp"
        ]
        self.table = counter_table(
            warehouse, name, bucket_key_schema, ["users", *COUNTERS]
        )
        self._ledger = StatefulAggregator(
            counter_table(warehouse, f"{name}_ledger", USER_BUCKET, COUNTERS),
            ["service", "bucket_start", "user_id"],
            lambda activity: with_event_date(bucket_totals(activity)),
            self.table,
            ["users", *COUNTERS],
        )

    def __call__(self, actions: DataFrame, batch_id: int) -> list[date]:
        """Process a micro-batch and return the affected dates."""
        return self._ledger.record(with_event_date(bucket_activity(actions)), batch_id)


def with_event_date(buckets: DataFrame) -> DataFrame:
    """Add an `event_date` column derived from `bucket_start`."""
    return buckets.withColumn("event_date", F.to_date("bucket_start"))


def select_service_metrics(buckets: DataFrame) -> DataFrame:
    """Select bucket totals and CTR for dashboards, with nulls for the other service's metrics."""
    feed_metrics = {
        "views": F.col("views"),
        "likes": F.col("likes"),
        "ctr": rounded_ctr_percent(),
    }
    return buckets.select(
        *SERIES,
        "bucket_start",
        "users",
        *[F.when(is_feed(), value).alias(name) for name, value in feed_metrics.items()],
        F.when(is_message(), F.col("messages")).alias("messages"),
    )


class ExperimentRollup:
    """Maintains each experiment group's daily viewers, views, likes and CTR."""

    columns = ("event_date", "user_id", "action")

    def __init__(
        self, warehouse: Warehouse, assignments: DataFrame, experiments: DataFrame
    ):
        group_key_schema = "experiment_id bigint, exp_group int"
        counters = ["views", "likes"]
        self._ledger = StatefulAggregator(
            counter_table(
                warehouse,
                "experiment_days_ledger",
                [group_key_schema, "user_id bigint"],
                counters,
            ),
            ["event_date", "user_id"],
            _aggregate_group_days,
            counter_table(
                warehouse,
                "experiment_days_sums",
                [group_key_schema],
                ["viewers", *counters],
            ),
            ["viewers", *counters],
        )
        self._assignments = assignments
        self._experiments = experiments
        self.table = warehouse.table(tables.EXPERIMENT_DAYS)

    def __call__(self, feed: DataFrame, batch_id: int) -> None:
        with cached(feed.select("user_id").distinct()) as active_users:
            active_assignments = prefilter_by_keys(
                self._assignments, active_users, active_users.count(), ["user_id"]
            )
            members = get_experiment_members(active_assignments, self._experiments)
            changed_days = self._ledger.record(
                aggregate_member_days(feed, members), batch_id
            )
        self.table.replace_partitions(
            self._ledger.sums.read(changed_days).withColumn("ctr", ctr())
        )


class AudienceRollup:
    """Maintains daily active users, their breakdown by service, and new user counts.

    A late row can move a user's first active date earlier, which removes them from the new user
    count of the previously recorded date.
    """

    columns = ("service", "event_date", "user_id")

    def __init__(self, warehouse: Warehouse):
        user_key_schema = ["user_id bigint"]
        segments = ["feed_only", "messenger_only", "both_services"]
        self._active = StatefulAggregator(
            counter_table(
                warehouse,
                "daily_audience_ledger",
                user_key_schema,
                ["feed_rows", "messages"],
            ),
            ["event_date", "user_id"],
            _count_users_by_segment,
            counter_table(warehouse, "daily_audience_sums", [], ["users", *segments]),
            ["users", *segments],
        )
        self._new = StatefulAggregator(
            MergedTable(
                warehouse,
                "first_days",
                "user_id bigint, event_date date",
                _get_first_active_dates,
            ),
            ["user_id"],
            lambda first_dates: first_dates.groupBy("event_date").agg(
                F.count("*").alias("new_users")
            ),
            counter_table(warehouse, "new_user_sums", [], ["new_users"]),
            ["new_users"],
        )
        self.table = warehouse.table(tables.DAILY_AUDIENCE)

    def __call__(self, actions: DataFrame, batch_id: int) -> None:
        user_days = (
            actions.where(has_user())
            .groupBy("event_date", "user_id")
            .agg(
                F.count_if(is_feed()).alias("feed_rows"),
                F.count_if(is_message()).alias("messages"),
            )
        )
        with cached(user_days):
            changed_days = self._new.record(
                _get_first_active_dates(user_days), batch_id
            )
            changed_days += self._active.record(user_days, batch_id)
        active_counts = self._active.sums.read(changed_days)
        new_counts = self._new.sums.read(changed_days)
        self.table.replace_partitions(
            active_counts.join(new_counts, "event_date", "left").fillna(0)
        )


def _aggregate_group_days(member_days: DataFrame) -> DataFrame:
    viewers = F.count_if(F.col("views") > 0).alias("viewers")
    return member_days.groupBy(*GROUP_KEY, "event_date").agg(
        viewers, *sum_counters("views", "likes")
    )


def _count_users_by_segment(user_days: DataFrame) -> DataFrame:
    in_feed = F.col("feed_rows") > 0
    in_messenger = F.col("messages") > 0
    return user_days.groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.count_if(~in_messenger).alias("feed_only"),
        F.count_if(~in_feed).alias("messenger_only"),
        F.count_if(in_feed & in_messenger).alias("both_services"),
    )


def _get_first_active_dates(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
