"""Per-user tables: daily counters, first and last activity, and the current profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    action_counts,
    earliest_value,
    has_user,
    sum_counters,
)
from appvitals.operators.slices import explode_slices
from appvitals.plans.etl.cube import COUNTERS, DIMENSIONS
from appvitals.sources.inputs import ATTRIBUTES
from appvitals.sources.merged import MergedTable
from appvitals.sources.warehouse import Warehouse


def aggregate_user_activity(actions: DataFrame) -> DataFrame:
    """Aggregate the cube's six counters by day, user and dimensions.

    Each (user, receiver) pair is exploded into a row for each side, which avoids outer joins
    between feed, sent and received counts. As in the cube, received messages carry the sender's
    attributes.
    """
    pair_counts = actions.groupBy(
        "event_date", *DIMENSIONS, "user_id", "receiver_id"
    ).agg(*action_counts())
    zero_counters = dict.fromkeys(COUNTERS, F.lit(0).cast("bigint"))
    actor_slice = zero_counters | {
        "user_id": F.col("user_id"),
        "present": F.lit(True),
        "views": F.col("views"),
        "likes": F.col("likes"),
        "messages_sent": F.col("messages"),
        "users_sent": _indicator(F.col("receiver_id").isNotNull()),
    }
    recipient_slice = zero_counters | {
        "user_id": F.col("receiver_id"),
        "present": F.col("messages") > 0,
        "messages_received": F.col("messages"),
        "users_received": _indicator(has_user()),
    }
    return (
        pair_counts.select(
            "event_date", *DIMENSIONS, explode_slices([actor_slice, recipient_slice])
        )
        .where("present")
        .groupBy("event_date", "user_id", *DIMENSIONS)
        .agg(*sum_counters(*COUNTERS))
    )


def aggregate_user_messages(messages: DataFrame) -> DataFrame:
    """Count messages and contacts in each direction, plus mutual contacts, by day and user."""
    sender = F.col("user_id")
    recipient = F.col("receiver_id")
    directions = explode_slices(
        [
            {"user_id": sender, "partner_id": recipient, "outgoing": F.lit(True)},
            {"user_id": recipient, "partner_id": sender, "outgoing": F.lit(False)},
        ]
    )
    partner_counts = (
        messages.select("event_date", directions)
        .where(has_user())
        .groupBy("event_date", "user_id", "partner_id")
        .agg(
            F.count_if("outgoing").alias("sent"),
            F.count_if(~F.col("outgoing")).alias("received"),
        )
    )
    has_sent = F.col("sent") > 0
    has_received = F.col("received") > 0
    partner = F.col("partner_id")
    return partner_counts.groupBy("event_date", "user_id").agg(
        F.sum("sent").alias("messages_sent"),
        F.sum("received").alias("messages_received"),
        F.count_if(has_sent & partner.isNotNull()).alias("users_sent"),
        F.count_if(has_received & partner.isNotNull()).alias("users_received"),
        F.count_if(has_sent & has_received & (partner != F.col("user_id"))).alias(
            "users_mutual"
        ),
    )


def first_seen_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of each user's first and last activity per service.

    Input batches come from `compute_first_seen`.
    """
    schema = (
        "service string, user_id bigint, first_time timestamp, last_time timestamp, "
        "first_source string, actions bigint"
    )
    return MergedTable(warehouse, "user_first_seen", schema, _merge_first_seen)


def current_profiles_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of each user's latest profile.

    Input batches are profile changes, which may arrive out of order.
    """
    schema = (
        "user_id bigint, change_id bigint, updated_at timestamp, gender int, age int, "
        "country string, city string, os string, source string"
    )
    return MergedTable(warehouse, "user_profiles_current", schema, _get_latest_profiles)


def compute_first_seen(actions: DataFrame) -> DataFrame:
    """Compute each user's first and last activity per service for a batch of actions."""
    return _merge_first_seen(
        actions.where(has_user())
        .groupBy("service", "user_id", F.col("source").alias("first_source"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("actions"),
        )
    )


def _merge_first_seen(spans: DataFrame) -> DataFrame:
    return spans.groupBy("service", "user_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        earliest_value("first_source", "first_time").alias("first_source"),
        *sum_counters("actions"),
    )


def _get_latest_profiles(versions: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct("updated_at", "change_id", *ATTRIBUTES)).alias(
        "version"
    )
    return (
        versions.groupBy("user_id").agg(latest_version).select("user_id", "version.*")
    )


def _indicator(condition: Column) -> Column:
    return condition.cast("bigint")
