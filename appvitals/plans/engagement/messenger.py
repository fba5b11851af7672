"""Messenger engagement: reply rates and message graph analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.periods import DAY, seconds_between
from appvitals.operators.asof import as_of_join
from appvitals.operators.graph import connected_components, page_rank
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import explode_slices
from appvitals.plans.engagement.waits import compute_daily_wait_stats

_ONE_MICROSECOND = timedelta(microseconds=1)


def compute_reply_rates(messages: DataFrame, max_wait: timedelta = DAY) -> DataFrame:
    """Compute the daily share of messages answered within `max_wait` and the median reply time."""
    sender = F.col("user_id")
    recipient = F.col("receiver_id")
    time = F.col("time")
    # Also emit each message as a candidate reply in the opposite direction. Shift its timestamp
    # back one microsecond so the as-of join matches only messages sent strictly before it.
    columns = ("writer", "reader", "time", "messages", "replied_at")
    message = (sender, recipient, time, F.lit(1), F.lit(None))
    reply = (recipient, sender, time - _ONE_MICROSECOND, F.lit(None), time)
    events = messages.where(sender != recipient).select(
        explode_slices([dict(zip(columns, message)), dict(zip(columns, reply))])
    )
    joined = as_of_join(
        events,
        ["writer", "reader"],
        weight="messages",
        offer="replied_at",
        forward=True,
    )
    wait = seconds_between("time", "replied_at")
    return compute_daily_wait_stats(
        joined, F.when(wait <= max_wait.total_seconds(), wait), "messages"
    ).select(
        "event_date",
        "messages",
        F.col("ended").alias("answered"),
        (F.col("ended") / F.col("messages")).alias("reply_rate"),
        "median_wait",
    )


def find_user_components(messages: DataFrame) -> DataFrame:
    """Return each user's connected component, labeled by its minimum user ID, and its size."""
    edges = materialize(
        messages.select("user_id", "receiver_id").distinct().toDF("a", "b")
    )
    users = edges.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    user_components = materialize(
        users.join(connected_components(edges), "node", "left").select(
            F.col("node").alias("user_id"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_stats = user_components.groupBy("component").agg(
        F.min("user_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return user_components.join(broadcast_if_small(component_stats), "component").drop(
        "component"
    )


def compute_user_pagerank(messages: DataFrame, iterations: int) -> DataFrame:
    """Compute each user's PageRank, weighting edges by message count and excluding self-loops."""
    edges = (
        messages.where(F.col("user_id") != F.col("receiver_id"))
        .groupBy("user_id", "receiver_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "user_id")
