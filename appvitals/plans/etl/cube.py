"""The metric cube: six counters per day, by gender, by age and by OS.

A message carries only its sender's attributes, so it counts as both sent and received in the
sender's slice; `aggregate_by_recipient_profile` uses the recipient's attributes instead.
`users_sent` and `users_received` sum each user's distinct contacts, so they count
sender-recipient pairs rather than distinct users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import action_counts, is_message, sum_counters
from appvitals.operators.asof import as_of_join
from appvitals.operators.slices import unpivot_columns

DIMENSIONS = ("gender", "age", "os")
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
SLICE_KEY = ("event_date", "dimension", "dimension_value")

CONTACT_KEY = ("sender_id", "receiver_id")
CONTACT_COUNTS = ("views", "likes", "messages", "log_rows")


def metric_cube(
    actions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate an action log by day, dimension and value, treating null as a separate value."""
    return build_cube_from_contacts(
        aggregate_contacts(actions, dimensions), dimensions
    ).drop("log_rows")


def aggregate_contacts(
    actions: DataFrame, dimensions: Sequence[str] = DIMENSIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate an action log by day, dimension values, sender and recipient.

    Feed counters are additive, so feed rows are grouped without their user ID. Partial aggregation
    then reduces them to very few rows before the shuffle.
    """
    sender = F.when(is_message(), F.col("user_id")).alias("sender_id")
    return actions.groupBy(*by, "event_date", *dimensions, sender, "receiver_id").agg(
        *action_counts(), F.count("*").alias("log_rows")
    )


def build_cube_from_contacts(
    contact_rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up `aggregate_contacts` output into slices with the six counters and `log_rows`."""
    cells = contact_rows.groupBy(*by, "event_date", *dimensions).agg(
        *sum_counters("views", "likes", "log_rows"),
        F.sum("messages").alias("messages_received"),
        F.sum("messages").alias("messages_sent"),
        F.count("sender_id").alias("users_received"),
        F.count("receiver_id").alias("users_sent"),
    )
    return _sum_slices(cells, dimensions, [*COUNTERS, "log_rows"], by)


def aggregate_by_recipient_profile(
    messages: DataFrame, profiles: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count received messages and contacts by the recipient's profile as of the message time."""
    received = messages.where(F.col("receiver_id").isNotNull()).select(
        "receiver_id",
        "time",
        F.col("user_id").alias("sender_id"),
        F.lit(1).alias("messages"),
    )
    profile_versions = profiles.select(
        F.col("user_id").alias("receiver_id"),
        F.col("updated_at").alias("time"),
        F.struct("change_id", *dimensions).alias("profile"),
    )
    events = received.unionByName(profile_versions, allowMissingColumns=True)
    cells = (
        as_of_join(events, ["receiver_id"], weight="messages", offer="profile")
        .select(
            F.to_date("time").alias("event_date"), *CONTACT_KEY, "messages", "profile.*"
        )
        .groupBy("event_date", *dimensions, *CONTACT_KEY)
        .agg(*sum_counters("messages"))
        .groupBy("event_date", *dimensions)
        .agg(
            F.sum("messages").alias("messages_received"),
            F.count("sender_id").alias("users_received"),
        )
    )
    return _sum_slices(cells, dimensions, ["messages_received", "users_received"])


def _sum_slices(
    cells: DataFrame,
    dimensions: Sequence[str],
    counters: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    return (
        cells.select("*", unpivot_columns(dimensions))
        .groupBy(*by, *SLICE_KEY)
        .agg(*sum_counters(*counters))
    )
