"""App metric definitions. String comparisons are exact: 'View' does not count as a view."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED = "feed"
MESSENGER = "messenger"
APP = "app"
SERVICES = (FEED, MESSENGER)

VIEW = "view"
LIKE = "like"
ACTIONS = (VIEW, LIKE)

IOS = "iOS"
ANDROID = "Android"
PLATFORMS = (IOS, ANDROID)

ADS = "ads"
ORGANIC = "organic"
SOURCES = (ADS, ORGANIC)


def is_view() -> Column:
    """Match feed view events."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Match feed like events."""
    return F.col("action") == LIKE


def is_view_or_like() -> Column:
    """Match views and likes, the two actions used to compute CTR."""
    return F.col("action").isin(*ACTIONS)


def is_feed() -> Column:
    """Match all feed events, regardless of action."""
    return F.col("service") == FEED


def is_message() -> Column:
    """Match message events."""
    return F.col("service") == MESSENGER


def has_user() -> Column:
    """Match events with a user ID, which excludes signed-out users and system notifications."""
    return F.col("user_id").isNotNull()


def feed_counts() -> list[Column]:
    """Return aggregate expressions that count events as `views` and `likes`."""
    return [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]


def action_counts() -> list[Column]:
    """Return aggregate expressions that count events as `views`, `likes` and `messages`."""
    return [*feed_counts(), F.count_if(is_message()).alias("messages")]


def sum_counters(*counter_cols: str) -> list[Column]:
    """Return a sum expression for each counter column, aliased to its original name."""
    return [F.sum(counter_col).alias(counter_col) for counter_col in counter_cols]


def sum_if(condition: Column, counter_col: str) -> Column:
    """Sum `counter_col` over rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(counter_col)).otherwise(0))


def earliest_value(value_col: str, time_col: str) -> Column:
    """Aggregate to the value at the earliest time, breaking ties by smallest non-null value."""
    return F.min(F.struct(time_col, F.col(value_col).isNull(), value_col))[value_col]


def ctr() -> Column:
    """Compute CTR as likes per view, or null if there are no views."""
    return F.try_divide("likes", "views")


def ctr_percent() -> Column:
    """Compute CTR as a percentage, or null if there are no views."""
    return ctr() * 100


def rounded_ctr_percent(
    likes: Column | str = "likes", views: Column | str = "views"
) -> Column:
    """Compute CTR as a percentage, rounded half to even to two decimal places."""
    return F.rint(F.try_divide(likes, views) * 100 * 100) / 100


def relative_change(value: Column, baseline: Column) -> Column:
    """Compute the fractional change from `baseline`, or null if the baseline is zero or null."""
    return F.try_divide(value - baseline, baseline)


def explode_platforms() -> Column:
    """Emit one row for the 'all' rollup and, if recognized, one for the row's platform."""
    known_platforms = F.when(F.col("os").isin(*PLATFORMS), F.array(F.lit("all"), "os"))
    return F.explode(known_platforms.otherwise(F.array(F.lit("all"))))


def explode_services() -> Column:
    """Emit one row for the row's service and one for the app-wide rollup."""
    return F.explode(F.array("service", F.lit(APP)))
