"""Jobs that compute feed and messenger engagement metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from appvitals.plans.engagement import feed, messenger, visits
from appvitals.sources.inputs import Inputs


def top_posts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank each week's most viewed posts, with their reach, likes and CTR."""
    return feed.get_weekly_top_posts(Inputs(spark, data_dir).feed(), top)


def likes_matched_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CTR inputs by matching likes to preceding views and counting unmatched likes."""
    return feed.match_likes_to_views(Inputs(spark, data_dir).feed())


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize user activity across both services, splitting on gaps over `gap_minutes`."""
    return visits.sessionize(
        Inputs(spark, data_dir).actions(), timedelta(minutes=gap_minutes)
    )


def engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quartiles of views, likes and messages per user, robust to crawler outliers."""
    return visits.compute_daily_quartiles(Inputs(spark, data_dir).actions())


def messenger_reply_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of messages answered within a day and the median reply time."""
    return messenger.compute_reply_rates(Inputs(spark, data_dir).messages())


def messenger_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the message graph, for use as experiment units."""
    return messenger.find_user_components(Inputs(spark, data_dir).messages())


def messenger_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score users by their PageRank in the message graph."""
    return messenger.compute_user_pagerank(
        Inputs(spark, data_dir).messages(), iterations
    )
