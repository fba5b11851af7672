"""Feed engagement: top posts and like-to-view matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ctr_percent,
    feed_counts,
    has_user,
    is_like,
    is_view,
)
from appvitals.functions.periods import truncate_to_period, seconds_between
from appvitals.operators.asof import as_of_join
from appvitals.operators.joins import broadcast_if_small
from appvitals.plans.engagement.waits import compute_daily_wait_stats


def get_weekly_top_posts(feed: DataFrame, top_n: int) -> DataFrame:
    """Return each week's `top_n` posts by views, with their likes, reach and CTR.

    Posts are ranked by view count first, so the distinct viewer count is computed only for the
    top posts.
    """
    post_keys = ["period", "post_id"]
    post_events = feed.where(F.col("post_id").isNotNull()).withColumn(
        "period", truncate_to_period("event_date", "week")
    )
    rank_window = Window.partitionBy("period").orderBy(F.desc("views"), "post_id")
    top_posts = (
        post_events.groupBy(*post_keys)
        .agg(*feed_counts())
        .where(F.col("views") > 0)
        .withColumn("post_rank", F.row_number().over(rank_window))
        .where(F.col("post_rank") <= top_n)
    )
    return (
        post_events.where(is_view())
        .join(broadcast_if_small(top_posts), post_keys)
        .groupBy("period", "post_rank", "post_id", "views", "likes")
        .agg(F.count_distinct("user_id").alias("reach"))
        .withColumn("ctr", ctr_percent())
    )


def match_likes_to_views(feed: DataFrame) -> DataFrame:
    """Match likes to prior views by user and post; return daily counts and the median wait."""
    has_join_keys = has_user() & F.col("post_id").isNotNull()
    events = feed.where(is_like() | (is_view() & has_join_keys)).select(
        "user_id",
        "post_id",
        "time",
        F.when(is_like(), 1).alias("likes"),
        F.when(is_view(), F.col("time")).alias("viewed_at"),
    )
    likes = as_of_join(
        events, ["user_id", "post_id"], weight="likes", offer="viewed_at"
    )
    return compute_daily_wait_stats(
        likes, seconds_between("viewed_at", "time"), "likes"
    ).select(
        "event_date",
        "likes",
        F.col("ended").alias("matched"),
        (F.col("likes") - F.col("ended")).alias("unmatched"),
        "median_wait",
    )
