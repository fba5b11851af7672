"""Decomposition of CTR changes into mix (audience composition) and rate (behaviour) effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import feed_counts, is_view_or_like, sum_counters
from appvitals.functions.periods import DAY
from appvitals.operators.history import with_history
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import unpivot_columns


def decompose_weekly_ctr_change(
    feed: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Attribute each day's week-over-week CTR change to the values of each dimension.

    `mix_effect` is the effect of a slice's change in view share at its previous CTR, and
    `rate_effect` is the additional effect of its own CTR change. Both are in percentage points, and
    together they sum to the total change across the slices of one dimension. A slice with no views
    a week earlier uses that earlier day's overall CTR as its baseline.
    """
    slice_keys = ["dimension", "dimension_value"]
    join_keys = ["event_date", "dimension"]
    grouped_counts = (
        feed.where(is_view_or_like())
        .groupBy("event_date", *dimensions)
        .agg(*feed_counts())
    )
    count_cols = {name: F.col(name) for name in ("views", "likes")}
    unpivoted = grouped_counts.select("*", unpivot_columns(dimensions))
    slice_counts = materialize(
        with_history(
            unpivoted, slice_keys, "event_date", count_cols, step=7 * DAY, length=1
        ).withColumns(
            {f"old_{name}": F.col(f"{name}_history")[0] for name in count_cols}
        )
    )
    daily_totals = (
        slice_counts.groupBy(*join_keys)
        .agg(*sum_counters("views", "old_views", "old_likes"))
        .where((F.col("views") > 0) & (F.col("old_views") > 0))
        .toDF(*join_keys, "all_views", "all_old_views", "all_old_likes")
    )
    share = F.col("views") / F.col("all_views")
    old_share = F.col("old_views") / F.col("all_old_views")
    old_overall_ctr = F.col("all_old_likes") / F.col("all_old_views")
    old_ctr = F.coalesce(F.try_divide("old_likes", "old_views"), old_overall_ctr)
    return slice_counts.join(broadcast_if_small(daily_totals), join_keys).select(
        "event_date",
        *slice_keys,
        share.alias("view_share"),
        (100 * (share - old_share) * (old_ctr - old_overall_ctr)).alias("mix_effect"),
        (100 * (F.col("likes") / F.col("all_views") - share * old_ctr)).alias(
            "rate_effect"
        ),
    )
