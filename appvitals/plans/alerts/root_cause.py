"""Root cause analysis that attributes alerts to user segments.

A *cause* is a set of conditions on user attributes, such as `gender=1, os=iOS`. A good cause has a
large share of the metric's change, a small share of its baseline volume, and few conditions.
The first two measures follow Bhagwan et al., "Adtributor", NSDI 2014.
"""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.constants import complex_literal
from appvitals.functions.metrics import sum_if, sum_counters
from appvitals.functions.periods import timestamp_literal
from appvitals.operators.joins import broadcast_if_small
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import explode_slices, repartition_by_user
from appvitals.plans.alerts.buckets import COUNTERS, SERIES, bucket_activity
from appvitals.plans.alerts.rule import ALERT_KEY, METRICS, AlertRule
from appvitals.sources.inputs import ATTRIBUTES

# Minimum z-score against the alert's slice for a cause with 0, 1, 2, 3 or more conditions.
# The threshold rises to allow for multiple comparisons, as longer causes are more numerous.
_MIN_SURPRISE = [0.0, 2.0, 3.0, 3.5, 4.0]

# A condition is needed if dropping it leaves at least this share of the cause's change unexplained.
_MIN_EXCESS = 0.05

# A cause is redundant if a child segment explains at least this share of its change.
_DOMINANT_SHARE = 0.9

_MEASURES = ("users", *COUNTERS)


def root_causes(
    actions: DataFrame, now: datetime, rule: AlertRule, min_explained: float
) -> DataFrame:
    """Return all causes of each alert that `rule` raises at `now`, with the best at `cause_rank` 1.

    `cause` starts with the alert's slice, and has no further conditions if the change is spread
    across that slice. `usual` and `current` are the segment's baseline and current metric values,
    `explained_share` is its share of the change, `usual_share` its share of the baseline volume,
    and `surprise` its absolute z-score against the slice.

    Every combination of attributes is evaluated. A cause is dropped if it is not statistically
    significant, if it changes no more than a parent segment with one condition removed, or if a
    child segment explains nearly all of its change. Even a small cause is kept if all causes on the
    same attributes, such as all cities that declined, together explain `min_explained` of the change.
    """
    segments = materialize(_aggregate_segments(actions, now, rule))
    service_by_metric = complex_literal(
        {metric: service for metric, (service, _) in METRICS.items()},
        "map<string, string>",
    )
    alerts = rule.alerts_at(actions, now).withColumn(
        "service", service_by_metric[F.col("metric")]
    )
    alert_slices = alerts.join(
        _as_parent_segments(segments).where(F.size("wider") == 0), list(SERIES)
    )
    candidates = segments.join(broadcast_if_small(alert_slices), list(SERIES))
    n_conditions = F.size("conditions")
    explained_share = F.col("explained_share")
    z_threshold = F.lit(_MIN_SURPRISE)[
        F.least(n_conditions, F.lit(len(_MIN_SURPRISE) - 1))
    ]
    is_significant = (F.col("surprise") >= z_threshold) & (
        explained_share > F.col("usual_share")
    )
    filtered_candidates = materialize(
        _compare_to_parent(candidates, rule).where((n_conditions == 0) | is_significant)
    )
    combined_share = F.sum(explained_share).over(
        Window.partitionBy(*ALERT_KEY, "attributes")
    )
    causes = _drop_redundant_causes(filtered_candidates, segments, rule).withColumn(
        "jointly", combined_share
    )

    # The explained share can exceed 1 when other users change in the opposite direction, so cap it.
    score = F.round(F.least(explained_share, F.lit(1.0)) - F.col("usual_share"), 9)
    rank_window = Window.partitionBy(*ALERT_KEY).orderBy(
        score.desc(), n_conditions, "conditions"
    )
    cause = F.concat_ws(
        ", ", F.concat_ws("=", "split", "category"), "conditions"
    ).alias("cause")
    measures = ("usual", "current", "explained_share", "usual_share", "surprise")
    return (
        causes.where(F.col("jointly") >= min_explained)
        .withColumn("cause_rank", F.row_number().over(rank_window))
        .where((n_conditions > 0) | (F.col("cause_rank") == 1))
        .select(*ALERT_KEY, "cause_rank", cause, *measures)
    )


def _aggregate_segments(
    actions: DataFrame, now: datetime, rule: AlertRule
) -> DataFrame:
    """Aggregate baseline means (`before`) and current counts (`after`) per series and segment."""
    attributes = list(dict.fromkeys([*ATTRIBUTES, *rule.splits]))
    slices = [
        {
            "split": F.lit(split),
            "category": F.col(split).cast("string"),
            "attributes": F.lit(",".join(subset)),
            "conditions": F.array(*[f"is_{name}" for name in subset]).cast(
                "array<string>"
            ),
        }
        for split in rule.splits
        for size in range(len(attributes))
        for subset in combinations([name for name in attributes if name != split], size)
    ]
    is_current = F.col("bucket_start") == timestamp_literal(now - rule.width)
    baseline_aggs = [
        (sum_if(~is_current, name) / rule.history_length).alias(name)
        for name in _MEASURES
    ]
    current_aggs = [
        sum_if(is_current, name).cast("double").alias(name) for name in _MEASURES
    ]
    activity = bucket_activity(
        rule.recent(actions, now), attributes, rule.width, origin=now
    )
    return (
        repartition_by_user(activity, "bucket_start")
        .withColumns({f"is_{name}": _condition_label(name) for name in attributes})
        .select("*", explode_slices(slices))
        .groupBy(*SERIES, "attributes", "conditions", "bucket_start")
        .agg(F.count_distinct("user_id").alias("users"), *sum_counters(*COUNTERS))
        .groupBy(*SERIES, "attributes", "conditions")
        .agg(
            F.struct(*baseline_aggs).alias("before"),
            F.struct(*current_aggs).alias("after"),
        )
    )


def _condition_label(attribute: str) -> Column:
    label = F.concat(F.lit(f"{attribute}="), F.col(attribute).cast("string"))
    return F.coalesce(label, F.lit(f"{attribute} unknown"))


def _as_parent_segments(segments: DataFrame) -> DataFrame:
    """Rename the segment columns for use as the parent side of a comparison."""
    parent_aliases = {
        "conditions": "wider",
        "before": "all_before",
        "after": "all_after",
    }
    return segments.drop("attributes").withColumnsRenamed(parent_aliases)


def _compare_to_parent(pairs: DataFrame, rule: AlertRule) -> DataFrame:
    """Compare each segment's change in the alert's metric with that of its parent segment."""
    history_length = rule.history_length
    measures = [
        {"measured": F.lit(metric)}
        | (
            _ctr_change(history_length)
            if column == "ctr"
            else _count_change(column, history_length)
        )
        for metric, (_, column) in METRICS.items()
    ]
    segment_cols = ("service", "attributes", "conditions", "wider", "before", "after")
    return (
        pairs.select(*ALERT_KEY, *segment_cols, explode_slices(measures))
        .where(F.col("measured") == F.col("metric"))
        .fillna(
            {"usual_share": 0.0, "explained_share": 1.0, "excess": 0.0, "surprise": 0.0}
        )
    )


def _count_change(counter: str, history_length: int) -> dict[str, Column]:
    """Build the attribution measures for a count metric.

    `surprise` tests the shift in the segment's share of the count, with users as the sample size.
    """
    before, after, parent_before, parent_after = (
        F.col(period)[counter]
        for period in ("before", "after", "all_before", "all_after")
    )
    baseline_share = F.try_divide(before, parent_before)
    current_share = F.try_divide(after, parent_after)
    sample_sizes = F.col("all_before.users") * history_length, F.col("all_after.users")
    pooled_share = F.try_divide(
        baseline_share * sample_sizes[0] + current_share * sample_sizes[1],
        sample_sizes[0] + sample_sizes[1],
    )
    return {
        "usual": before,
        "current": after,
        "explained_share": F.try_divide(after - before, parent_after - parent_before),
        "usual_share": baseline_share,
        "excess": 1
        - F.try_divide(baseline_share * (parent_after - parent_before), after - before),
        "surprise": _proportion_z_score(
            current_share - baseline_share, pooled_share, *sample_sizes
        ),
    }


def _ctr_change(history_length: int) -> dict[str, Column]:
    """Build the attribution measures for CTR.

    A segment's contribution is based on its likes in excess of the parent's baseline rate, which
    are additive across segments.
    """

    def ctr(period: str) -> Column:
        return F.try_divide(F.col(period)["likes"], F.col(period)["views"])

    def ctr_contribution(period: str) -> Column:
        excess_likes = (
            F.col(period)["likes"] - ctr("all_before") * F.col(period)["views"]
        )
        return F.try_divide(excess_likes, F.col(f"all_{period}")["views"])

    parent_change = ctr("all_after") - ctr("all_before")
    segment_change = ctr_contribution("after") - ctr_contribution("before")
    baseline_share, current_share = (
        F.try_divide(f"{period}.views", f"all_{period}.views")
        for period in ("before", "after")
    )
    sample_sizes = F.col("all_before.views") * history_length, F.col("all_after.views")
    likes_per_view = (
        F.greatest(baseline_share, current_share)
        * (ctr("all_before") + ctr("all_after"))
        / 2
    )
    return {
        "usual": ctr("before") * 100,
        "current": ctr("after") * 100,
        "explained_share": F.try_divide(segment_change, parent_change),
        "usual_share": baseline_share,
        "excess": 1 - F.try_divide(baseline_share * parent_change, segment_change),
        "surprise": _proportion_z_score(
            segment_change - baseline_share * parent_change,
            likes_per_view,
            *sample_sizes,
        ),
    }


def _proportion_z_score(
    diff: Column, proportion: Column, n_before: Column, n_after: Column
) -> Column:
    """Return the absolute z-score of a difference in proportions between two samples."""
    scale = F.try_divide(n_before + n_after, n_before * n_after)
    variance = F.greatest(proportion * (1 - proportion), F.lit(0.0)) * scale
    return F.try_divide(F.abs(diff), F.sqrt(variance))


def _drop_redundant_causes(
    causes: DataFrame, segments: DataFrame, rule: AlertRule
) -> DataFrame:
    """Drop redundant causes by comparing each with every parent that has one condition fewer.

    If both change similarly, the cause is dropped. If the cause differs significantly and explains
    nearly all of the parent's change, the parent is dropped, unless it is the alert's whole slice.
    """
    parent_conditions = F.transform(
        "conditions", lambda condition: F.array_remove("conditions", condition)
    )
    pairs = causes.withColumn("wider", F.explode(parent_conditions))
    pairs = pairs.join(_as_parent_segments(segments), [*SERIES, "wider"])
    matches_parent = (F.col("surprise") < _MIN_SURPRISE[1]) | (
        F.col("excess") < _MIN_EXCESS
    )
    dominates_parent = (F.col("explained_share") >= _DOMINANT_SHARE) & (
        F.size("wider") > 0
    )
    redundant_conditions = F.when(matches_parent, F.col("conditions")).when(
        dominates_parent, F.col("wider")
    )
    redundant_causes = _compare_to_parent(pairs, rule).select(
        *ALERT_KEY, redundant_conditions.alias("conditions")
    )
    return causes.join(redundant_causes, [*ALERT_KEY, "conditions"], "left_anti")
