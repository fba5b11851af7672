"""Generic operators, checked against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from appvitals.operators.asof import as_of_join
from appvitals.operators.forecast import fit_weekly_trend, with_forecast
from appvitals.operators.graph import connected_components, page_rank
from appvitals.operators.history import with_fences, with_history
from appvitals.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    null_safe_anti_join,
)
from appvitals.operators.logit import ridge_logit
from appvitals.operators.ranks import ranked_quantile, with_ranks
from appvitals.operators.slices import dimension_grid
from appvitals.operators.two_sample import rank_sum_test, welch_test, with_adjusted_p
from tests.builders import day, make_dataframe
from tests.compare import get_physical_plan, to_sorted_records, rows

START = datetime(2024, 4, 1, tzinfo=UTC)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    "hot_key_rows", [1, 150, 10**6], ids=["all hot", "one hot", "none hot"]
)
def test_as_of_join_finds_nearest_match(spark, forward, hot_key_rows):
    rng = Random(5)

    def sample_key_and_time():
        seconds = rng.choice([0, 59.999999, 60, 60.000001, *range(-3000, 3000, 45)])
        return rng.choice([1, 1, 1, 1, 1, 1, 2, 3, 4]), START + timedelta(
            seconds=seconds
        )

    left_rows = [sample_key_and_time() for _ in range(400)] + [(9, START)]
    right_rows = [(*sample_key_and_time(), rng.randrange(1000)) for _ in range(80)]
    df = make_dataframe(
        spark,
        "key bigint, time timestamp, n bigint, offer bigint",
        [(*row, 1, None) for row in left_rows]
        + [(key, time, None, v) for key, time, v in right_rows],
    )
    expected = Counter()
    for key, time in left_rows:
        gaps = [
            (time - t if forward else t - time, v) for k, t, v in right_rows if k == key
        ]
        nearest = max(
            (gap for gap in gaps if gap[0] <= timedelta(0)), default=(None, None)
        )
        expected[key, time.replace(tzinfo=None), nearest[1]] += 1

    actual = Counter()
    joined = as_of_join(
        df,
        ["key"],
        weight="n",
        offer="offer",
        forward=forward,
        hot_key_rows=hot_key_rows,
    )
    for key, time, weight, matched_value in rows(joined):
        actual[key, time, matched_value] += weight
    assert actual == expected


def test_quantiles_match_numpy_across_magnitudes(spark):
    rng = Random(2)
    samples = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-7, 12) for _ in range(301)],
        "narrow": [1000 + rng.randrange(50) / 1e6 for _ in range(200)],
        "single": [0.0],
        None: [10.0, 12.0, 14.0, 16.0],
    }
    values = [
        (name, value) for name, sample in samples.items() for value in [*sample, None]
    ]
    histogram = (
        make_dataframe(spark, "name string, x double", values)
        .groupBy("name", "x")
        .count()
    )
    fractions = [0.0, 0.25, 0.5, 0.9, 1.0]
    quantiles = F.array(
        *[ranked_quantile("x", "count", fraction) for fraction in fractions]
    )
    actual = dict(
        rows(
            with_ranks(histogram, ["name"], "x", "count").groupBy("name").agg(quantiles)
        )
    )
    for name, sample in samples.items():
        assert actual[name] == pytest.approx(
            np.quantile(sample, fractions).tolist(), rel=1e-12
        )


def test_history_fills_gaps_without_date_spine(spark):
    points = [
        ("a", day("1970-01-01"), 7),
        ("a", day("2024-04-01"), 1),
        ("a", day("2024-04-03"), 3),
    ]
    df = make_dataframe(spark, "name string, day date, x bigint", points)
    actual = with_history(
        df, ["name"], "day", {"x": F.col("x")}, step=timedelta(1), length=2
    )
    assert [row[2:] for row in rows(actual)] == [
        (7, [0, 0]),
        (0, [0, 7]),
        (0, [7, 0]),
        (1, [0, 0]),
        (0, [0, 1]),
        (3, [1, 0]),
        (0, [0, 3]),
        (0, [3, 0]),
    ]


def test_fences_interpolate_quartiles(spark):
    fences = with_fences(spark.range(1), F.lit([16, 10, 14, 12]))
    assert rows(fences.select("lower_fence", "usual", "upper_fence")) == [
        (7.0, 13.0, 19.0)
    ]


def test_connected_components_handles_long_chain_star_and_small_groups(spark):
    rng = Random(3)
    chain = rng.sample(range(10_000, 10**6), 100_000)
    expected = [set(chain), {-(2**63), *range(500)}, {2**63 - 1, -5}, {700, 701, 702}]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, -(2**63)) for leaf in range(500)],
        *[
            (2**63 - 1, -5),
            (-5, 2**63 - 1),
            (700, 701),
            (701, 702),
            (702, 700),
            (700, 701),
        ],
        *[(800, 800), (801, None), (None, None)],
    ]
    actual = defaultdict(set)
    for node, component in rows(
        connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
    ):
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual.items())


def test_page_rank_with_sharded_sources_matches_power_iteration(spark):
    rng = Random(4)
    weights = np.zeros((25, 25))
    weights[0, 1:] = 1
    for _ in range(40):
        weights[rng.randrange(15), rng.randrange(25)] += rng.randrange(1, 5)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 25
    )
    expected = np.full(25, 1 / 25)
    for _ in range(7):
        expected = 0.15 / 25 + 0.85 * expected @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    df = make_dataframe(spark, "source bigint, target bigint, weight bigint", edges)
    actual = rows(page_rank(df, iterations=7, shard_size=3))
    assert dict(actual) == pytest.approx(dict(enumerate(expected)), rel=1e-10)


def _make_comparison_df(spark, cases):
    values = [
        (name, group, float(value))
        for name, groups in cases.items()
        for group, sample in enumerate(groups)
        for value in sample
    ]
    return make_dataframe(spark, "name string, exp_group int, x double", values)


def test_welch_test_known_and_degenerate_cases(spark):
    cases = {
        "known": ([1, 2, 3], [3, 4, 5]),
        "one flat": ([2, 2, 2], [3, 5]),
        "far apart": ([0, 1] * 50, [100, 101] * 50),
        "both flat": ([0.1] * 7, [0.1 + 0.2, 0.3, 0.3]),
        "too few": ([1], [3, 4, 5]),
        "no control": ([], [3, 4]),
    }
    results = welch_test(
        _make_comparison_df(spark, cases).repartition(3), ["name"], F.col("x")
    )
    actual = {
        name: stats for name, *stats in rows(results.select("name", "t", "df", "p"))
    }
    assert actual["known"] == pytest.approx([2.449490, 4, 0.070484], abs=1e-6)
    assert actual["one flat"] == pytest.approx([2, 1, 1 - 2 * np.arctan(2) / np.pi])
    assert actual["far apart"][2] == 1e-9
    assert (
        actual["both flat"] == actual["too few"] == actual["no control"] == [None] * 3
    )


def test_rank_sum_counts_ties_as_halves(spark):
    cases = {
        "ties": ([1, 2, 2], [2, 3]),
        "all equal": ([5, 5], [5]),
        "no test": ([1, 2], []),
    }
    results = rank_sum_test(_make_comparison_df(spark, cases), ["name"], F.col("x"))
    actual = {
        name: stats for name, *stats in rows(results.select("name", "u", "z", "p"))
    }
    assert actual["ties"] == pytest.approx([5, 2 / 2.4**0.5, 0.196706], abs=1e-6)
    assert actual["all equal"] == [1, None, None]
    assert actual["no test"] == [0, None, None]


def test_adjusted_p_ignores_nulls_and_keeps_ties_equal(spark):
    df = make_dataframe(
        spark, "family int, p double", [(1, p) for p in (0.01, 0.04, 0.04, 0.045, None)]
    )
    adjusted = [row[2] for row in rows(with_adjusted_p(df, ["family"]))]
    assert adjusted == pytest.approx([0.04, 0.045, 0.045, 0.045, None])


@pytest.mark.parametrize("joint_levels", [1000, 4], ids=["one block", "a level apart"])
def test_ridge_logit_converges_to_minimum(spark, joint_levels):
    cells = [("x", 1, 0, 900), ("x", 2, 30, 100), ("y", None, 50, 50), (None, 2, 1, 7)]
    df = make_dataframe(
        spark, "a string, b int, successes bigint, trials bigint", cells
    )
    fit = to_sorted_records(ridge_logit(df, ["a", "b"], 0.0005, joint_levels))
    terms = [{("intercept", "all"), ("a", a), ("b", str(b))} for a, b, *_ in cells]
    design = np.array(
        [[(row["factor"], row["level"]) in cell for row in fit] for cell in terms]
    )
    successes, trials = np.array([cell[2:] for cell in cells]).T
    beta = np.array([row["coefficient"] for row in fit])
    gradient = (
        (trials / (1 + np.exp(-(design @ beta))) - successes) @ design / trials.sum()
    )
    assert len(fit) == 5
    assert [row["trials"] for row in fit] == (trials @ design).tolist()
    assert gradient + 0.001 * beta == pytest.approx(np.zeros(5), abs=1e-10)


def test_forecast_extrapolates_trend_and_seasonality_despite_outlier(spark):
    def expected_users(day_n):
        return (1000 + 5 * day_n) * (1.2 if day_n % 7 >= 5 else 1)

    history = [
        ("a", n, expected_users(n) * (3 if n == -10 else 1))
        for n in range(-56, 0)
        if n != -20
    ]
    future = [("a", n, 0.0) for n in range(7)]
    daily_users = make_dataframe(
        spark, "name string, day_n int, users double", history + future
    )
    horizon = dimension_grid(spark, name=["a", "unseen"], day_n=range(7))
    actual = rows(
        with_forecast(
            horizon, fit_weekly_trend(daily_users, ["name"], "users"), ["name"]
        )
    )
    assert [row[2] for row in actual[:7]] == pytest.approx(
        [expected_users(n) for n in range(7)], rel=0.02
    )
    assert [row[2] for row in actual[7:]] == [None] * 7


def test_lookup_is_broadcast_only_within_size_limit(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = spark.range(1000)
    lookup = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 100))
    broadcast_join, shuffle_join = (
        facts.join(broadcast_if_small(lookup, limit), "id") for limit in (2000, 1000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join)
    assert "BroadcastHashJoin" not in get_physical_plan(shuffle_join)
    assert rows(broadcast_join) == rows(shuffle_join)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    skewed_key = F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0)
    facts = spark.range(200_000, numPartitions=8).withColumn("key", skewed_key)
    joined = facts.join(
        broadcast_if_small(facts.groupBy("key").count(), limit=0), "key"
    )
    assert len(joined.toArrow()) == 200_000
    assert "skew=true" in get_physical_plan(joined)


def test_null_safe_joins_match_null_keys(spark):
    left = make_dataframe(
        spark, "a int, b string", [(1, None), (None, None), (None, ""), (2, "x")]
    )
    right = make_dataframe(
        spark, "a int, b string", [(1, None), (None, None), (None, None)]
    )
    assert rows(null_safe_anti_join(left, right, ["a", "b"])) == [(2, "x"), (None, "")]
    matched = null_safe_join(left, right.distinct(), ["a", "b"])
    assert rows(matched) == [(1, None), (None, None)]
