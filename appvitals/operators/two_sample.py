"""Two-sample hypothesis tests, run for any number of comparisons at once.

`key_cols` identifies a comparison; `exp_group` is 0 for control and 1 for test.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.distributions import normal_p_value, student_t_p_value
from appvitals.functions.metrics import sum_counters
from appvitals.operators.ranks import with_ranks

CONTROL = 0
TEST = 1

# Relative tolerance below which differences are treated as floating-point error.
_ROUNDING = 1e-12


def in_control() -> Column:
    """True for rows of the control group."""
    return F.col("exp_group") == CONTROL


def in_test() -> Column:
    """True for rows of the test group."""
    return F.col("exp_group") == TEST


def welch_test(
    observations: DataFrame, key_cols: Sequence[str], value: Column
) -> DataFrame:
    """Run Welch's t-test on `value`, returning group sizes and means, `diff`, `t`, `df` and `p`.

    Differences are test minus control and `p` is two-sided. The test result is null if a group has
    fewer than two rows or both have zero variance. Only the groups' moments are shuffled.
    """
    control, test = F.col("control"), F.col("test")
    group_moments = observations.groupBy(*key_cols).agg(
        moments(value, in_control()).alias("control"),
        moments(value, in_test()).alias("test"),
    )
    summary_cols = [
        F.col(group)[stat].alias(f"{stat}_{group}")
        for stat in ("n", "mean")
        for group in ("control", "test")
    ]
    statistic_cols = [
        column.alias(name) for name, column in welch_statistics(control, test).items()
    ]
    p = student_t_p_value(F.col("t"), F.col("df"))
    return group_moments.select(*key_cols, *summary_cols, *statistic_cols).withColumn(
        "p", p
    )


def moments(value: Column, in_group: Column) -> Column:
    """Aggregate a group into its size `n`, its `mean` and the `variance` of that mean."""
    group_value = F.when(in_group, value)
    is_constant = F.max(group_value) - F.min(group_value) <= _ROUNDING * (
        1 + F.abs(F.max(group_value))
    )
    return _as_moments(
        F.count_if(in_group), F.avg(group_value), F.var_samp(group_value), is_constant
    )


def joint_moments(x: Column, y: Column, in_group: Column) -> Column:
    """Aggregate a group into its size and the sums, variances and covariance of `x` and `y`."""
    x, y = F.when(in_group, x), F.when(in_group, y)
    stats = {"n": F.count_if(in_group), "x": F.sum(x), "y": F.sum(y)}
    stats |= {"xx": F.var_samp(x), "yy": F.var_samp(y), "xy": F.covar_samp(x, y)}
    return F.struct(*[stat.alias(name) for name, stat in stats.items()])


def residual_moments(joint: Column, slope: Column) -> Column:
    """Derive the `moments` of `y - slope * x` from `joint_moments`, without another pass."""
    variance_sum = joint["yy"] + slope**2 * joint["xx"]
    variance = variance_sum - 2 * slope * joint["xy"]
    mean = F.try_divide(joint["y"] - slope * joint["x"], joint["n"])
    return _as_moments(joint["n"], mean, variance, variance <= _ROUNDING * variance_sum)


def welch_statistics(control: Column, test: Column) -> dict[str, Column]:
    """Compute `diff`, `t` and `df` from the `moments` of two groups."""
    diff = test["mean"] - control["mean"]
    variance = F.nullif(control["variance"] + test["variance"], F.lit(0.0))
    dof_terms = [
        F.try_divide(group["variance"] ** 2, group["n"] - 1)
        for group in (control, test)
    ]
    dof = F.try_divide(variance**2, dof_terms[0] + dof_terms[1])
    return {"diff": diff, "t": diff / F.sqrt(variance), "df": dof}


def rank_sum_test(
    observations: DataFrame, key_cols: Sequence[str], value: Column
) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test on `value`, returning group sizes, `u`, `z` and `p`.

    `u` is the number of test-control pairs in which the test value is larger, with ties counting
    as half. It is computed from rank sums, without a cross join.
    """
    histogram = observations.groupBy(*key_cols, value.alias("value")).agg(
        F.count("*").alias("n"), F.count_if(in_test()).alias("n_test")
    )
    n = F.col("n").cast("double")
    n_test = F.col("n_test").cast("double")
    rank_sums = (
        with_ranks(histogram, key_cols, "value", "n")
        .groupBy(*key_cols)
        .agg(
            *sum_counters("n", "n_test"),
            F.sum(n_test * (F.col("weight_below") + (n + 1) / 2)).alias("rank_sum"),
            F.sum(n**3 - n).alias("ties"),
            F.count("*").alias("values"),
        )
    )
    n_pairs = n_test * (n - n_test)
    u = F.col("rank_sum") - n_test * (n_test + 1) / 2
    u_stddev = F.sqrt(n_pairs / 12 * (n + 1 - F.try_divide("ties", n * (n - 1))))
    z = F.when(F.col("values") > 1, F.try_divide(u - n_pairs / 2, u_stddev))
    n_control = (F.col("n") - F.col("n_test")).alias("n_control")
    results = rank_sums.select(
        *key_cols, n_control, "n_test", u.alias("u"), z.alias("z")
    )
    return results.withColumn("p", normal_p_value(F.col("z")))


def with_adjusted_p(results: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Add `p_adjusted`, the Benjamini-Hochberg correction of each family's non-null p-values."""
    p = F.col("p")
    family_window = Window.partitionBy(*family_cols)
    rank = F.count(p).over(family_window.orderBy(p))
    scaled = results.withColumn(
        "p_adjusted", F.try_divide(p * F.count(p).over(family_window), rank)
    )
    running_min = F.min("p_adjusted").over(family_window.orderBy(p.desc()))
    return scaled.withColumn("p_adjusted", F.when(p.isNotNull(), running_min))


def _as_moments(
    n: Column, mean: Column, variance: Column, is_constant: Column
) -> Column:
    variance_of_mean = F.try_divide(variance * (~is_constant).cast("int"), n)
    return F.struct(
        n.alias("n"), mean.alias("mean"), variance_of_mean.alias("variance")
    )
