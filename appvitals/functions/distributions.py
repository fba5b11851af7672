"""Tail probabilities, computed in the JVM by the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.959964

_COMMONS_MATH_SPECIAL = "org.apache.commons.math3.special"


def _p_value(
    statistic: Column, class_name: str, method_name: str, *args: Column
) -> Column:
    tail_prob = F.reflect(
        F.lit(f"{_COMMONS_MATH_SPECIAL}.{class_name}"), F.lit(method_name), *args
    ).cast("double")
    return F.when(statistic.isNotNull(), F.greatest(tail_prob, F.lit(MIN_P_VALUE)))


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for Student's t with `dof` degrees of freedom."""
    return _p_value(
        t, "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value for a z-score."""
    return _p_value(z, "Erf", "erfc", F.abs(z) / 2**0.5)


def chi_square_p_value(chi2: Column) -> Column:
    """Return the upper-tail p-value for a chi-square statistic with one degree of freedom."""
    return normal_p_value(F.sqrt(chi2))
