"""Outlier detection using Tukey's fences, based on the interquartile range (IQR)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IQR_MULTIPLIER = 1.5

# A value on a fence is not an outlier, even if floating-point error puts it slightly outside.
_TOLERANCE = 1e-9


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a small array sorted in ascending order."""
    position = (F.size(values) - 1) * quantile
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def iqr_fences(
    q25: Column, q75: Column, multiplier: Column | float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Compute the `lower_fence` and `upper_fence` columns from the quartiles."""
    margin = (q75 - q25) * multiplier
    return {"lower_fence": q25 - margin, "upper_fence": q75 + margin}


def distance_outside_fences(value: Column) -> Column:
    """Return how far `value` is outside the row's fences (zero or negative if within them)."""
    return F.greatest(F.col("lower_fence") - value, value - F.col("upper_fence"))


def is_outlier(value: Column) -> Column:
    """Check whether `value` is strictly outside the row's fences."""
    return distance_outside_fences(value) > _TOLERANCE
