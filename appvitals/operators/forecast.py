"""Batch forecasting of daily time series using a linear trend and weekly seasonality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A linear trend only holds for a few weeks, so the default training window is eight weeks.
HISTORY_DAYS = 56

# Converts median absolute deviation (MAD) to standard deviation for normally distributed noise.
_MAD_TO_SIGMA = 1.4826


def fit_weekly_trend(
    daily_df: DataFrame, series_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Fit `(level + slope * day_n) * factor`, with one row and one factor per series and weekday.

    `day_n` is the offset from the first forecast day. All earlier days are used for fitting, and
    the curve is rescaled to match the last week. Estimates are based on medians to be robust to
    outliers such as outages or campaigns. `error` is a robust standard deviation of the daily
    residuals, relative to the fitted value.
    """
    day = F.col("day_n")
    observed = F.col(value_col)
    residual = F.col("residual")
    by_series, by_week, by_weekday = (
        Window.partitionBy(*series_keys, *cols) for cols in ([], ["week"], ["weekday"])
    )
    detrended = F.try_divide(observed, _trend())
    last_week_scale = F.coalesce(
        F.median(F.when(day >= -7, residual)).over(by_series), F.lit(1.0)
    )
    return (
        daily_df.where(day < 0)
        .withColumns({"week": F.floor(day / 7), "weekday": F.pmod(day, F.lit(7))})
        .repartition(*series_keys)
        .withColumns(
            {
                "typical": F.median(observed).over(by_week),
                "middle": F.avg(day).over(by_week),
            }
        )
        .withColumn(
            "slope",
            F.coalesce(F.regr_slope("typical", "middle").over(by_series), F.lit(0.0)),
        )
        .withColumn("level", F.median(observed - F.col("slope") * day).over(by_series))
        .withColumn("factor", F.median(detrended).over(by_weekday))
        .withColumn("residual", F.try_divide(detrended, "factor"))
        .select(
            *series_keys,
            "weekday",
            "level",
            "slope",
            (F.col("factor") * last_week_scale).alias("factor"),
            (F.median(F.abs(residual - 1)).over(by_series) * _MAD_TO_SIGMA).alias(
                "error"
            ),
        )
        .distinct()
    )


def with_forecast(
    daily_df: DataFrame, model: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Add `forecast` and its relative `error` to rows with a `day_n`.

    Both are null if the series has no history for that weekday.
    """
    with_weekday = daily_df.withColumn("weekday", F.pmod("day_n", F.lit(7)))
    fitted = _trend() * F.col("factor")
    forecast = F.when(fitted < 0, 0.0).otherwise(fitted).alias("forecast")
    return with_weekday.join(model, [*series_keys, "weekday"], "left").select(
        *daily_df.columns, forecast, "error"
    )


def _trend() -> Column:
    return F.col("level") + F.col("slope") * F.col("day_n")
