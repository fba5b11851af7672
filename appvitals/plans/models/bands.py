"""Prediction bands for 15-minute active users, based on trend and intraday seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.metrics import PLATFORMS, SERVICES, has_user
from appvitals.functions.periods import DAY, QUARTER_HOUR, time_bucket, in_last_days
from appvitals.operators.forecast import fit_weekly_trend, with_forecast
from appvitals.operators.lineage import materialize
from appvitals.operators.slices import dimension_grid
from appvitals.plans.models.forecasts import HORIZON_DAYS

_SERIES_KEY = ["service", "os"]
_SLOTS_PER_DAY = DAY // QUARTER_HOUR

# Cap historical spikes at this multiple of the slot median so they do not inflate the baseline.
_BURST = 4


def compute_last_week_bands(
    actions: DataFrame, run_date: date, sigmas: float, history_days: int
) -> DataFrame:
    """Return the last seven days' 15-minute buckets with prediction bands fitted on earlier data.

    `expected` is the forecast daily load times the slot's typical share of a day. The band extends
    `sigmas` standard deviations on each side and accounts for both intraday noise and daily
    forecast error.
    """
    start = F.lit(run_date - HORIZON_DAYS * DAY)
    is_recent = in_last_days(run_date, history_days + HORIZON_DAYS)
    minute_of_day = F.hour("bucket_start") * 60 + F.minute("bucket_start")
    buckets = materialize(
        actions.where(is_recent & has_user() & F.col("os").isin(*PLATFORMS))
        .groupBy(*_SERIES_KEY, time_bucket("time").alias("bucket_start"))
        .agg(F.count_distinct("user_id").alias("users"))
        .select(
            *_SERIES_KEY,
            F.datediff("bucket_start", start).alias("day_n"),
            (minute_of_day * 60 / QUARTER_HOUR.seconds).cast("int").alias("slot"),
            "users",
        )
    )
    history = buckets.where(F.col("day_n") < 0)
    daily_loads = history.groupBy(*_SERIES_KEY, "day_n").agg(
        F.sum("users").alias("load")
    )
    forecast_grid = dimension_grid(
        actions.sparkSession,
        service=SERVICES,
        os=PLATFORMS,
        day_n=range(HORIZON_DAYS),
        slot=range(_SLOTS_PER_DAY),
    )
    expected = F.col("forecast") * F.col("share")
    margin = sigmas * F.sqrt(
        F.col("dispersion") * expected + (F.col("error") * expected) ** 2
    )
    bucket_start = (start + F.col("day_n")).cast("timestamp") + F.lit(
        QUARTER_HOUR
    ) * F.col("slot")
    return (
        with_forecast(
            forecast_grid,
            fit_weekly_trend(daily_loads, _SERIES_KEY, "load"),
            _SERIES_KEY,
        )
        .join(_fit_intraday_seasonality(history), [*_SERIES_KEY, "slot"], "left")
        .join(buckets, [*_SERIES_KEY, "day_n", "slot"], "left")
        .fillna(0)
        .select(
            *_SERIES_KEY,
            bucket_start.alias("bucket_start"),
            "users",
            expected.alias("expected"),
            F.greatest(expected - margin, F.lit(0.0)).alias("lower_band"),
            (expected + margin).alias("upper_band"),
        )
        .withColumn(
            "alert", ~F.col("users").between(F.col("lower_band"), F.col("upper_band"))
        )
    )


def _fit_intraday_seasonality(buckets: DataFrame) -> DataFrame:
    """Estimate each slot's `share` of a day and each series' `dispersion` (variance / mean)."""
    by_series, by_slot, by_day = (
        Window.partitionBy(*_SERIES_KEY, *keys) for keys in ([], ["slot"], ["day_n"])
    )
    users, load = F.col("users"), F.col("load")
    # sum((x - e)^2 / e) equals sum(x^2 / e) - load, so empty buckets need not be filled in.
    chi_squared = F.sum(users**2 / (load * F.col("share"))).over(by_day) - load
    return (
        buckets.repartition(*_SERIES_KEY)
        .withColumn("users", F.least(users, _BURST * F.median(users).over(by_slot)))
        .withColumn("share", F.sum(users).over(by_slot) / F.sum(users).over(by_series))
        .withColumn("load", F.sum(users).over(by_day))
        .withColumn("dispersion", chi_squared / (_SLOTS_PER_DAY - 1))
        .withColumn(
            "dispersion", F.greatest(F.median("dispersion").over(by_series), F.lit(0.0))
        )
        .select(*_SERIES_KEY, "slot", "share", "dispersion")
        .distinct()
    )
