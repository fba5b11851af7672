"""Data quality metrics for the logs: row-level checks, arrival delays and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import (
    ACTIONS,
    PLATFORMS,
    SOURCES,
    has_user,
    is_feed,
    sum_if,
)
from appvitals.functions.periods import QUARTER_HOUR, seconds_between
from appvitals.operators.slices import explode_slices

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.1% of all rows.
_TRACKED_ACCOUNTS = 3000


def compute_daily_quality(actions: DataFrame) -> DataFrame:
    """Count total rows, duplicates and failures of each check per service and day."""
    timing_checks = {
        "late_rows": F.col("loaded_at") > F.col("time") + QUARTER_HOUR,
        "early_rows": F.col("loaded_at") < F.col("time"),
    }
    value_checks = {
        "bad_os_rows": _is_null_or_unexpected("os", PLATFORMS),
        "bad_source_rows": _is_null_or_unexpected("source", SOURCES),
        "bad_event_rows": F.when(
            is_feed(), _is_null_or_unexpected("action", ACTIONS)
        ).otherwise(F.col("receiver_id").isNull()),
    }
    # Nearly every row is distinct, so combine the string columns into one key to reduce shuffle size.
    string_columns = [
        name for name, dtype in actions.drop("service").dtypes if dtype == "string"
    ]
    events = actions.groupBy(
        *actions.drop("loaded_at", *string_columns).columns,
        _encode_composite_key(string_columns),
    ).agg(
        F.count("*").alias("copies"),
        *[
            F.count_if(failed).alias(name)
            for name, failed in (timing_checks | value_checks).items()
        ],
    )
    return events.groupBy("service", "event_date").agg(
        F.sum("copies").alias("total_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.sum(name).alias(name) for name in timing_checks],
        sum_if(~has_user(), "copies").alias("no_user_rows"),
        *[F.sum(name).alias(name) for name in value_checks],
    )


def estimate_arrival_delays(actions: DataFrame) -> DataFrame:
    """Return approximate delay quantiles and the exact maximum, in seconds, per service and day."""
    delay = seconds_between("time", "loaded_at")
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(delay, list(quantiles.values()), _QUANTILE_ACCURACY)
    return actions.groupBy("service", "event_date").agg(
        F.count("*").alias("total_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(delay).alias("max_delay"),
    )


def find_heavy_hitters(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts with roughly `min_share` or more of the rows as reader, sender or recipient.

    Each task shuffles one small sketch per role instead of per-account counts. The threshold is 25%
    below `min_share` so that sketch error cannot cause false negatives.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.005 to 1")
    threshold = 0.75 * min_share
    roles = explode_slices(
        [
            {
                "role": F.when(is_feed(), "reader").otherwise("sender"),
                "user_id": F.col("user_id"),
            },
            {"role": F.lit("recipient"), "user_id": F.col("receiver_id")},
        ]
    )
    top_k = F.expr(f"approx_top_k(user_id, {int(2 / threshold)}, {_TRACKED_ACCOUNTS})")
    return (
        actions.select(roles)
        .where(has_user())
        .groupBy("role")
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select("role", F.inline("top").alias("user_id", "account_rows"), "total_rows")
        .where(F.col("account_rows") >= threshold * F.col("total_rows"))
    )


def _encode_composite_key(columns: Sequence[str]) -> Column:
    """Encode string columns as a single null-safe, collision-free key.

    The escape character is `~`: `~~` is a literal tilde, `~0` is null and `~|` is the delimiter.
    """
    escaped = [F.replace(F.col(name), F.lit("~"), F.lit("~~")) for name in columns]
    return F.concat_ws("~|", *[F.coalesce(value, F.lit("~0")) for value in escaped])


def _is_null_or_unexpected(column: str, allowed_values: Sequence[str]) -> Column:
    return ~F.coalesce(F.col(column).isin(*allowed_values), F.lit(False))
