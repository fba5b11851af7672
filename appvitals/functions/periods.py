"""Date filters, calendar periods and time bucketing, all in UTC."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
QUARTER_HOUR = timedelta(minutes=15)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to_quarter_hour(timestamp: datetime) -> datetime:
    """Round a timestamp down to a 15-minute boundary."""
    return as_utc(timestamp) - (as_utc(timestamp) - EPOCH) % QUARTER_HOUR


def date_range(first_date: date, last_date: date) -> list[date]:
    """Return all dates from `first_date` to `last_date`, inclusive."""
    return [
        first_date + offset * DAY for offset in range((last_date - first_date).days + 1)
    ]


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal that is independent of the Python process's time zone."""
    return F.lit(as_utc(timestamp))


def before_date(run_date: date) -> Column:
    """Match rows with an `event_date` before `run_date`."""
    return F.col("event_date") < run_date


def in_last_days(run_date: date, num_days: int) -> Column:
    """Match rows in the `num_days` complete days before `run_date`."""
    return F.col("event_date").between(run_date - num_days * DAY, run_date - DAY)


def between_dates(first_date: date | None, last_date: date | None) -> Column:
    """Match rows from `first_date` to `last_date`, inclusive. None leaves that end unbounded."""
    start_filter = F.col("event_date") >= first_date if first_date else F.lit(True)
    return start_filter & (
        F.col("event_date") <= last_date if last_date else F.lit(True)
    )


def on_dates(dates: Collection[date]) -> Column:
    """Match rows on the given dates. The redundant range filter enables predicate pushdown."""
    if not dates:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.col("event_date").between(min(dates), max(dates)) & F.expr(
        f"event_date IN ({date_literals})"
    )


def in_time_range(start: datetime, end: datetime) -> Column:
    """Match rows in the half-open interval [`start`, `end`).

    The redundant date filter enables partition pruning on date-partitioned logs.
    """
    date_filter = F.col("event_date").between(as_utc(start).date(), as_utc(end).date())
    return (
        date_filter
        & (F.col("time") >= timestamp_literal(start))
        & (F.col("time") < timestamp_literal(end))
    )


def time_bucket(
    time_col: Column | str, width: timedelta = QUARTER_HOUR, origin: datetime = EPOCH
) -> Column:
    """Return the start of the left-closed bucket containing `time_col`, aligned to `origin`."""
    epoch_micros = F.unix_micros(time_col)
    offset = F.pmod(
        epoch_micros - to_micros(as_utc(origin) - EPOCH), F.lit(to_micros(width))
    )
    return F.timestamp_micros(epoch_micros - offset)


def truncate_to_period(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to its 'day', 'week' (starting Monday) or 'month'. Return null for 'all'."""
    if grain == "day":
        return F.to_date(date_col)
    if grain in ("week", "month"):
        return F.trunc(date_col, grain)
    if grain == "all":
        return F.lit(None).cast("date")
    raise ValueError(f"unknown grain {grain!r}")


def next_period(period_start: Column, grain: str) -> Column:
    """Return the start date of the next 'day', 'week' or 'month' after `period_start`."""
    return {
        "day": period_start + 1,
        "week": period_start + 7,
        "month": F.add_months(period_start, 1),
    }[grain]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def explode_range(first: Column, last: Column) -> Column:
    """Emit one row per date or integer in [`first`, `last`], or no rows if `first` > `last`."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))
