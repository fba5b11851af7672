"""Number and date formatting for reports. Null numbers are rendered as 'n/a'."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_or_na(pattern: str, value: Column) -> Column:
    return F.when(value.isNull(), "n/a").otherwise(F.format_string(pattern, value))


def format_count(value: Column) -> Column:
    """Format a count with thousands separators, e.g. 1234567 as '1,234,567'."""
    return _format_or_na("%,d", value.cast("bigint"))


def format_decimal(value: Column) -> Column:
    """Format a number to two decimal places, e.g. 12.3 as '12.30'."""
    return _format_or_na("%.2f", value.cast("double"))


def format_percent(percent: Column) -> Column:
    """Format a percentage, e.g. 12.3 as '12.30%'."""
    return _format_or_na("%.2f%%", percent.cast("double"))


def format_change(fraction: Column) -> Column:
    """Format a fractional change as a signed percentage, e.g. 0.123 as '+12.30%'."""
    return _format_or_na("%+.2f%%", fraction.cast("double") * 100)


def format_date(date_col: Column | str) -> Column:
    """Format a date, e.g. '2024-04-05'."""
    return F.date_format(date_col, "yyyy-MM-dd")


def format_timestamp(time_col: Column | str) -> Column:
    """Format a timestamp, e.g. '2024-04-05 17:45:00'."""
    return F.date_format(time_col, "yyyy-MM-dd HH:mm:ss")


def format_day_label(date_col: Column | str) -> Column:
    """Format a date as a fixed-width axis label, e.g. ' 5 Apr'."""
    return F.lpad(F.date_format(date_col, "d MMM"), 6, " ")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*[F.lit(part) for part in parts])


def concat_lines(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, separated by newlines."""
    return F.concat_ws("\n", *[F.lit(part) for part in parts])
