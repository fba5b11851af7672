"""Tests for the column expression helpers."""

from datetime import timedelta, timezone
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from appvitals.functions import text
from appvitals.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    student_t_p_value,
)
from appvitals.functions.hashing import hash_bucket, in_hash_sample
from appvitals.functions.metrics import earliest_value, rounded_ctr_percent
from appvitals.functions.periods import (
    time_bucket,
    explode_range,
    timestamp_literal,
    truncate_to_period,
)
from tests.builders import to_datetime, day, make_dataframe
from tests.compare import rows


def values(spark, *columns):
    aliased_columns = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    return list(rows(spark.range(1).select(*aliased_columns))[0])


def test_ctr_rounds_ties_to_even_and_is_null_without_views(spark):
    counts_df = make_dataframe(
        spark, "likes int, views int", [(0, 5), (1, 32), (2, 0), (3, 32)]
    )
    assert rows(counts_df.select("likes", rounded_ctr_percent())) == [
        (0, 0.0),
        (1, 3.12),
        (2, None),
        (3, 9.38),
    ]


def test_earliest_value_breaks_time_ties_by_smallest_non_null_value(spark):
    df = make_dataframe(
        spark,
        "user int, time int, source string",
        [
            (1, 1, None),
            (1, 1, "b"),
            (1, 1, "c"),
            (1, 2, "a"),
            (2, 1, None),
            (2, 2, "a"),
        ],
    )
    assert rows(df.groupBy("user").agg(earliest_value("source", "time"))) == [
        (1, "b"),
        (2, None),
    ]


def test_time_buckets_are_left_closed_with_custom_origin(spark):
    times = ["2024-04-22 19:47:16.999999", "2024-04-22 19:47:17", "1969-12-31 23:59:59"]
    buckets = [
        time_bucket(
            timestamp_literal(to_datetime(time)),
            origin=to_datetime("2024-04-22 20:02:17"),
        )
        for time in times
    ]
    assert values(spark, *buckets) == [
        to_datetime("2024-04-22 19:32:17"),
        to_datetime("2024-04-22 19:47:17"),
        to_datetime("1969-12-31 23:47:17"),
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = to_datetime("2024-04-22 01:00").replace(
        tzinfo=timezone(timedelta(hours=3))
    )
    assert values(spark, timestamp_literal(aware_datetime)) == [
        to_datetime("2024-04-21 22:00")
    ]


def test_truncate_to_period(spark):
    periods = [
        truncate_to_period(F.lit(day("2024-03-03")), g)
        for g in ("day", "week", "month", "all")
    ]
    assert values(spark, *periods) == [
        day("2024-03-03"),
        day("2024-02-26"),
        day("2024-03-01"),
        None,
    ]
    with pytest.raises(ValueError, match="unknown grain"):
        truncate_to_period("event_date", "fortnight")


def test_explode_range_returns_no_rows_when_start_exceeds_end(spark):
    ranges_df = make_dataframe(spark, "first int, last int", [(1, 2), (9, 5)])
    assert rows(ranges_df.select(explode_range(F.col("first"), F.col("last")))) == [
        (1,),
        (2,),
    ]


def test_text_formatters(spark):
    assert values(
        spark,
        text.format_count(F.lit(1234567.0)),
        text.format_decimal(F.lit(1234.5)),
        text.format_percent(F.lit(3.1)),
        text.format_change(F.lit(0.25)),
        text.format_change(F.lit(None)),
        text.format_day_label(F.lit(day("2024-04-05"))),
    ) == ["1,234,567", "1234.50", "3.10%", "+25.00%", "n/a", " 5 Apr"]


def test_p_values_match_statistical_tables(spark):
    assert values(
        spark,
        student_t_p_value(F.lit(-2.228139), F.lit(10.0)),
        student_t_p_value(F.lit(1.959964), F.lit(1e9)),
        normal_p_value(F.lit(-1.959964)),
        chi_square_p_value(F.lit(3.841459)),
        student_t_p_value(F.lit(0.0), F.lit(3.5)),
    ) == pytest.approx([0.05, 0.05, 0.05, 0.05, 1], abs=1e-6)


def test_hash_bucketing_and_sampling_match_hashlib(spark):
    ids_df = spark.range(-50, 50).withColumn("salt", F.lit(7))
    columns = [
        hash_bucket(100, "salt", "id"),
        *[in_hash_sample(f, "salt", "id") for f in (0.3, 1)],
    ]
    for user, bucket, in_sample, in_full_sample in rows(ids_df.select("id", *columns)):
        hashed = int(md5(f"7:{user}".encode()).hexdigest()[:8], 16)
        assert (bucket, in_sample, in_full_sample) == (
            hashed % 100,
            hashed < 0.3 * 2**32,
            True,
        )
