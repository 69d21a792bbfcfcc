from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabstand.functions import clock
from cabstand.functions.clock import Period, timestamp_ntz_literal


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_timestamp_arithmetic_ignores_dst_gap(spark):
    before = timestamp_ntz_literal(datetime(2024, 3, 10, 1, 50))
    after = timestamp_ntz_literal(datetime(2024, 3, 10, 3, 10))
    dst_gap_hour = clock.hour_number(F.lit(date(2024, 3, 10)), F.lit(2))
    assert evaluate(
        spark,
        clock.seconds_between(before, after),
        clock.epoch_seconds(after) - clock.epoch_seconds(before),
        clock.from_hour_number(dst_gap_hour),
    ) == (4800, 4800, datetime(2024, 3, 10, 2))


def test_epoch_seconds_rounds_down_before_and_after_epoch(spark):
    timestamps = (
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(1970, 1, 1, 0, 0, 1, 999_999),
    )
    assert evaluate(
        spark, *(clock.epoch_seconds(timestamp_ntz_literal(ts)) for ts in timestamps)
    ) == (-1, 1)


def test_weeks_start_on_monday(spark):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    week_starts = evaluate(
        spark, clock.week_start(F.lit(sunday)), clock.week_start(F.lit(monday))
    )
    assert week_starts == (date(2024, 1, 1), monday)


def test_period_bounds_are_inclusive():
    period = Period(date(1970, 1, 2), date(1970, 1, 3))
    assert (period.days, period.day_numbers, period.hour_numbers) == (
        2,
        range(1, 3),
        range(24, 72),
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
