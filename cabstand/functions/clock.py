"""Wall-clock arithmetic that is independent of the session time zone.

Meters record local time without a time zone. ``date_trunc``, ``timestampdiff`` and Python datetime
literals all convert through the session time zone, which shifts timestamps near DST transitions.
These helpers avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends ({self.last}) before it starts ({self.first})"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def day_numbers(self) -> range:
        """The period's dates, as days since 1970-01-01."""
        start = (self.first - EPOCH).days
        return range(start, start + self.days)

    @property
    def hour_numbers(self) -> range:
        """The period's clock hours, as hours since the epoch (see :func:`hour_number`)."""
        return range(
            self.day_numbers.start * HOURS_PER_DAY,
            self.day_numbers.stop * HOURS_PER_DAY,
        )

    def contains(self, day: Column) -> Column:
        return day.between(F.lit(self.first), F.lit(self.last))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return _exact_seconds(start, end).cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # unix_timestamp rounds up for timestamps before 1970, so floor those explicitly.
    epoch = timestamp_ntz_literal(EPOCH)
    return F.when(
        timestamp < epoch, F.floor(_exact_seconds(epoch, timestamp)).cast("long")
    ).otherwise(F.unix_timestamp(timestamp))


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, timestamp_ntz_literal(EPOCH))


def hour_number(day: Column, hour: Column) -> Column:
    """Return clock hours since the epoch, counting 24 per day so consecutive hours differ by one."""
    return F.unix_date(day).cast("long") * HOURS_PER_DAY + hour


def from_hour_number(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, timestamp_ntz_literal(EPOCH))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
