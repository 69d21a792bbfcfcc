"""Row-level expressions and predicates for trip records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import epoch_seconds

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")

# Domain constants. Hour and month ranges are inclusive.
AIRPORT_ZONES = (1, 132, 138)
PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)
DAYTIME_HOURS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 21)}
TIMES_OF_DAY = (*DAYTIME_HOURS, "night")
CATEGORY_DISTANCE_THRESHOLDS = {"court": 2, "moyen": 10}
PAYMENT_CODES = {"credit": (1,), "cash": (2,), "other": (3, 4, 5)}
METER_RATE_CODE = 1
SEASON_MONTHS = {"spring": (3, 5), "summer": (6, 8), "autumn": (9, 11)}
WEEKEND_DAYS = (1, 7)
MAX_TRIP_MINUTES = 180
HIGH_TIP_THRESHOLD = 5


def get_record_number_columns(trips: DataFrame) -> list[str]:
    """Return the record ID column added by the landing step, or an empty list for raw meter files."""
    return ["trip_id"] if "trip_id" in trips.columns else []


def first_matching_label(cases: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions count as false."""
    label = F.lit(default)
    for name, condition in reversed(cases.items()):
        label = F.when(condition, name).otherwise(label)
    return label


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Compute trip duration, truncating both timestamps to whole seconds first to match the meter."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    return duration_seconds(pickup, dropoff) / 60


def round_to_cents(amount: Column) -> Column:
    """Convert a monetary amount to whole cents, rounding halves up."""
    return F.floor(amount * 100 + 0.5)


def safe_speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the speed in mph, or 0 if the duration is null or not positive."""
    return F.when(minutes > 0, miles / minutes * 60).otherwise(0.0)


def smoothed_speed(
    miles: Column, minutes: Column, smoothing_hours: float = 0.1
) -> Column:
    """Compute mph with ``smoothing_hours`` added to the duration, to avoid extreme speeds on short trips."""
    return F.try_divide(miles, minutes / 60 + smoothing_hours)


def time_of_day(
    hour: Column, hour_ranges: Mapping[str, tuple[int, int]] = DAYTIME_HOURS
) -> Column:
    """Bucket an hour by time of day. Nulls and hours outside the named ranges map to ``night``."""
    return first_matching_label(
        {name: hour.between(*bounds) for name, bounds in hour_ranges.items()}, "night"
    )


def trip_category(
    miles: Column, thresholds: Mapping[str, float] = CATEGORY_DISTANCE_THRESHOLDS
) -> Column:
    """Bucket a trip by distance. Nulls and distances at or above every threshold map to ``long``."""
    return first_matching_label(
        {name: miles < limit for name, limit in thresholds.items()}, "long"
    )


def season(month: Column) -> Column:
    month_ranges = SEASON_MONTHS.items()
    return first_matching_label(
        {name: month.between(*bounds) for name, bounds in month_ranges}, "winter"
    )


def is_airport(zone: Column, airports: Sequence[int] = AIRPORT_ZONES) -> Column:
    """Check whether a zone is an airport. Returns null for a null zone."""
    return zone.isin(*airports)


def is_peak_hour(hour: Column, peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    return hour.isin(*peak_hours)


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week.isin(*WEEKEND_DAYS)


def is_high_tip(tip: Column, threshold: float = HIGH_TIP_THRESHOLD) -> Column:
    return tip > threshold


def paid_by(method: str) -> Column:
    """Check whether the trip used the given payment method: ``credit``, ``cash`` or ``other``."""
    return F.col("payment_type").isin(*PAYMENT_CODES[method])


def has_route() -> Column:
    """Check that the pickup and dropoff zones are both non-null."""
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def has_credible_duration(max_minutes: float = MAX_TRIP_MINUTES) -> Column:
    """Check that the duration is positive and below ``max_minutes``, which excludes meters left running."""
    minutes = F.col("trip_duration_minutes")
    return (minutes > 0) & (minutes < max_minutes)
