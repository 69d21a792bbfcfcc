"""Demand seasonality, lag features and surge detection per zone.

All functions take hourly demand: ``date``, ``hour``, ``pickup_zone`` and ``trip_count``. Trips are
aggregated before any window function runs, so even the busiest zone's window partition has at most
one row per hour.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    Period,
    from_hour_number,
    hour_number,
)
from cabstand.operators.series import fill_gaps


def build_hourly_series(hourly: DataFrame, period: Period) -> DataFrame:
    """Build a zero-filled hourly series over the period for each zone with trips in that period."""
    indexed_counts = hourly.filter(period.contains(F.col("date"))).select(
        "pickup_zone",
        hour_number(F.col("date"), F.col("hour")).alias("number"),
        "trip_count",
    )
    return fill_gaps(
        indexed_counts, ["pickup_zone"], "number", period.hour_numbers
    ).select(
        "pickup_zone",
        from_hour_number(F.col("number")).alias("hour_start"),
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
    )


def with_lags(series: DataFrame) -> DataFrame:
    """Add lags and rolling statistics to :func:`build_hourly_series` output, using only prior hours."""
    zone_window = Window.partitionBy("pickup_zone").orderBy("hour_start")
    prev_24h_window = zone_window.rowsBetween(-HOURS_PER_DAY, -1)
    lags = (1, HOURS_PER_DAY, HOURS_PER_WEEK)
    # Sliding frames are rescanned per row, so combining seven daily maxima costs a fifth of a weekly frame.
    daily_maxima = (
        F.lag("day_max", hours).over(zone_window)
        for hours in range(0, HOURS_PER_WEEK, HOURS_PER_DAY)
    )
    return (
        series.withColumns(
            {
                **{
                    f"lag_{hours}h": F.lag("trip_count", hours).over(zone_window)
                    for hours in lags
                },
                "mean_prev_24h": F.avg("trip_count").over(prev_24h_window),
                "day_max": F.max("trip_count").over(prev_24h_window),
            }
        )
        .withColumn("max_prev_168h", F.greatest(*daily_maxima))
        .drop("day_max")
    )


def build_weekly_profile(series: DataFrame) -> DataFrame:
    """Aggregate :func:`build_hourly_series` output by zone, day of week and hour.

    ``seasonal_index`` is each group's mean demand relative to the zone's overall mean.
    """
    slot_stats = series.groupBy(
        "pickup_zone",
        F.dayofweek("hour_start").alias("day_of_week"),
        F.hour("hour_start").alias("hour"),
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        F.avg("trip_count").alias("mean_trips"),
        F.min("trip_count").alias("min_trips"),
        F.max("trip_count").alias("max_trips"),
        F.count("*").alias("hours"),
    )
    zone_window = Window.partitionBy("pickup_zone")
    zone_mean = F.sum("trip_count").over(zone_window) / F.sum("hours").over(zone_window)
    return slot_stats.withColumn(
        "seasonal_index", F.col("mean_trips") / zone_mean
    ).drop("hours")


def detect_surges(
    hourly: DataFrame,
    history_start: date,
    weeks: int = 4,
    factor: float = 3,
    min_trips: int = 5,
) -> DataFrame:
    """Return zone-hours with at least ``factor`` times the mean trips of the same hour in prior weeks.

    Data is assumed complete from ``history_start`` onward. A date is only evaluated once it has
    ``weeks`` weeks of history, in which missing hours count as zero trips.
    """
    count = F.col("trip_count")
    baseline = F.col("usual_trips")
    prior_weeks_window = (
        Window.partitionBy("pickup_zone", "hour", F.dayofweek("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7 * weeks, -7)
    )
    earlier_trips = F.coalesce(F.sum(count).over(prior_weeks_window), F.lit(0))
    has_full_history = F.col("date") >= F.lit(history_start + timedelta(weeks=weeks))
    return (
        hourly.select(
            "pickup_zone",
            "date",
            "hour",
            count,
            (earlier_trips / weeks).alias("usual_trips"),
        )
        .filter(has_full_history & (count >= min_trips) & (count >= baseline * factor))
        .withColumn("surge_ratio", F.try_divide(count, baseline))
    )
