"""Current and point-in-time demand features per zone.

All functions take hourly demand: ``date``, ``hour``, ``pickup_zone`` and ``trip_count``. Hours
without trips have no row, so the statistics describe a zone's active hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import Period
from cabstand.operators.series import fill_gaps
from cabstand.sources.catalog import Table

RECENT_DAYS = 7
FEATURE_HISTORY = Table(
    "demand_features_history",
    "Each zone's demand features as they stood on each date",
    key=("pickup_zone", "as_of"),
)


def _filter_known_zones(hourly: DataFrame) -> DataFrame:
    return hourly.filter(F.col("pickup_zone").isNotNull())


def compute_zone_statistics(
    hourly: DataFrame, as_of: Column, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute the mean and standard deviation of each zone's counts, plus the recent maximum and mean.

    The recent window starts ``recent_days`` before ``as_of`` and has no upper bound.
    """
    recent_count = F.when(
        F.col("date") >= F.date_sub(as_of, recent_days), F.col("trip_count")
    )
    return (
        _filter_known_zones(hourly)
        .groupBy("pickup_zone")
        .agg(
            F.avg("trip_count").alias("demand_mean"),
            F.stddev_samp("trip_count").alias("demand_std"),
            F.max(recent_count).alias("demand_last_7d_max"),
            F.avg(recent_count).alias("demand_last_7d_avg"),
        )
    )


def compute_statistics_by_date(
    hourly: DataFrame, period: Period, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute zone statistics as of each date in a period, using the period's counts up to that date.

    A zone has a row for every date from its first trip onward. Running totals of daily aggregates
    keep the cost linear, rather than quadratic, in the length of the period.
    """
    count = F.col("trip_count")
    daily = (
        _filter_known_zones(hourly)
        .filter(period.contains(F.col("date")))
        .groupBy("pickup_zone", F.unix_date("date").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(count).alias("trips"),
            F.sum(count.cast("decimal(18, 0)") * count).alias("squares"),
            F.max(count).alias("peak"),
        )
    )
    zone_window = Window.partitionBy("pickup_zone").orderBy("day")
    cumulative_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    recent_window = zone_window.rowsBetween(-recent_days, Window.currentRow)
    hours, trips, sum_squares = (
        F.sum(name).over(cumulative_window) for name in ("hours", "trips", "squares")
    )
    # Integer-valued decimals keep this subtraction exact, avoiding catastrophic cancellation.
    variance_numerator = (
        sum_squares * hours - trips.cast("decimal(18, 0)") * trips
    ).cast("double")
    return (
        fill_gaps(daily, ["pickup_zone"], "day", period.day_numbers)
        .select(
            "pickup_zone",
            F.date_from_unix_date("day").alias("as_of"),
            (trips / hours).alias("demand_mean"),
            F.sqrt(F.try_divide(variance_numerator, hours * (hours - 1))).alias(
                "demand_std"
            ),
            F.max("peak").over(recent_window).alias("demand_last_7d_max"),
            (
                F.sum("trips").over(recent_window) / F.sum("hours").over(recent_window)
            ).alias("demand_last_7d_avg"),
        )
        .filter(F.col("demand_mean").isNotNull())
    )
