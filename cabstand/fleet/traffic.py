"""Traffic speed metrics by weather and zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import month_start
from cabstand.functions.trips import PICKUP, first_matching_label, has_credible_duration
from cabstand.operators.asof import join_as_of


def aggregate_speeds_by_weather(
    trips: DataFrame,
    readings: DataFrame,
    max_age: timedelta = timedelta(hours=2),
    heavy_rain_mm: float = 2.5,
) -> DataFrame:
    """Aggregate duration, fare and speed by weather and time of day, with speed relative to dry weather.

    An as-of join matches each trip to the latest reading at or before its pickup. The weather is
    ``unknown`` if there is no reading within ``max_age`` or its precipitation is null.
    """
    trips_with_weather = join_as_of(
        trips.filter(has_credible_duration()),
        readings.select("reading_id", "observed_at", "precipitation_mm"),
        fact_time=PICKUP,
        entry_time="observed_at",
        tie_break="reading_id",
        max_age=max_age,
    )
    rain = F.col("precipitation_mm")
    weather = first_matching_label(
        {"unknown": rain.isNull(), "dry": rain <= 0, "light": rain < heavy_rain_mm},
        "heavy",
    )
    weather_stats = trips_with_weather.groupBy(
        weather.alias("weather"), "time_of_day"
    ).agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_duration_minutes").alias("avg_minutes"),
        F.avg("fare_amount").alias("avg_fare"),
        (F.sum("trip_distance") / F.sum("trip_duration_minutes") * 60).alias(
            "overall_mph"
        ),
    )
    dry_mph = F.max(F.when(F.col("weather") == "dry", F.col("overall_mph")))
    return weather_stats.withColumn(
        "speed_vs_dry",
        F.try_divide("overall_mph", dry_mph.over(Window.partitionBy("time_of_day"))),
    )


def daily_speed_sketches(trips: DataFrame, size: int = 800) -> DataFrame:
    """Build one KLL sketch of speeds per date and pickup zone (Karnin, Lang and Liberty, 2016).

    A sketch retains about ``3 * size`` values regardless of the trip count. At the default size,
    the rank error of its quantiles is below 0.4%, even after merging.
    """
    eligible_trips = trips.filter(has_credible_duration())
    return eligible_trips.groupBy("pickup_date", "pulocationid").agg(
        F.kll_sketch_agg_double("speed_mph", size).alias("speeds")
    )


def estimate_monthly_speed_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 speeds per month and zone by merging the daily sketches."""
    grouped = sketches.groupBy(
        month_start(F.col("pickup_date")).alias("month_start"), "pulocationid"
    )
    return grouped.agg(F.kll_merge_agg_double("speeds").alias("speeds")).select(
        "month_start",
        "pulocationid",
        F.kll_sketch_get_n_double("speeds").alias("trip_count"),
        *(
            F.kll_sketch_get_quantile_double("speeds", F.lit(percentile / 100)).alias(
                f"p{percentile}_mph"
            )
            for percentile in (10, 50, 90)
        ),
    )
