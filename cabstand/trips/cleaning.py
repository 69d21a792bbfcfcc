"""Trip cleaning for the demand job: drop implausible records and deduplicate pickups.

Unlike :mod:`cabstand.trips.validation`, this sets no upper limits and requires no vendor, because an
incorrectly metered trip still represents demand. It does remove duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.defaults import YEAR_FILE_PATTERN
from cabstand.functions.text import matches_pattern, quoted
from cabstand.functions.trips import (
    DROPOFF,
    PICKUP,
    duration_minutes,
    get_record_number_columns,
    smoothed_speed,
)
from cabstand.operators.keys import first_per_key
from cabstand.operators.rules import WARN, Rule
from cabstand.sources.datasets import read_trips

# Records have no unique identifier, so this is the deduplication key. Distinct trips can share it.
PICKUP_KEY = (PICKUP, "pulocationid")

# Data quality checks reported on cleaned trips. Only the passenger limit can still fail after cleaning.
DEMAND_RULES = (
    Rule("valid_fare", "fare_amount > 0", WARN),
    Rule("valid_distance", "trip_distance > 0.1", WARN),
    Rule("valid_passengers", "passenger_count > 0 AND passenger_count <= 8", WARN),
    Rule("valid_timestamp", "tpep_pickup_datetime < tpep_dropoff_datetime", WARN),
)


def is_plausible(min_miles: float = 0.1) -> Column:
    """Check that passenger count, fare and duration are positive and distance exceeds ``min_miles``."""
    return (
        (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > min_miles)
        & (F.col("fare_amount") > 0)
        & (F.col(PICKUP) < F.col(DROPOFF))
    )


def source_file_matches(pattern: str) -> Column:
    """Check whether the record's source file name matches the pattern."""
    return matches_pattern(F.col("source_file"), pattern)


def deduplicate_pickups(trips: DataFrame) -> DataFrame:
    """Keep the record with the lowest ``trip_id`` per pickup time and zone, so results are deterministic.

    If that column is missing, the remaining columns break ties.
    """
    return first_per_key(
        trips,
        PICKUP_KEY,
        get_record_number_columns(trips) or list(map(quoted, trips.columns)),
    )


def clean(raw: DataFrame) -> DataFrame:
    """Return one plausible record per pickup, with all its columns plus duration and smoothed speed."""
    minutes = duration_minutes(F.col(PICKUP), F.col(DROPOFF))
    return deduplicate_pickups(raw.filter(is_plausible())).withColumns(
        {
            "trip_duration_minutes": minutes,
            "speed_mph": smoothed_speed(F.col("trip_distance"), minutes),
        }
    )


def zone_hour_columns() -> list[Column]:
    """Return the grouping columns for demand: ``date``, ``hour`` and ``pickup_zone``."""
    return [
        F.to_date(PICKUP).alias("date"),
        F.hour(PICKUP).alias("hour"),
        F.col("pulocationid").alias("pickup_zone"),
    ]


def aggregate_hourly_demand(clean_trips: DataFrame) -> DataFrame:
    """Compute trip count and mean fare, distance and passengers per zone and hour, omitting empty hours."""
    return clean_trips.groupBy(*zone_hour_columns()).agg(
        F.count("*").alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def count_hourly_pickups(raw: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_hourly_demand`'s ``trip_count`` from raw records, shuffling only the key."""
    pickups = raw.filter(is_plausible()).select(*PICKUP_KEY).distinct()
    return pickups.groupBy(*zone_hour_columns()).agg(F.count("*").alias("trip_count"))


def read_year_trips(
    spark: SparkSession, data_dir: str, pattern: str = YEAR_FILE_PATTERN
) -> DataFrame:
    """Read the raw trips in a data directory whose source file matches the year's pattern."""
    return read_trips(spark, data_dir).filter(source_file_matches(pattern))


def read_clean_trips(
    spark: SparkSession, data_dir: str, pattern: str = YEAR_FILE_PATTERN
) -> DataFrame:
    """Read and clean the raw trips in a data directory."""
    return clean(read_year_trips(spark, data_dir, pattern))


def read_zone_demand(
    spark: SparkSession, data_dir: str, pattern: str = YEAR_FILE_PATTERN
) -> DataFrame:
    """Return hourly pickup counts for a data directory, excluding null pickup zones."""
    trips_with_zone = read_year_trips(spark, data_dir, pattern).filter(
        F.col("pulocationid").isNotNull()
    )
    return count_hourly_pickups(trips_with_zone)
