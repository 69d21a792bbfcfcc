"""Trip validation rules and derived columns for the fare job.

Validation is row-wise, so it works on both batch and streaming DataFrames and needs no shuffle.
Duplicates are retained. The demand job cleans differently, see :mod:`cabstand.trips.cleaning`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import trips as trip
from cabstand.functions.text import quoted
from cabstand.functions.trips import DROPOFF, PICKUP
from cabstand.operators.rules import (
    DROP,
    WARN,
    Rule,
    any_failed,
    apply_drop_rules,
    filter_by_action,
)
from cabstand.sources.datasets import read_trips

# Trip validation rules. Out-of-range tips and totals are counted as warnings but not dropped.
TRIP_RULES = (
    Rule("valid_trip_distance", "trip_distance > 0 AND trip_distance < 100", DROP),
    Rule("valid_fare", "fare_amount > 0 AND fare_amount < 500", DROP),
    Rule("valid_passenger_count", "passenger_count > 0 AND passenger_count <= 6", DROP),
    Rule("valid_timestamps", "tpep_pickup_datetime < tpep_dropoff_datetime", DROP),
    Rule("valid_trip_category", "trip_distance >= 0", DROP),
    Rule("valid_peak_hour_flag", "peak_hour_flag IN (0, 1)", DROP),
    Rule("valid_multi_passenger_flag", "multi_passenger_flag IN (0, 1)", DROP),
    Rule("reasonable_tip", "tip_amount >= 0 AND tip_amount < 100", WARN),
    Rule("reasonable_total", "total_amount > 0 AND total_amount < 1000", WARN),
)


def override_trip_rules(conditions: Mapping[str, str]) -> list[Rule]:
    """Return the trip rules with conditions overridden by rule name."""
    if unknown := conditions.keys() - {rule.name for rule in TRIP_RULES}:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return [
        replace(rule, condition=conditions.get(rule.name, rule.condition))
        for rule in TRIP_RULES
    ]


def drop_missing_vendor(raw: DataFrame) -> DataFrame:
    """Drop records with a null vendor before any rule is evaluated."""
    return raw.filter(F.col("vendorid").isNotNull())


def with_derived_columns(raw: DataFrame) -> DataFrame:
    """Add duration, speed, date parts, airport flags, trip category, and peak-hour and multi-passenger flags."""
    pickup = F.col(PICKUP)
    miles = F.col("trip_distance")
    minutes, hour = F.col("_minutes"), F.col("_hour")
    # Several columns branch on these two. Project them first so they are computed once per row.
    temp_columns = {
        "_minutes": trip.duration_minutes(pickup, F.col(DROPOFF)),
        "_hour": F.hour(pickup),
    }
    derived_columns = {
        "trip_duration_minutes": minutes,
        "speed_mph": trip.safe_speed_mph(miles, minutes),
        "pickup_hour": hour,
        "pickup_day_of_week": F.dayofweek(pickup),
        "pickup_date": F.to_date(pickup),
        "time_of_day": trip.time_of_day(hour),
        "is_airport_pickup": trip.is_airport(F.col("pulocationid")),
        "is_airport_dropoff": trip.is_airport(F.col("dolocationid")),
        "trip_category": trip.trip_category(miles),
        "peak_hour_flag": trip.flag(trip.is_peak_hour(hour)),
        "multi_passenger_flag": trip.flag(F.col("passenger_count") > 1),
    }
    return (
        raw.withColumns(temp_columns).withColumns(derived_columns).drop(*temp_columns)
    )


def prepare_trips_for_validation(raw: DataFrame) -> DataFrame:
    """Drop records without a vendor and add the derived columns that rules may reference."""
    return with_derived_columns(drop_missing_vendor(raw))


def is_valid(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Check whether :func:`valid_trips` would keep a record. Requires the derived columns; never null."""
    return F.col("vendorid").isNotNull() & ~any_failed(filter_by_action(rules, DROP))


def valid_trips(raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Return the records that pass every drop rule, with all source and derived columns."""
    return apply_drop_rules(prepare_trips_for_validation(raw), rules)


def partition_valid_trips_by_date(
    raw: DataFrame, rules: Sequence[Rule] = TRIP_RULES
) -> DataFrame:
    """Rebalance :func:`valid_trips` by pickup date for writing. Skewed partitions are split.

    Only the source columns and the date are shuffled. The rest are derived again after the shuffle.
    """
    valid_df = valid_trips(raw, rules)
    shuffle_columns = [
        name for name in valid_df.columns if name in {*raw.columns, "pickup_date"}
    ]
    rebalanced_df = valid_df.select(*map(quoted, shuffle_columns)).hint(
        "rebalance", "pickup_date"
    )
    return with_derived_columns(rebalanced_df).select(*map(quoted, valid_df.columns))


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips in a data directory and return the valid ones."""
    return valid_trips(read_trips(spark, data_dir))
