"""Calendar, interaction and polynomial features, and a high-tip label, derived from each trip record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.trips import TIMES_OF_DAY, is_high_tip, is_weekend, season
from cabstand.operators.rules import WARN, Rule, ObservedBatch
from cabstand.runlog import quality_log
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

EXTENDED_FEATURES = Table(
    "silver_extended_features", "Further model inputs for each valid trip"
)

EXTENDED_RULES = (
    Rule("known_high_tip", "high_tip IS NOT NULL", WARN),
    Rule("known_calendar", "is_weekend IS NOT NULL AND season IS NOT NULL", WARN),
    Rule(
        "distance_in_one_time_of_day",
        "distance_morning + distance_afternoon + distance_evening + distance_night = trip_distance",
        WARN,
    ),
    Rule(
        "credible_duration_squared",
        "duration_squared > 0 AND duration_squared < 180 * 180",
        WARN,
    ),
)


def extended_columns() -> dict[str, Column]:
    """Return the extended feature expressions for valid trips, keyed by column name."""
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    return {
        "high_tip": is_high_tip(F.col("tip_amount")),
        "is_weekend": is_weekend(F.col("pickup_day_of_week")),
        "season": season(F.month("pickup_date")),
        **{
            f"distance_{time_of_day}": F.when(
                F.col("time_of_day") == time_of_day, miles
            ).otherwise(0.0)
            for time_of_day in TIMES_OF_DAY
        },
        "distance_squared": miles * miles,
        "duration_squared": minutes * minutes,
        "distance_times_duration": miles * minutes,
    }


def store_extended_features(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write the extended features keyed by ``trip_id``, and log data quality metrics from the same scan."""
    columns = extended_columns()
    observed_batch = ObservedBatch(trips.withColumns(columns), EXTENDED_RULES)
    stored_features = warehouse.replace(
        EXTENDED_FEATURES, observed_batch.rows.select("trip_id", *columns)
    )
    load_id = quality_log.build_load_id(warehouse, EXTENDED_FEATURES)
    quality_log.record_rule_report(
        warehouse, EXTENDED_FEATURES.name, observed_batch.report(), load_id
    )
    return stored_features
