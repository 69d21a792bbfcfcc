"""Data marts: aggregates of valid trips, partitioned by pickup date.

Every mart includes the pickup date in its key, so each partition can be recomputed independently and
exactly, including distinct counts and thresholds that cannot be maintained as running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.fleet.traffic import daily_speed_sketches
from cabstand.functions.aggregates import percent
from cabstand.functions.trips import ROUTE, paid_by
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

MIN_ROUTE_TRIPS = 5


def _means(**columns: str) -> list[Column]:
    return [F.avg(column).alias(name) for name, column in columns.items()]


def counts_and_percentages(**conditions: Column) -> list[Column]:
    """Return ``NAME_count``, then ``NAME_pct`` aggregates for the conditions. Null counts as false."""
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return [
        *(count.alias(f"{name}_count") for name, count in counts.items()),
        *(
            percent(count, F.count("*")).alias(f"{name}_pct")
            for name, count in counts.items()
        ),
    ]


def zone_coverage() -> list[Column]:
    """Return exact distinct counts of non-null pickup and dropoff zones."""
    return [
        F.count_distinct("pulocationid").alias("unique_pickup_locations"),
        F.count_distinct("dolocationid").alias("unique_dropoff_locations"),
    ]


def by_zone_and_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, averages, revenue and airport shares by pickup zone and hour."""
    return trips.groupBy("pickup_date", "pickup_hour", "pulocationid").agg(
        F.count("*").alias("trip_count"),
        *_means(
            avg_trip_distance="trip_distance",
            avg_trip_duration="trip_duration_minutes",
            avg_fare_amount="fare_amount",
            avg_total_amount="total_amount",
            avg_speed_mph="speed_mph",
            avg_passenger_count="passenger_count",
        ),
        F.sum("total_amount").alias("total_revenue"),
        *counts_and_percentages(
            airport_pickup=F.col("is_airport_pickup"),
            airport_dropoff=F.col("is_airport_dropoff"),
        ),
    )


def by_time_of_day(trips: DataFrame) -> DataFrame:
    """Aggregate demand, revenue, zone coverage and payment mix by date and time of day.

    The night bucket covers both the early and late hours of the same calendar date.
    """
    return trips.groupBy("pickup_date", "pickup_day_of_week", "time_of_day").agg(
        F.count("*").alias("trip_count"),
        *_means(
            avg_trip_distance="trip_distance",
            avg_trip_duration="trip_duration_minutes",
            avg_fare_amount="fare_amount",
            avg_tip_amount="tip_amount",
            avg_speed_mph="speed_mph",
        ),
        F.sum("total_amount").alias("total_revenue"),
        *zone_coverage(),
        *counts_and_percentages(credit_card=paid_by("credit"), cash=paid_by("cash")),
    )


def by_route(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Aggregate daily distance, duration, fare and speed for directed routes with at least ``min_trips``."""
    routes = trips.groupBy("pickup_date", *ROUTE).agg(
        F.count("*").alias("route_trip_count"),
        *_means(
            avg_route_distance="trip_distance",
            avg_route_duration="trip_duration_minutes",
            avg_route_fare="fare_amount",
            avg_route_speed="speed_mph",
        ),
        F.min("trip_duration_minutes").alias("min_route_duration"),
        F.max("trip_duration_minutes").alias("max_route_duration"),
    )
    return routes.filter(F.col("route_trip_count") >= min_trips)


def by_payment_and_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, revenue and mean fare by payment type and hour, including unknown types."""
    return trips.groupBy("pickup_date", "pickup_hour", "payment_type").agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare_amount"),
    )


@dataclass(frozen=True)
class Mart:
    """A materialized aggregate of valid trips, with one row per pickup date and ``key``."""

    name: str
    comment: str
    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]

    @property
    def table(self) -> Table:
        return Table(
            self.name, self.comment, partition_by=("pickup_date",), summary=True
        )

    def rebuild(self, warehouse: Warehouse, trips: DataFrame) -> DataFrame:
        """Overwrite the entire mart and return the stored table."""
        return warehouse.replace(self.table, self.aggregate(trips))

    def refresh(
        self, warehouse: Warehouse, trips: DataFrame, dates: Sequence[date]
    ) -> None:
        """Recompute the partitions for ``dates`` from all their trips, leaving other partitions untouched."""
        partition_trips = trips.filter(F.col("pickup_date").isin(list(dates)))
        warehouse.replace_partitions(self.table, self.aggregate(partition_trips))


ZONE_HOURS = Mart(
    "gold_hourly_location_metrics",
    "Trips, revenue, averages and airport shares per pickup zone and hour",
    by_zone_and_hour,
    key=("pickup_hour", "pulocationid"),
)
TIME_PATTERNS = Mart(
    "gold_daily_time_patterns",
    "Demand, revenue, zone coverage and payment mix per date and time of day",
    by_time_of_day,
    key=("time_of_day",),
)
ROUTES = Mart(
    "gold_location_pair_metrics",
    "Distance, time, fare and speed per day and regularly served route",
    by_route,
    key=ROUTE,
)
PAYMENTS = Mart(
    "gold_hourly_revenue_by_payment",
    "Trips, revenue and mean fare per hour and payment type",
    by_payment_and_hour,
    key=("pickup_hour", "payment_type"),
)
SPEEDS = Mart(
    "gold_daily_speed_sketches",
    "A mergeable summary of trip speeds per date and pickup zone",
    daily_speed_sketches,
    key=("pulocationid",),
)
CORE_MARTS = (ZONE_HOURS, TIME_PATTERNS, ROUTES)
