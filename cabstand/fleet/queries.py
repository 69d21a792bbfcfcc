"""Queries that build fleet-planning reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.fleet import revenue, routes, supply, traffic
from cabstand.plans.marts import SPEEDS
from cabstand.sources.datasets import read_weather, read_zones
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.validation import read_valid_trips


def top_routes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each week's most popular routes, with zone names, share of trips and overall speed."""
    trips = read_valid_trips(spark, data_dir)
    return routes.get_weekly_top_routes(trips, read_zones(spark, data_dir), count)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ETA lookup table of exact travel-time quantiles per route and time of day."""
    return routes.travel_times(read_valid_trips(spark, data_dir))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, over the trailing week and to date."""
    return routes.estimate_distinct_routes(read_valid_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path between each pair of zones connected by regularly driven routes."""
    return routes.fastest_paths(read_valid_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over passenger flows, per time of day."""
    return routes.compute_zone_pagerank(read_valid_trips(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly trips, revenue and airport traffic by zone, with subtotals and a grand total."""
    return revenue.build_monthly_rollup(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net inflow of cabs per zone, to show surpluses and deficits."""
    return supply.compute_net_flows(read_valid_trips(spark, data_dir))


def peak_cabs_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips and occupied time per hour, for fleet sizing."""
    return supply.compute_hourly_occupancy(read_valid_trips(spark, data_dir))


def fleet_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and store each day's minimum-cost moves of empty cabs, and report their count and total time."""
    trips = read_valid_trips(spark, data_dir)
    return supply.rebalance(
        Warehouse.scratch(spark), trips, routes.fastest_paths(trips)
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed, duration and fares by rain intensity and time of day."""
    trips = read_valid_trips(spark, data_dir)
    return traffic.aggregate_speeds_by_weather(trips, read_weather(spark, data_dir))


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a speed sketch per date and zone, then merge the sketches to estimate monthly quantiles."""
    sketches = SPEEDS.rebuild(
        Warehouse.scratch(spark), read_valid_trips(spark, data_dir)
    )
    return traffic.estimate_monthly_speed_quantiles(sketches)
