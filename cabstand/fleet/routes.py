"""Route volume and travel-time analytics. A route is a directed pair of non-null zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent
from cabstand.functions.clock import week_start
from cabstand.functions.trips import (
    DROPOFF,
    PICKUP,
    ROUTE,
    duration_seconds,
    has_credible_duration,
    has_route,
)
from cabstand.operators.pagerank import page_rank
from cabstand.operators.paths import shortest_paths
from cabstand.operators.quantiles import cumulative_counts, interpolated
from cabstand.runtime.scratch import materialize


def with_zone_detail(
    df: DataFrame, zones: DataFrame, zone_col: str, **lookup_cols: str
) -> DataFrame:
    """Left-join zone lookup columns, given as ``new_name="lookup column"``. Unmatched zones get null."""
    aliased_cols = (F.col(column).alias(name) for name, column in lookup_cols.items())
    return df.join(
        zones.select(F.col("locationid").alias(zone_col), *aliased_cols),
        zone_col,
        "left",
    )


def get_weekly_top_routes(
    trips: DataFrame, zones: DataFrame, count: int = 10
) -> DataFrame:
    """Return each week's top routes by trip count, with zone names, share of trips and overall speed."""
    weekly_stats = materialize(
        trips.filter(has_route())
        .groupBy(week_start(F.col("pickup_date")).alias("week_start"), *ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            (
                F.try_divide(F.sum("trip_distance"), F.sum("trip_duration_minutes"))
                * 60
            ).alias("overall_mph"),
        )
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("trip_count"), *ROUTE)
    top_routes = (
        weekly_stats.withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= count)
        .join(
            weekly_stats.groupBy("week_start").agg(
                F.sum("trip_count").alias("week_trips")
            ),
            "week_start",
        )
    )
    top_routes = with_zone_detail(
        top_routes, zones, "pulocationid", pickup_zone_name="zone_name"
    )
    top_routes = with_zone_detail(
        top_routes, zones, "dolocationid", dropoff_zone_name="zone_name"
    )
    return top_routes.select(
        "week_start",
        "route_rank",
        *ROUTE,
        "pickup_zone_name",
        "dropoff_zone_name",
        "trip_count",
        percent("trip_count", "week_trips").alias("trip_pct"),
        "overall_mph",
    )


def travel_times(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute exact p10, median and p95 travel times per route and time of day.

    ``slowdown`` is the ratio of the median to the route's median at its fastest time of day.
    """
    group_keys = (*ROUTE, "time_of_day")
    eligible_trips = trips.filter(has_route() & has_credible_duration())
    quantiles = (
        cumulative_counts(
            eligible_trips, group_keys, F.col("trip_duration_minutes"), few_values=True
        )
        .filter(F.col("group_rows") >= min_trips)
        .groupBy(*group_keys)
        .agg(
            F.sum("occurrences").alias("trip_count"),
            interpolated(0.1).alias("p10_minutes"),
            interpolated(0.5).alias("median_minutes"),
            interpolated(0.95).alias("p95_minutes"),
        )
    )
    min_median = F.min("median_minutes").over(Window.partitionBy(*ROUTE))
    return quantiles.withColumn("slowdown", F.col("median_minutes") / min_median)


def estimate_distinct_routes(trips: DataFrame, precision_bits: int = 16) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct route counts.

    The trips are reduced to one HyperLogLog sketch per date, with a standard error of 0.4% at the
    default precision. The windows merge those sketches, so they process only one row per date.
    """
    date_window = Window.orderBy(F.unix_date("pickup_date"))
    windows = {
        "routes_7d": date_window.rangeBetween(-6, Window.currentRow),
        "routes_to_date": date_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    route_key = F.shiftleft(F.col("pulocationid").cast("long"), 32).bitwiseOR(
        F.col("dolocationid").cast("long").bitwiseAND(0xFFFFFFFF)
    )
    return (
        trips.filter(has_route())
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(route_key, precision_bits).alias("routes"),
        )
        .select(
            "pickup_date",
            "trip_count",
            F.hll_sketch_estimate("routes").alias("routes_day"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg("routes", True).over(window)
                ).alias(name)
                for name, window in windows.items()
            ),
        )
    )


def fastest_paths(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute all-pairs shortest paths over regularly driven routes, weighted by median travel time."""
    eligible_trips = trips.filter(
        (F.col("pulocationid") != F.col("dolocationid")) & has_credible_duration()
    )
    seconds = duration_seconds(F.col(PICKUP), F.col(DROPOFF))
    edges = materialize(
        cumulative_counts(eligible_trips, ROUTE, seconds, few_values=True)
        .filter(F.col("group_rows") >= min_trips)
        .groupBy(
            F.col("pulocationid").alias("source"), F.col("dolocationid").alias("target")
        )
        .agg(interpolated(0.5).alias("cost"))
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_seconds"),
            ["source", "target"],
            "left",
        )
        .select(
            F.col("source").alias("from_zone"),
            F.col("target").alias("to_zone"),
            F.col("cost").alias("best_seconds"),
            F.col("hops").alias("legs"),
            "direct_seconds",
        )
    )


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank per time of day, with routes as edges weighted by trip count."""
    edges = (
        trips.filter(has_route())
        .groupBy(
            "time_of_day",
            F.col("pulocationid").alias("source"),
            F.col("dolocationid").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, "time_of_day").withColumnRenamed("node", "locationid")
