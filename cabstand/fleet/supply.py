"""Cab supply: net flows per zone, hourly occupancy and rebalancing of empty cabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import sum_if
from cabstand.functions.clock import SECONDS_PER_HOUR, epoch_seconds, from_epoch_seconds
from cabstand.functions.trips import DROPOFF, PICKUP, has_credible_duration, has_route
from cabstand.operators.frames import explode_variants, spread
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.transport import plan_shipments
from cabstand.runtime.scratch import materialize
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

REBALANCING_PLAN = Table(
    "rebalancing_plan",
    "Empty cabs to move between zones after each day",
    key=("pickup_date", "from_zone", "to_zone"),
)


def _explode_trip_endpoints() -> Column:
    """Explode a trip into two rows of ``zone``, ``time`` and ``gain`` (-1 for pickup, +1 for dropoff)."""
    endpoints = {-1: ("pulocationid", PICKUP), 1: ("dolocationid", DROPOFF)}
    return explode_variants(
        "gain",
        {
            gain: [F.col(zone_col).alias("zone"), F.col(time_col).alias("time")]
            for gain, (zone_col, time_col) in endpoints.items()
        },
    )


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with the cumulative net inflow since midnight."""
    hourly_flows = (
        trips.filter(has_route())
        .select(_explode_trip_endpoints())
        .groupBy(
            F.col("zone").alias("locationid"),
            F.to_date("time").alias("date"),
            F.hour("time").alias("hour"),
        )
        .agg(
            F.count_if(F.col("gain") < 0).alias("pickups"),
            F.count_if(F.col("gain") > 0).alias("dropoffs"),
            F.sum("gain").alias("net_inflow"),
        )
    )
    daily_window = Window.partitionBy("locationid", "date").orderBy("hour")
    return hourly_flows.withColumn(
        "running_net", F.sum("net_inflow").over(daily_window)
    )


def compute_hourly_occupancy(trips: DataFrame) -> DataFrame:
    """Compute trips started, peak concurrency, time of the peak and occupied time per clock hour.

    A trip is active over the half-open interval [pickup, dropoff). It emits another +1 event at the
    start of each later hour it overlaps, so the sweep line can process each hour independently. An
    hour has at most 3,600 rows once the events are aggregated per second.
    """
    start = F.col("start")
    end = F.col("end")
    second = F.col("second")

    def floor_to_hour(seconds: Column) -> Column:
        return seconds - F.pmod(seconds, SECONDS_PER_HOUR)

    def make_event(event_time: Column, is_trip_start: Column) -> list[Column]:
        return [event_time.alias("second"), is_trip_start.alias("started")]

    hour = F.col("hour")
    events = {
        1: make_event(F.greatest(start, hour), start >= hour),
        -1: make_event(end, F.lit(False)),
    }
    deltas = (
        trips.filter(has_credible_duration())
        .select(
            epoch_seconds(F.col(PICKUP)).alias("start"),
            epoch_seconds(F.col(DROPOFF)).alias("end"),
        )
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    floor_to_hour(start),
                    floor_to_hour(end - 1),
                    F.lit(SECONDS_PER_HOUR),
                )
            ),
        )
        .select(hour, explode_variants("change", events))
        .filter(second < hour + SECONDS_PER_HOUR)
        .groupBy(hour, second)
        .agg(F.sum("change").alias("change"), F.count_if("started").alias("started"))
    )
    hour_window = Window.partitionBy(hour).orderBy(second)
    next_event_time = F.coalesce(
        F.lead(second).over(hour_window), hour + SECONDS_PER_HOUR
    )
    active_trips = F.col("under_way")
    return (
        deltas.withColumns(
            {"under_way": F.sum("change").over(hour_window), "until": next_event_time}
        )
        .groupBy(hour)
        .agg(
            from_epoch_seconds(hour).alias("hour_start"),
            F.sum("started").alias("trips_started"),
            F.max(active_trips).alias("peak_trips"),
            from_epoch_seconds(F.max_by(second, F.struct(active_trips, -second))).alias(
                "peak_at"
            ),
            F.sum(active_trips * (F.col("until") - second)).alias("occupied_seconds"),
        )
        .drop("hour")
    )


def compute_daily_balances(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and date, attributing both to the pickup date."""
    endpoints = trips.filter(has_route()).select(
        "pickup_date", _explode_trip_endpoints()
    )
    return endpoints.groupBy("pickup_date", "zone").agg(F.sum("gain").alias("balance"))


def plan_rebalancing(balances: DataFrame, paths: DataFrame) -> DataFrame:
    """Plan each date's cab moves from surplus to deficit zones as a min-cost max-flow problem.

    ``paths`` lists the allowed moves, with ``best_seconds`` as their cost. Dates are solved in parallel
    from their zone balances, so a plan's size does not depend on the number of trips.
    """
    balance, zone = F.col("balance"), F.col("zone")
    surpluses = balances.filter(balance > 0).select(
        "pickup_date", zone.alias("source"), balance.alias("supply")
    )
    deficits = balances.filter(balance < 0).select(
        "pickup_date", zone.alias("target"), (-balance).alias("demand")
    )
    path_costs = paths.select(
        F.col("from_zone").alias("source"),
        F.col("to_zone").alias("target"),
        F.col("best_seconds").alias("cost"),
    )
    candidate_moves = (
        spread(surpluses, "pickup_date")
        .join(broadcast_if_small(path_costs), "source")
        .join(broadcast_if_small(deficits), ["pickup_date", "target"])
    )
    return plan_shipments(candidate_moves, "pickup_date").select(
        "pickup_date",
        F.col("source").alias("from_zone"),
        F.col("target").alias("to_zone"),
        F.col("units").alias("cabs"),
        F.col("cost").alias("seconds_per_cab"),
    )


def plan_from_trips(trips: DataFrame, paths: DataFrame) -> DataFrame:
    """Run :func:`plan_rebalancing` on the daily balances of valid trips."""
    return plan_rebalancing(materialize(compute_daily_balances(trips)), paths)


def rebalance(warehouse: Warehouse, trips: DataFrame, paths: DataFrame) -> DataFrame:
    """Store the :func:`plan_rebalancing` output and return daily surplus cabs, moved cabs and total time."""
    balances = materialize(compute_daily_balances(trips))
    plan = warehouse.replace(REBALANCING_PLAN, plan_rebalancing(balances, paths))
    daily_moves = plan.groupBy("pickup_date").agg(
        F.sum("cabs").alias("moved_cabs"),
        F.sum(F.col("cabs") * F.col("seconds_per_cab")).alias("total_seconds"),
    )
    surplus = sum_if(F.col("balance") > 0, F.col("balance")).alias("surplus_cabs")
    return (
        balances.groupBy("pickup_date")
        .agg(surplus)
        .join(daily_moves, "pickup_date", "left")
        .fillna(0)
    )
