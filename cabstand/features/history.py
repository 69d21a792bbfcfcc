"""Point-in-time route and zone features, as of each trip's pickup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.demand.statistics import compute_statistics_by_date
from cabstand.functions.clock import Period, hour_number
from cabstand.functions.trips import (
    DROPOFF,
    PICKUP,
    ROUTE,
    duration_seconds,
    has_credible_duration,
    has_route,
    round_to_cents,
)
from cabstand.operators.frames import explode_variants
from cabstand.operators.joins import join_lookup
from cabstand.operators.running import bucketed_totals
from cabstand.runtime.scratch import materialize


def compute_route_history(
    trips: DataFrame, lookback: timedelta = timedelta(days=28)
) -> DataFrame:
    """For each valid trip, compute the count, mean minutes and mean fare of recent trips on its route.

    Recent trips have a plausible duration and ended strictly before the pickup, at most
    ``lookback`` earlier. A trip with an unknown zone has no history.

    Running totals avoid a self-join: each trip is added to its route's totals at dropoff and
    subtracted ``lookback`` later, and each pickup reads the totals at that time. Routes are bucketed
    by hour, which limits skew by spreading a busy route across many tasks.
    """
    # Whole cents add and subtract exactly, so floating-point error only affects the sub-cent remainder.
    cents = round_to_cents(F.col("fare_amount"))
    measures = {
        "seconds": duration_seconds(F.col(PICKUP), F.col(DROPOFF)),
        "cents": cents,
        "rest": F.col("fare_amount") - cents / 100,
    }
    end_time, sign = F.col("ended"), F.col("step")
    event_times = {0: F.col(PICKUP), 1: end_time, -1: end_time + F.lit(lookback)}
    events = (
        trips.withColumns(measures)
        .withColumn(
            "ended", F.when(has_route() & has_credible_duration(), F.col(DROPOFF))
        )
        .select(
            "*",
            explode_variants(
                "step", {key: [time.alias("time")] for key, time in event_times.items()}
            ),
        )
        .filter(F.col("time").isNotNull())
        .select("trip_id", *ROUTE, *measures, "step", "time")
    )
    deltas = {
        "history_trips": sign,
        **{f"history_{name}": sign * F.col(name) for name in measures},
    }
    hour_bucket = hour_number(F.to_date("time"), F.hour("time"))
    running_totals = bucketed_totals(
        events, ROUTE, hour_bucket, ["time", sign != 0], deltas
    )
    count = F.col("history_trips")
    total_fare = F.col("history_cents") / 100 + F.col("history_rest")
    return running_totals.filter(sign == 0).select(
        "trip_id",
        *ROUTE,
        count,
        F.try_divide(F.col("history_seconds") / 60, count).alias("history_avg_minutes"),
        F.try_divide(total_fare, count).alias("history_avg_fare"),
    )


def with_zone_demand(
    model_rows: DataFrame, hourly: DataFrame, period: Period
) -> DataFrame:
    """Enrich model rows with their pickup zone's previous-hour demand and previous-day features.

    Features cover the dates in ``period``, and later trips use those of its last date. A zone has
    features for every date from its first trip onward, so the lookup is a plain equi-join.
    """
    hourly = materialize(hourly)
    zone = F.col("pickup_zone").alias("pulocationid")
    features = compute_statistics_by_date(hourly, period).select(
        zone,
        "as_of",
        F.col("as_of").alias("feature_date"),
        "demand_mean",
        "demand_last_7d_avg",
    )
    next_hour = hour_number(F.col("date"), F.col("hour")) + 1
    lagged_counts = hourly.select(zone, next_hour.alias("hour_number"), "trip_count")
    with_join_keys = model_rows.withColumns(
        {
            "as_of": F.least(F.date_sub("pickup_date", 1), F.lit(period.last)),
            "hour_number": hour_number(F.col("pickup_date"), F.col("pickup_hour")),
        }
    )
    enriched = join_lookup(with_join_keys, features, ["pulocationid", "as_of"])
    enriched = join_lookup(enriched, lagged_counts, ["pulocationid", "hour_number"])
    prev_hour_trips = F.when(
        F.col("pulocationid").isNotNull(), F.coalesce("trip_count", F.lit(0))
    )
    return enriched.withColumn("prev_hour_trips", prev_hour_trips).drop(
        "as_of", "hour_number", "trip_count"
    )
