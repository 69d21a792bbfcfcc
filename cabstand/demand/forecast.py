"""Forecast next week's hourly trip counts per zone, and derive surge prices from the forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics, sum_if
from cabstand.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    Period,
    from_hour_number,
    hour_number,
)
from cabstand.functions.trips import DROPOFF, PICKUP
from cabstand.operators.frames import explode_variants, union_by_name
from cabstand.operators.series import fill_gaps
from cabstand.runtime.scratch import materialize


def _apply_shrinkage(
    expected: Column, observed_total: Column, expected_total: Column, prior_trips: float
) -> Column:
    """Adjust a prior estimate towards the observed counts, giving larger samples more weight."""
    return expected * (observed_total + prior_trips) / (expected_total + prior_trips)


def forecast_week(
    hourly: DataFrame, history: Period, prior_trips: float = 10
) -> DataFrame:
    """Forecast the 168 hours after a history of whole weeks, for each zone with trips in that history.

    ``baseline_trips`` is the zone's mean at the same hour of the week, which is noisy in low-volume
    zones. ``forecast_trips`` scales the citywide weekly profile to the zone's volume, then adjusts it
    towards the zone's own hour-of-day counts, followed by its hour-of-week counts. Each step is a
    gamma-Poisson update, so high-volume zones converge to their own means. ``actual_trips`` is the
    observed count, if the input covers that hour. It is not used in the forecast.
    """
    weeks, extra_days = divmod(history.days, 7)
    if extra_days:
        raise ValueError("the history must be a whole number of weeks")
    forecast_start = history.hour_numbers.stop
    offset = hour_number(F.col("date"), F.col("hour")) - forecast_start
    count = F.col("trip_count")
    observed = F.col("seen")
    slot_counts = materialize(
        hourly.filter(
            Period(history.first, history.last + timedelta(weeks=1)).contains(
                F.col("date")
            )
        )
        .groupBy("pickup_zone", F.pmod(offset, HOURS_PER_WEEK).alias("slot"))
        .agg(
            sum_if(offset < 0, count).alias("seen"),
            sum_if(offset >= 0, count).alias("actual"),
        )
    )
    city_weekly_profile = slot_counts.groupBy("slot").agg(F.sum(observed).alias("city"))

    zone_window = Window.partitionBy("pickup_zone")
    hour_window = Window.partitionBy("pickup_zone", F.col("slot") % HOURS_PER_DAY)
    city_prior = F.col("by_city")
    zone_prior = F.col("by_rhythm")
    return (
        fill_gaps(slot_counts, ["pickup_zone"], "slot", range(HOURS_PER_WEEK))
        .join(F.broadcast(city_weekly_profile), "slot", "left")
        .fillna(0, ["seen", "actual", "city"])
        .withColumns(
            {
                "zone_total": F.sum(observed).over(zone_window),
                "city_total": F.sum("city").over(zone_window),
            }
        )
        .filter(F.col("zone_total") > 0)
        .withColumn(
            "by_city", F.col("zone_total") * (F.col("city") / F.col("city_total"))
        )
        .withColumn(
            "by_rhythm",
            _apply_shrinkage(
                city_prior,
                F.sum(observed).over(hour_window),
                F.sum(city_prior).over(hour_window),
                prior_trips,
            ),
        )
        .select(
            "pickup_zone",
            from_hour_number(F.col("slot") + forecast_start).alias("hour_start"),
            F.col("actual").alias("actual_trips"),
            (observed / weeks).alias("baseline_trips"),
            (
                _apply_shrinkage(zone_prior, observed, zone_prior, prior_trips) / weeks
            ).alias("forecast_trips"),
        )
    )


def backtest(hourly: DataFrame, period: Period, weeks: int = 4) -> DataFrame:
    """Compute forecast and baseline errors for each of the last ``weeks`` weeks of a whole-week period.

    Uses an expanding window: each week is forecast from all preceding weeks of the period.
    """
    hourly = materialize(hourly)
    methods = {
        name: [F.col(f"{name}_trips").alias("expected")]
        for name in ("forecast", "baseline")
    }

    def forecast_fold(weeks_back: int) -> DataFrame:
        history = Period(period.first, period.last - timedelta(weeks=weeks_back))
        week_start = F.lit(history.last + timedelta(days=1)).alias("week_start")
        return forecast_week(hourly, history).select(
            week_start, "actual_trips", explode_variants("method", methods)
        )

    return (
        union_by_name(map(forecast_fold, range(1, weeks + 1)))
        .groupBy("week_start", "method")
        .agg(
            *error_metrics(
                "expected", "actual_trips", "row_count", "rmse", "mae", "bias"
            )
        )
    )


def compute_surge_multipliers(
    demand: DataFrame,
    supply: DataFrame,
    history: Period,
    elasticity: float = 2.0,
    cruising_cabs: float = 1.0,
    max_multiplier: float = 2.5,
) -> DataFrame:
    """Compute a price multiplier for each zone and hour of the week after ``history``.

    Demand (pickups) and supply (freed cabs) are both forecast. ``cruising_cabs`` is added to each
    zone's supply so that fractional demand does not count as a shortage. Assuming a multiplier m scales
    demand by ``m ** -elasticity``, the result is the market-clearing multiplier, rounded down to a
    multiple of 0.05 and clamped between 1 and ``max_multiplier``. ``unserved_trips`` is the expected
    unmet demand at that price.
    """
    supply_forecast = forecast_week(supply, history).select(
        "pickup_zone", "hour_start", F.col("forecast_trips").alias("freed")
    )
    forecast_trips = F.col("forecast_trips")
    available_cabs = F.coalesce("freed", F.lit(0.0)) + cruising_cabs
    clearing_price = (
        F.floor((forecast_trips / available_cabs) ** (1 / elasticity) * 20) / 20
    )
    multiplier = F.least(F.greatest(clearing_price, F.lit(1.0)), F.lit(max_multiplier))
    return (
        forecast_week(demand, history)
        .join(supply_forecast, ["pickup_zone", "hour_start"], "left")
        .select(
            "pickup_zone",
            "hour_start",
            forecast_trips,
            available_cabs.alias("available_cabs"),
            multiplier.alias("price_multiplier"),
            F.greatest(
                forecast_trips / multiplier**elasticity - available_cabs, F.lit(0.0)
            ).alias("unserved_trips"),
        )
    )


def price_from_trips(
    clean_trips: DataFrame,
    history: Period,
    turnaround: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Run :func:`compute_surge_multipliers` on hourly demand and supply derived from trips.

    Each trip counts as demand at its pickup, and as supply ``turnaround`` after its dropoff.
    """
    columns_by_side = {
        "demand": [
            F.col(PICKUP).alias("time"),
            F.col("pulocationid").alias("pickup_zone"),
        ],
        "supply": [
            (F.col(DROPOFF) + turnaround).alias("time"),
            F.col("dolocationid").alias("pickup_zone"),
        ],
    }
    hourly = materialize(
        clean_trips.select(explode_variants("side", columns_by_side))
        .filter(F.col("pickup_zone").isNotNull())
        .groupBy(
            "side",
            F.to_date("time").alias("date"),
            F.hour("time").alias("hour"),
            "pickup_zone",
        )
        .agg(F.count("*").alias("trip_count"))
    )
    demand, supply = (hourly.filter(F.col("side") == side) for side in columns_by_side)
    return compute_surge_multipliers(demand, supply, history)
