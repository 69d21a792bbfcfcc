"""Revenue by location and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.fleet.routes import with_zone_detail
from cabstand.functions.clock import month_start
from cabstand.functions.trips import first_matching_label


def build_monthly_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by month, borough and pickup zone, with subtotals and a grand total.

    ``grain`` is the aggregation level, which distinguishes subtotal nulls from an unknown zone or borough.
    Trips are pre-aggregated by month and zone before the join and rollup.
    """
    measures = {
        "trip_count": F.count("*"),
        "airport_trips": F.count_if(
            F.col("is_airport_pickup") | F.col("is_airport_dropoff")
        ),
        "total_revenue": F.sum("total_amount"),
    }
    zone_totals = trips.groupBy(
        month_start(F.col("pickup_date")).alias("month_start"), "pulocationid"
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    levels = {"month": "month_start", "borough": "borough", "zone": "pulocationid"}
    grain_conditions = {
        name: F.grouping(column) == 0 for name, column in reversed(levels.items())
    }
    return (
        with_zone_detail(zone_totals, zones, "pulocationid", borough="borough")
        .rollup(*levels.values())
        .agg(
            first_matching_label(grain_conditions, "total").alias("grain"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("grain", *levels.values(), *measures)
    )
