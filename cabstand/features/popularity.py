"""Zone and route popularity features, computed from the training split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.trips import ROUTE, has_route
from cabstand.models.dataset import training_side
from cabstand.operators.joins import join_lookup
from cabstand.operators.running import running_totals
from cabstand.runtime.scratch import materialize


def _with_route_rank(route_counts: DataFrame) -> DataFrame:
    """Add ``route_rank``: 1 plus the number of busier routes. Only the distinct counts are sorted."""
    tie_counts = route_counts.groupBy("route_trips").agg(F.count("*").alias("tied"))
    cumulative = running_totals(
        tie_counts, [], [F.desc("route_trips")], {"at_least_as_busy": F.col("tied")}
    )
    rank = F.col("at_least_as_busy") - F.col("tied") + 1
    return route_counts.join(
        cumulative.select("route_trips", rank.alias("route_rank")), "route_trips"
    )


def with_popularity(df: DataFrame) -> DataFrame:
    """Frequency-encode each model row's pickup zone, dropoff zone and route.

    Frequencies use training rows only, to avoid leakage. Unseen values score 0; a null zone gives null.
    """
    route_counts = materialize(
        training_side(df).groupBy(*ROUTE).agg(F.count("*").alias("route_trips"))
    )
    training_count = route_counts.agg(F.sum("route_trips")).first()[0]

    def frequency(count_col: str, is_known: Column) -> Column:
        return F.when(
            is_known,
            F.coalesce(count_col, F.lit(0)) / F.lit(training_count).cast("double"),
        )

    for zone_col, count_col in zip(ROUTE, ("pickup_trips", "dropoff_trips")):
        df = join_lookup(
            df,
            route_counts.groupBy(zone_col).agg(F.sum("route_trips").alias(count_col)),
            [zone_col],
        )
    return (
        join_lookup(df, _with_route_rank(route_counts.filter(has_route())), ROUTE)
        .withColumns(
            {
                "pickup_popularity": frequency(
                    "pickup_trips", F.col("pulocationid").isNotNull()
                ),
                "dropoff_popularity": frequency(
                    "dropoff_trips", F.col("dolocationid").isNotNull()
                ),
                "route_popularity": frequency("route_trips", has_route()),
            }
        )
        .drop("pickup_trips", "dropoff_trips", "route_trips")
    )
