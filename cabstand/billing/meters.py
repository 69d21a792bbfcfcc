"""Monitor metered fares for vendor overcharging and tariff changes.

A trip's price level is its fare as a percentage of the list price for its distance and duration.
Groups of trips are compared by median price level, which is robust to a few mistyped fares.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent
from cabstand.functions.trips import METER_RATE_CODE, has_credible_duration
from cabstand.models.formula import ORIGINAL_WEIGHTS, Weights, predict
from cabstand.operators.quantiles import cumulative_counts, nearest_rank

LIST_PRICE: Weights = {
    term: ORIGINAL_WEIGHTS[term] for term in ("intercept", "per_mile", "per_minute")
}


def compute_price_levels(
    trips: DataFrame, keys: Sequence[str], min_trips: int
) -> DataFrame:
    """Return ``trip_count`` and exact median ``price_level`` for groups with enough metered trips."""
    metered_trips = trips.filter(
        (F.col("ratecodeid") == METER_RATE_CODE) & has_credible_duration()
    )
    # The cap on valid fares limits cardinality to under 170,000 distinct values (tenths of a percent).
    level_tenths = F.floor(F.col("fare_amount") / predict(LIST_PRICE) * 1000 + 0.5)
    return (
        cumulative_counts(metered_trips, keys, level_tenths, few_values=True)
        .filter(F.col("group_rows") >= min_trips)
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("trip_count"),
            (nearest_rank(Fraction(1, 2)) / 10).alias("price_level"),
        )
    )


def vendor_markups(
    trips: DataFrame, min_trips: int = 10, tolerated_pct: float = 10
) -> DataFrame:
    """Compute each vendor's markup over the cheapest vendor on the same date.

    All vendors share one tariff, so a tariff change does not trigger an alert.
    """
    min_price_level = F.min("price_level").over(Window.partitionBy("pickup_date"))
    return (
        compute_price_levels(trips, ["pickup_date", "vendorid"], min_trips)
        .withColumn(
            "markup_pct",
            percent(F.col("price_level") - min_price_level, min_price_level),
        )
        .withColumn(
            "alert", F.coalesce(F.col("markup_pct") > tolerated_pct, F.lit(False))
        )
    )


def detect_tariff_changes(
    trips: DataFrame, days: int = 7, min_trips: int = 10, min_pct: float = 2
) -> DataFrame:
    """Compute the price level change at each date with ``days`` days of prices on either side.

    ``is_tariff_change`` flags a sustained level shift: within the window, a gap of more than
    ``min_pct`` separates all levels from this date onward from all earlier ones. Single-day outliers
    and dates adjacent to a shift are not flagged.
    """
    level = F.col("price_level")
    offset = F.col("offset")
    before = F.when(offset < 0, level)
    after = F.when(offset >= 0, level)
    gap = F.greatest(F.min(after) - F.max(before), F.min(before) - F.max(after))
    return (
        compute_price_levels(trips, ["pickup_date"], min_trips)
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
        .groupBy(F.date_sub("pickup_date", offset).alias("pickup_date"))
        .agg(
            F.count("*").alias("priced_days"),
            F.median(before).alias("level_before"),
            F.median(after).alias("level_after"),
            percent(F.median(after) - F.median(before), F.median(before)).alias(
                "change_pct"
            ),
            (gap * 100 > F.median(before) * min_pct).alias("is_tariff_change"),
        )
        .filter(F.col("priced_days") == 2 * days)
        .drop("priced_days")
    )
