"""Reconcile reported revenue against duplicates and reversals.

The marts count every valid record, so a resubmitted trip is counted twice. Refunded trips also
remain in the marts, because the reversal record's negative fare fails validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import sum_if
from cabstand.functions.encoding import is_finite
from cabstand.functions.trips import DROPOFF, PICKUP, ROUTE
from cabstand.trips.validation import is_valid, with_derived_columns

# Deduplication key: records that match on all of these columns describe the same trip.
TRIP_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE)


def reconcile_revenue(raw_trips: DataFrame) -> DataFrame:
    """Split the marts' trip counts and revenue into duplicate, reversed and net, per pickup date.

    The latest valid record of a trip is counted, as it may carry a corrected fare. Its other valid
    records are duplicates. A trip is reversed if any of its records has a negative fare. Null and
    non-finite totals are treated as 0.

    Uses an aggregation instead of a self-join, so duplicates are combined before the shuffle.
    """
    valid_flag = F.col("valid")
    reversed_flag = F.col("reversed")
    amount = F.when(is_finite(F.col("total_amount")), F.col("total_amount")).otherwise(
        0.0
    )
    deduplicated_trips = (
        with_derived_columns(raw_trips)
        .withColumns({"valid": is_valid(), "reversed": F.col("fare_amount") < 0})
        .filter(valid_flag | reversed_flag)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count_if(valid_flag).alias("records"),
            sum_if(valid_flag, amount).alias("reported"),
            F.max_by(amount, F.when(valid_flag, F.col("trip_id"))).alias("last"),
            F.bool_or(reversed_flag).alias("reversed"),
        )
    )
    record_count = F.col("records")
    latest_amount = F.col("last")
    return (
        deduplicated_trips.filter(record_count > 0)
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(
            F.sum(record_count).alias("reported_trips"),
            F.sum(record_count - 1).alias("duplicate_trips"),
            F.count_if(reversed_flag).alias("reversed_trips"),
            F.count_if(~reversed_flag).alias("net_trips"),
            F.sum("reported").alias("reported_revenue"),
            sum_if(record_count > 1, F.col("reported") - latest_amount).alias(
                "duplicate_revenue"
            ),
            sum_if(reversed_flag, latest_amount).alias("reversed_revenue"),
            sum_if(~reversed_flag, latest_amount).alias("net_revenue"),
        )
    )
