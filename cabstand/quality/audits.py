"""Audits beyond row-level rules: duplicates, job reconciliation, late-arriving data and fare outliers."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import YEAR_FILE_PATTERN
from cabstand.functions.aggregates import percent, sum_if
from cabstand.functions.clock import (
    SECONDS_PER_HOUR,
    seconds_between,
    timestamp_ntz_literal,
)
from cabstand.functions.trips import DROPOFF, PICKUP, ROUTE, has_route, round_to_cents
from cabstand.operators.frames import union_by_name
from cabstand.operators.joins import broadcast_if_small, apply_join_hint, join_null_safe
from cabstand.operators.quantiles import cumulative_counts, nearest_rank
from cabstand.runtime.scratch import materialize
from cabstand.trips.cleaning import PICKUP_KEY, source_file_matches, is_plausible
from cabstand.trips.validation import is_valid, with_derived_columns


def audit_duplicates(raw: DataFrame) -> DataFrame:
    """Summarize the records removed by the demand job's deduplication, per pickup date.

    Extra copies of a record are ``repeated``. Other records with the retained record's dropoff time and
    zone are the same trip, ``resent``. The rest are distinct trips that were incorrectly ``merged``.

    Few pickup keys have multiple trip IDs, so the second pass compares only their records.
    """
    plausible_trips = raw.filter(is_plausible())
    pickups = plausible_trips.groupBy(*PICKUP_KEY).agg(
        F.count("*").alias("rows"),
        (F.min("trip_id") < F.max("trip_id")).alias("contested"),
        F.min("trip_id").alias("kept_id"),
        F.min_by(DROPOFF, "trip_id").alias("kept_dropoff"),
        F.min_by("dolocationid", "trip_id").alias("kept_zone"),
    )
    retained_record_columns = (*PICKUP_KEY, "kept_id", "kept_dropoff", "kept_zone")
    # Keep one row per pickup key with multiple trip IDs, and collapse the rest to one row per date.
    pickup_counts = materialize(
        pickups.groupBy(
            F.to_date(PICKUP).alias("pickup_date"),
            *(
                F.when(F.col("contested"), F.col(name)).alias(name)
                for name in retained_record_columns
            ),
        ).agg(F.sum("rows").alias("input_rows"), F.count("*").alias("kept_rows"))
    )
    conflicts = apply_join_hint(
        pickup_counts.filter(F.col("kept_id").isNotNull()).select(
            "pickup_date", *retained_record_columns
        )
    )
    same_dropoff = (F.col(DROPOFF) == F.col("kept_dropoff")) & F.equal_null(
        "dolocationid", "kept_zone"
    )
    dropped_trips = (
        join_null_safe(plausible_trips, conflicts, PICKUP_KEY, "inner")
        .filter(F.col("trip_id") != F.col("kept_id"))
        .select("pickup_date", "trip_id", "fare_amount", same_dropoff.alias("resent"))
        .distinct()
    )
    is_resent = F.col("resent")
    return (
        union_by_name([pickup_counts, dropped_trips])
        .groupBy("pickup_date")
        .agg(
            F.sum("input_rows").alias("input_rows"),
            F.sum("kept_rows").alias("kept_rows"),
            (F.sum("input_rows") - F.sum("kept_rows") - F.count(is_resent)).alias(
                "repeated_rows"
            ),
            F.count_if(is_resent).alias("resent_trips"),
            F.count_if(~is_resent).alias("merged_trips"),
            sum_if(~is_resent, F.col("fare_amount")).alias("merged_fare"),
        )
    )


def reconcile_jobs(raw: DataFrame, pattern: str = YEAR_FILE_PATTERN) -> DataFrame:
    """Count records kept by both the fare and demand jobs, by only one, or by neither, per pickup date."""
    flagged_trips = with_derived_columns(raw).withColumns(
        {
            "for_fares": is_valid(),
            "for_demand": source_file_matches(pattern) & is_plausible(),
        }
    )
    is_candidate = F.col("for_demand")
    # Records that the demand job filters out before deduplication collapse into one group per date.
    pickups = flagged_trips.groupBy(
        "pickup_date", *(F.when(is_candidate, F.col(key)) for key in PICKUP_KEY)
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("for_fares").alias("valid_rows"),
        F.min_by("for_fares", F.when(is_candidate, F.col("trip_id"))).alias(
            "survivor_is_valid"
        ),
    )
    overlap_count = F.count_if("survivor_is_valid")
    demand_only_count = F.count_if(~F.col("survivor_is_valid"))
    return pickups.groupBy("pickup_date").agg(
        F.sum("rows").alias("raw_rows"),
        overlap_count.alias("kept_by_both"),
        (F.sum("valid_rows") - overlap_count).alias("fare_only"),
        demand_only_count.alias("demand_only"),
        (F.sum("rows") - F.sum("valid_rows") - demand_only_count).alias(
            "kept_by_neither"
        ),
    )


def measure_freshness(trips: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row of freshness metrics for valid trips as of ``now`` (default: session local time).

    A meter set to the wrong date can put ``latest_date`` in the future. ``latest_plausible_date``
    excludes records whose arrival time precedes their pickup time.
    """
    as_of = F.localtimestamp() if now is None else timestamp_ntz_literal(now)
    last_arrival = F.max("arrived_at")
    plausible_date = F.when(F.col(PICKUP) <= F.col("arrived_at"), F.col("pickup_date"))
    return trips.agg(
        F.max("pickup_date").alias("latest_date"),
        F.count("*").alias("total_records"),
        F.max(plausible_date).alias("latest_plausible_date"),
        last_arrival.alias("last_arrived_at"),
        (seconds_between(last_arrival, as_of) / SECONDS_PER_HOUR).alias(
            "hours_since_arrival"
        ),
    )


def measure_arrival_delays(trips: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Return late-arriving trip counts and days to reach 99% completeness, per pickup date."""
    delay = F.col("value")
    count = F.col("occurrences")
    late_count = sum_if(delay > late_after_days, count)
    days_to_arrival = F.datediff(F.to_date("arrived_at"), "pickup_date")
    return (
        cumulative_counts(trips, ["pickup_date"], days_to_arrival, few_values=True)
        .groupBy("pickup_date")
        .agg(
            F.sum(count).alias("trip_count"),
            late_count.alias("late_trips"),
            percent(late_count, F.sum(count)).alias("late_pct"),
            F.count("*").alias("delivery_days"),
            nearest_rank(Fraction(99, 100)).alias("days_to_99_pct"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 5, iqr_multiplier: int = 3
) -> DataFrame:
    """Return valid trips whose fare is more than ``iqr_multiplier`` IQRs outside the route's quartiles.

    Fares are compared in whole cents, which limits valid fares to fewer than 50,000 distinct values.
    """
    cents = F.col("fare_cents")
    q1 = F.col("q1_cents")
    q3 = F.col("q3_cents")
    fares = trips.filter(has_route()).select(
        "trip_id", *ROUTE, round_to_cents(F.col("fare_amount")).alias("fare_cents")
    )
    quartiles = (
        cumulative_counts(fares, ROUTE, cents, few_values=True)
        .filter(F.col("group_rows") >= min_trips)
        .groupBy(*ROUTE)
        .agg(
            nearest_rank(Fraction(1, 4)).alias("q1_cents"),
            nearest_rank(Fraction(3, 4)).alias("q3_cents"),
        )
    )
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(cents < q1 - margin, "low").when(cents > q3 + margin, "high")
    return (
        fares.join(broadcast_if_small(quartiles), list(ROUTE))
        .select(*fares.columns, q1, q3, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )
