"""Streaming tables. Each ``keep_*`` function starts a query that maintains one from raw trip records.

With a trigger interval in ``every``, such as ``"15 minutes"``, the query runs until stopped. Otherwise it
processes the available files and terminates. In both cases it resumes from its checkpoint on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.defaults import YEAR_FILE_PATTERN
from cabstand.fleet.routes import with_zone_detail
from cabstand.functions.aggregates import percent
from cabstand.functions.trips import PICKUP, ROUTE, first_matching_label
from cabstand.models.scoring import ACTUAL, PREDICTED, score
from cabstand.operators.rules import DROP, WARN, any_failed, filter_by_action
from cabstand.plans.marts import by_route
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse
from cabstand.streaming import sinks
from cabstand.trips.cleaning import (
    PICKUP_KEY,
    source_file_matches,
    is_plausible,
    zone_hour_columns,
)
from cabstand.trips.validation import TRIP_RULES, valid_trips, with_derived_columns

_PARTITION_COLUMNS = ("pickup_date", sinks.BATCH_ID_COLUMN)

CLEAN_TRIPS = Table(
    "live_clean_trips",
    "Plausible trips as they arrive, each pickup once",
    _PARTITION_COLUMNS,
)
PICKUPS = Table(
    "live_pickups",
    "The pickups that the live hourly demand has counted",
    _PARTITION_COLUMNS,
)
HOURLY_DEMAND = Table(
    "live_hourly_demand",
    "Deduplicated pickups per zone and hour, corrected as late trips arrive",
    partition_by=("date",),
    summary=True,
)
ROUTE_METRICS = Table(
    "live_route_metrics",
    "Daily metrics of each route, from its fifth trip of the day on",
    partition_by=("pickup_date",),
    summary=True,
)
SLIDING_DEMAND = Table(
    "live_sliding_demand",
    "Pickups, passengers and mean fare per zone over the last hour, every quarter of an hour",
    partition_by=("window_date",),
    summary=True,
)
FARE_ALERTS = Table(
    "live_fare_alerts",
    "Trips far from their predicted fare, each once",
    _PARTITION_COLUMNS,
)
FILE_COUNTS = Table(
    "live_file_counts",
    "What became of each landed file's rows, per batch",
    partition_by=(sinks.BATCH_ID_COLUMN,),
)


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date(PICKUP))


def read_stream_output(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the clean trips or fare alerts table without its partition columns."""
    return warehouse.read(table).drop(*_PARTITION_COLUMNS)


def keep_clean_trips(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    pattern: str = YEAR_FILE_PATTERN,
) -> StreamingQuery:
    """Append the first plausible record for each pickup time and zone. Rows are never retracted."""
    plausible_trips = raw.filter(source_file_matches(pattern) & is_plausible())
    trips = plausible_trips.select(
        *PICKUP_KEY, "trip_id", "dolocationid", "fare_amount"
    )
    return sinks.start_deduplicated_append(
        warehouse, CLEAN_TRIPS, _with_pickup_date(trips), PICKUP_KEY, every
    )


def keep_hourly_demand(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    pattern: str = YEAR_FILE_PATTERN,
) -> StreamingQuery:
    """Maintain deduplicated pickup counts per zone and hour, including arbitrarily late records."""

    def aggregate_by_zone_hour(pickups: DataFrame) -> DataFrame:
        return pickups.groupBy(*zone_hour_columns()).agg(
            F.count("*").alias("trip_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )

    def recompute_partitions(dates: list[str]) -> None:
        affected_pickups = warehouse.read(PICKUPS).filter(
            F.col("pickup_date").isin(dates)
        )
        warehouse.replace_partitions(
            HOURLY_DEMAND, aggregate_by_zone_hour(affected_pickups)
        )

    stream_df = raw.filter(source_file_matches(pattern) & is_plausible()).select(
        *PICKUP_KEY
    )
    warehouse.ensure(HOURLY_DEMAND, aggregate_by_zone_hour(stream_df).schema)
    return sinks.start_deduplicated_append(
        warehouse,
        PICKUPS,
        _with_pickup_date(stream_df),
        PICKUP_KEY,
        every,
        recompute_partitions,
    )


def keep_route_metrics(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the route mart. Routes still below its threshold are held only in the state store."""
    return sinks.upsert(
        warehouse, ROUTE_METRICS, by_route(valid_trips(raw)), ROUTE, every
    )


def keep_sliding_demand(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain demand per zone over 60-minute windows that slide every 15 minutes."""
    windowed_df = (
        valid_trips(raw)
        .groupBy(F.window(PICKUP, "60 minutes", "15 minutes"), "pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
            F.avg("fare_amount").alias("avg_fare"),
        )
    )
    flattened_df = windowed_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *windowed_df.columns[1:],
        F.to_date("window.start").alias("window_date"),
    )
    return sinks.upsert(
        warehouse, SLIDING_DEMAND, flattened_df, ["window_start", "pulocationid"], every
    )


def keep_fare_alerts(
    warehouse: Warehouse, raw: DataFrame, zones: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append one alert per trip with a high prediction error."""
    amount_columns = (ACTUAL, PREDICTED, "prediction_error")
    high_error_trips = (
        score(valid_trips(raw), actual="total_amount")
        .filter(F.col("high_error_flag") == 1)
        .select("trip_id", *PICKUP_KEY, *amount_columns)
    )
    alerts = with_zone_detail(
        high_error_trips, zones, "pulocationid", pickup_zone_name="zone_name"
    )
    output_df = alerts.select(
        "trip_id", *PICKUP_KEY, "pickup_zone_name", *amount_columns
    )
    return sinks.start_deduplicated_append(
        warehouse, FARE_ALERTS, _with_pickup_date(output_df), ["trip_id"], every
    )


def _count_outcomes_by_file(outcomes_df: DataFrame) -> DataFrame:
    outcome = F.col("fate")
    return outcomes_df.groupBy("source_file").agg(
        F.count("*").alias("received_rows"),
        F.count_if(outcome == "no vendor").alias("missing_vendor"),
        F.count_if(outcome == "dropped").alias("dropped_rows"),
        F.count_if(outcome.isin("warned", "sound")).alias("kept_rows"),
        F.count_if(outcome == "warned").alias("warned_rows"),
    )


def keep_file_counts(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Record missing-vendor, dropped, kept and warned row counts per source file and batch."""
    outcome_conditions = {
        "no vendor": F.col("vendorid").isNull(),
        "dropped": any_failed(filter_by_action(TRIP_RULES, DROP)),
        "warned": any_failed(filter_by_action(TRIP_RULES, WARN)),
    }
    outcomes_df = with_derived_columns(raw).select(
        "source_file", first_matching_label(outcome_conditions, "sound").alias("fate")
    )
    warehouse.ensure(
        FILE_COUNTS, sinks.with_batch_id(_count_outcomes_by_file(outcomes_df), 0).schema
    )
    return sinks.start_batch_summaries(
        warehouse,
        FILE_COUNTS,
        outcomes_df,
        lambda batch_df, _: _count_outcomes_by_file(batch_df),
        every,
    )


def read_file_totals(warehouse: Warehouse) -> DataFrame:
    """Return per-file totals across all batches, with the percentage of checked rows that were dropped."""
    batch_counts = warehouse.read(FILE_COUNTS).drop(sinks.BATCH_ID_COLUMN)
    totals = batch_counts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
    )
    checked_count = F.col("received_rows") - F.col("missing_vendor")
    return totals.withColumn("dropped_pct", percent("dropped_rows", checked_count))
