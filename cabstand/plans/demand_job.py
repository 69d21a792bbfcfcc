"""The demand job: builds hourly demand and the zone feature table from a year's trip files.

    files -> RAW_YEAR_TRIPS -> CLEAN_TRIPS -> HOURLY_DEMAND -> ZONE_FEATURES

This is a batch job. Every step fully overwrites its table, so it is safe to rerun at any time.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import REPORTING_PERIOD, YEAR_FILE_PATTERN
from cabstand.demand.statistics import compute_zone_statistics
from cabstand.functions.clock import timestamp_ntz_literal
from cabstand.functions.trips import PICKUP
from cabstand.operators.frames import union_by_name
from cabstand.operators.rules import ObservedBatch
from cabstand.runlog import quality_log
from cabstand.runlog.recorder import RunRecorder
from cabstand.runtime.scratch import materialize
from cabstand.runtime.sizing import bounded_tasks, balanced_tasks
from cabstand.sources.catalog import Table
from cabstand.sources.files import matching_globs
from cabstand.sources.layouts import read_matching
from cabstand.sources.warehouse import Warehouse
from cabstand.trips import cleaning

RAW_YEAR_TRIPS = Table(
    "bronze_yellow_trips", "The records of one year's trip files, uncleaned"
)
CLEAN_TRIPS = Table(
    "silver_yellow_trips", "Plausible trips, one per pickup time and zone"
)
HOURLY_DEMAND = Table(
    "gold_hourly_demand", "Trip counts and averages per pickup zone and hour"
)
ZONE_FEATURES = Table(
    "demand_features",
    "Overall and recent hourly demand per pickup zone",
    key=("pickup_zone",),
)
TABLES = (RAW_YEAR_TRIPS, CLEAN_TRIPS, HOURLY_DEMAND, ZONE_FEATURES)


def run(
    warehouse: Warehouse,
    folder: str,
    pattern: str = YEAR_FILE_PATTERN,
    *,
    as_of: date | None = None,
    since: date = REPORTING_PERIOD.first,
) -> None:
    """Rebuild the four tables from the files in ``folder`` that match ``pattern``, and log the run."""
    with RunRecorder(warehouse, "demand", full_refresh=True) as recorder:
        recorder.rebuild(
            RAW_YEAR_TRIPS, partial(load_files, folder=folder, pattern=pattern)
        )
        with recorder.flow(CLEAN_TRIPS, inputs=[RAW_YEAR_TRIPS]):
            store_clean_trips(warehouse)
            load_id = quality_log.build_load_id(warehouse, CLEAN_TRIPS)
            recorder.checked(
                CLEAN_TRIPS, quality_log.read_rule_report(warehouse, load_id)
            )
        recorder.rebuild(HOURLY_DEMAND, store_hourly_demand, CLEAN_TRIPS)
        recorder.rebuild(
            ZONE_FEATURES,
            partial(store_features, as_of=as_of, since=since),
            HOURLY_DEMAND,
        )


def load_files(
    warehouse: Warehouse, folder: str, pattern: str = YEAR_FILE_PATTERN
) -> DataFrame:
    """Load the matching files into the raw table. Files are selected by name, not by the dates inside."""
    with balanced_tasks(
        warehouse.spark, *matching_globs(warehouse.spark, folder, pattern)
    ):
        return warehouse.replace(
            RAW_YEAR_TRIPS, read_matching(warehouse.spark, folder, pattern)
        )


def store_clean_trips(warehouse: Warehouse) -> DataFrame:
    """Clean the stored raw trips, and log the result's pass and fail counts for the warn rules."""
    observed_batch = ObservedBatch(
        cleaning.clean(warehouse.read(RAW_YEAR_TRIPS)), cleaning.DEMAND_RULES
    )
    # Bound the task size: deduplication sorts full records on both sides of the shuffle.
    with bounded_tasks(warehouse.spark, warehouse.folder(RAW_YEAR_TRIPS)):
        clean_trips_df = warehouse.replace(CLEAN_TRIPS, observed_batch.rows)
    load_id = quality_log.build_load_id(warehouse, CLEAN_TRIPS)
    quality_log.record_rule_report(
        warehouse, CLEAN_TRIPS.name, observed_batch.report(), load_id
    )
    return clean_trips_df


def store_hourly_demand(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored clean trips per zone and hour."""
    return warehouse.replace(
        HOURLY_DEMAND, cleaning.aggregate_hourly_demand(warehouse.read(CLEAN_TRIPS))
    )


def store_features(
    warehouse: Warehouse,
    as_of: date | None = None,
    since: date = REPORTING_PERIOD.first,
) -> DataFrame:
    """Publish features from the stored hourly demand, excluding out-of-range dates before ``since``."""
    hourly_df = warehouse.read(HOURLY_DEMAND).filter(F.col("date") >= F.lit(since))
    return publish_features(warehouse, hourly_df, as_of)


def _build_zone_features(hourly_df: DataFrame, as_of: date | None) -> DataFrame:
    as_of_col = F.current_date() if as_of is None else F.lit(as_of)
    return compute_zone_statistics(hourly_df, as_of_col).withColumns(
        {"created_at": F.current_timestamp(), "as_of": as_of_col}
    )


def publish_features(
    warehouse: Warehouse, hourly_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Overwrite the feature table with hourly demand statistics, as of today by default."""
    return warehouse.replace(ZONE_FEATURES, _build_zone_features(hourly_df, as_of))


def update_features(
    warehouse: Warehouse,
    clean_trips_df: DataFrame,
    arrived_since: date | datetime,
    *,
    as_of: date | None = None,
    since: date = REPORTING_PERIOD.first,
) -> DataFrame:
    """Recompute and upsert the features of zones that have new trips, leaving other zones unchanged.

    ``clean_trips_df`` is the full history, including the new trips. Returns the stored table with a
    ``last_action`` column recording what this update did: ``inserted``, ``updated`` or ``kept``.
    """
    is_new = F.col("arrived_at") >= timestamp_ntz_literal(arrived_since)
    hourly_df = materialize(
        clean_trips_df.filter(F.col(PICKUP) >= timestamp_ntz_literal(since))
        .groupBy(*cleaning.zone_hour_columns())
        .agg(F.count("*").alias("trip_count"), F.bool_or(is_new).alias("has_new_trips"))
    )
    changes_df = materialize(
        _build_zone_features(hourly_df, as_of).join(
            hourly_df.filter("has_new_trips").select("pickup_zone").distinct(),
            "pickup_zone",
        )
    )
    existing_zones_df = warehouse.read(ZONE_FEATURES).select(
        "pickup_zone", F.lit("updated").alias("action")
    )
    actions_df = materialize(
        changes_df.select("pickup_zone")
        .join(existing_zones_df, "pickup_zone", "left")
        .fillna("inserted")
    )
    return (
        warehouse.upsert(ZONE_FEATURES, changes_df)
        .join(actions_df, "pickup_zone", "left")
        .withColumn("last_action", F.coalesce("action", F.lit("kept")))
        .drop("action")
    )


def table_report(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct pickup zones per table, to sanity-check a run."""
    zone_col_by_table = {
        RAW_YEAR_TRIPS: "pulocationid",
        CLEAN_TRIPS: "pulocationid",
        HOURLY_DEMAND: "pickup_zone",
        ZONE_FEATURES: "pickup_zone",
    }
    return union_by_name(
        warehouse.read(table).agg(
            F.lit(table.name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_distinct(zone_col).alias("zone_count"),
        )
        for table, zone_col in zone_col_by_table.items()
    )
