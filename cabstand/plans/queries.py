"""Queries that run a whole job, or build one of its tables, from a data directory.

Each query loads the step's input tables, runs the step as the job would, and returns the stored
result. Everything runs in a scratch warehouse, so production tables are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.defaults import (
    BASELINE_PERIOD,
    FEATURES_PUBLISHED_ON,
    FRESHNESS_CHECKED_AT,
    MODEL_WEEKS,
    REPORTING_PERIOD,
    RULE_CHANGES,
)
from cabstand.functions.clock import Period, timestamp_ntz_literal
from cabstand.models.deployment import DRIFT_FACTOR
from cabstand.models.registry import merge_requests
from cabstand.plans import (
    demand_job,
    dry_run,
    fare_job,
    marts,
    model_loop,
    monitoring_job,
    one_off,
)
from cabstand.runlog.alerts import STALE_AFTER
from cabstand.sources.datasets import read_model_requests, read_run_events, trips_path
from cabstand.sources.inventory import describe_columns
from cabstand.sources.layouts import ALL_LAYOUTS, read_mixed_layouts
from cabstand.sources.warehouse import Warehouse
from cabstand.trips import cleaning
from cabstand.trips.validation import read_valid_trips, override_trip_rules


def _build_mart(spark: SparkSession, data_dir: str, mart: marts.Mart) -> DataFrame:
    warehouse = one_off.with_valid_trips(spark, data_dir)
    return mart.rebuild(warehouse, warehouse.read(fare_job.VALID_TRIPS))


def fare_job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fare job on the trip files and summarize each of its nine tables."""
    warehouse = Warehouse.scratch(spark)
    fare_job.run(warehouse, trips_path(data_dir))
    return fare_job.table_report(warehouse)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job and list every column of its tables with its type, role and completeness."""
    warehouse = Warehouse.scratch(spark)
    fare_job.run(warehouse, trips_path(data_dir))
    return describe_columns(warehouse, fare_job.TABLES)


def monitoring_alerts(
    spark: SparkSession, data_dir: str, baseline: Period = BASELINE_PERIOD
) -> DataFrame:
    """Run the monitoring job and return its data quality, price, model error and drift alerts."""
    return monitoring_job.run(one_off.with_trip_tables(spark, data_dir), baseline)


def deployed_model_monitoring(
    spark: SparkSession, data_dir: str, drift_factor: float = DRIFT_FACTOR
) -> DataFrame:
    """Return daily error metrics for the deployed model version, flagging high errors and drift."""
    warehouse = one_off.with_valid_trips(spark, data_dir)
    merge_requests(warehouse, read_model_requests(spark, data_dir))
    report = monitoring_job.check_deployment(warehouse, drift_factor)
    monitoring_job.list_alerts(warehouse)
    return report


def operations_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FRESHNESS_CHECKED_AT,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return open and resolved alerts for failed or slow runs, stale tables and missing deliveries."""
    warehouse = one_off.with_valid_trips(spark, data_dir)
    return monitoring_job.check_operations(
        warehouse, read_run_events(spark, data_dir), now, stale_after
    )


def model_loop_end_to_end(
    spark: SparkSession, data_dir: str, weeks: Sequence[date] = MODEL_WEEKS
) -> DataFrame:
    """Score, retrain and promote the fare model weekly, and return the champion/challenger results."""
    return model_loop.run(one_off.with_valid_trips(spark, data_dir), weeks)


def rule_change_dry_run(
    spark: SparkSession, data_dir: str, conditions: Mapping[str, str] = RULE_CHANGES
) -> DataFrame:
    """Report the rows that quality rule overrides would add, remove or change, per table and date."""
    baseline_warehouse = Warehouse.scratch(spark)
    fare_job.update_marts(baseline_warehouse, trips_path(data_dir))
    return dry_run.run(
        baseline_warehouse, Warehouse.scratch(spark), override_trip_rules(conditions)
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files through the raw table into the valid trips table."""
    warehouse = one_off.with_raw_trips(spark, data_dir)
    fare_job.validate(warehouse)
    return warehouse.read(fare_job.VALID_TRIPS)


def ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current and legacy trip files into one raw table with a merged schema."""
    trips = read_mixed_layouts(
        spark, data_dir, ["taxi_trips.parquet", "legacy_trips.parquet"]
    )
    return Warehouse.scratch(spark).replace(ALL_LAYOUTS, trips)


def hourly_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trip counts, revenue, averages and airport shares per pickup zone and hour."""
    return _build_mart(spark, data_dir, marts.ZONE_HOURS)


def daily_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of demand, revenue, zone coverage and payment mix per date and time of day."""
    return _build_mart(spark, data_dir, marts.TIME_PATTERNS)


def location_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of directed routes with at least five trips in a day."""
    return _build_mart(spark, data_dir, marts.ROUTES)


def hourly_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of trip counts, revenue and mean fare per hour and payment type."""
    return marts.PAYMENTS.rebuild(
        Warehouse.scratch(spark), read_valid_trips(spark, data_dir)
    )


def training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fare model's dataset: target, features and train/test assignment."""
    return fare_job.store_model_rows(one_off.with_valid_trips(spark, data_dir))


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fare formula's RMSE, MAE and correlation on the full test set."""
    return fare_job.store_metrics(one_off.with_model_rows(spark, data_dir))


def registry_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fare formula, then store and return its registry entry."""
    warehouse = one_off.with_model_rows(spark, data_dir)
    fare_job.store_metrics(warehouse)
    return fare_job.store_entry(warehouse)


def batch_predictions(
    spark: SparkSession, data_dir: str, sample_size: int = 1000
) -> DataFrame:
    """Store and return a sample of scored test trips with their features, errors and flags."""
    warehouse = one_off.with_model_rows(spark, data_dir)
    return fare_job.store_predictions(warehouse, sample_size)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the demand job's plausible trips, deduplicated by pickup, with duration and speed."""
    return demand_job.store_clean_trips(one_off.with_year_trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return trip counts and averages per pickup zone and hour."""
    return demand_job.store_hourly_demand(one_off.with_clean_trips(spark, data_dir))


def demand_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_PERIOD.last,
    since: date = REPORTING_PERIOD.first,
) -> DataFrame:
    """Publish and return the feature table of overall and recent hourly demand per zone."""
    warehouse = one_off.with_hourly_demand(spark, data_dir)
    return demand_job.store_features(warehouse, as_of, since).drop("as_of")


def demand_features_upsert(
    spark: SparkSession,
    data_dir: str,
    published_on: date = FEATURES_PUBLISHED_ON,
    as_of: date = REPORTING_PERIOD.last,
    since: date = REPORTING_PERIOD.first,
) -> DataFrame:
    """Publish the zone features as of ``published_on``, then upsert changes from later arrivals."""
    warehouse = Warehouse.scratch(spark)
    raw = cleaning.read_year_trips(spark, data_dir)
    cutoff = published_on + timedelta(days=1)
    initial_counts = cleaning.count_hourly_pickups(
        raw.filter(F.col("arrived_at") < timestamp_ntz_literal(cutoff))
    )
    demand_job.publish_features(
        warehouse, initial_counts.filter(F.col("date") >= F.lit(since)), published_on
    )
    updated_features = demand_job.update_features(
        warehouse, cleaning.clean(raw), cutoff, as_of=as_of, since=since
    )
    return updated_features.drop("created_at")
