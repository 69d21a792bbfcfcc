"""Queries that run the data quality reports on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.defaults import FRESHNESS_CHECKED_AT
from cabstand.functions.trips import DROPOFF, PICKUP
from cabstand.operators.profile import profile_columns
from cabstand.operators.rules import build_rule_report
from cabstand.quality import audits, reports
from cabstand.runlog import quality_log
from cabstand.runtime.scratch import materialize
from cabstand.sources.datasets import read_trips
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.cleaning import read_year_trips
from cabstand.trips.validation import (
    TRIP_RULES,
    prepare_trips_for_validation,
    read_valid_trips,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for each fare job rule, as recorded in the quality log."""
    warehouse = Warehouse.scratch(spark)
    report = build_rule_report(
        prepare_trips_for_validation(read_trips(spark, data_dir)), TRIP_RULES
    )
    return quality_log.read_rule_report(
        warehouse, quality_log.record_rule_report(warehouse, "taxi_trips", report)
    )


def demand_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the demand job's rules, before and after cleaning."""
    return reports.compare_raw_and_clean_failures(read_year_trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records the fare job rejects and return the columns checked by its rules."""
    rejected = reports.rejected(read_trips(spark, data_dir))
    quarantined = Warehouse.scratch(spark).replace(reports.QUARANTINE, rejected)
    checked_columns = (
        "vendorid",
        PICKUP,
        DROPOFF,
        "passenger_count",
        "trip_distance",
        "fare_amount",
    )
    return quarantined.select(
        "trip_id", "source_file", *checked_columns, "reasons", "reason_count"
    )


def warned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue from trips with a tip or total amount warning."""
    return reports.flagged_revenue_by_date(read_valid_trips(spark, data_dir))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's daily failure rate, flagging spikes and storing them as alerts."""
    rates = materialize(reports.daily_failure_rates(read_trips(spark, data_dir)))
    reports.raise_alerts(Warehouse.scratch(spark), rates)
    return rates


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column of the raw trips: missing and distinct values, range, mean and spread."""
    return profile_columns(read_trips(spark, data_dir), skip=["trip_id"])


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, resent and incorrectly merged records that deduplication removes per day."""
    return audits.audit_duplicates(read_year_trips(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip counts between the fare job and the demand job."""
    return audits.reconcile_jobs(read_trips(spark, data_dir))


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return the latest pickup date, the valid trip count and the time since data last arrived."""
    return audits.measure_freshness(read_valid_trips(spark, data_dir), now)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per pickup date, which determine how long its mart partitions keep changing."""
    return audits.measure_arrival_delays(read_valid_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose fare is an outlier for their route."""
    return audits.find_fare_outliers(read_valid_trips(spark, data_dir))
