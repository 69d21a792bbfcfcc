"""Billing queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.billing import meters, settlement
from cabstand.sources.datasets import read_trips
from cabstand.trips.validation import read_valid_trips


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, both as reported and net of duplicates and reversals."""
    return settlement.reconcile_revenue(read_trips(spark, data_dir))


def vendor_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's daily price level, flagging overcharges relative to other vendors."""
    return meters.vendor_markups(read_valid_trips(spark, data_dir))


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price level changes by date, flagging dates on which a new tariff took effect."""
    return meters.detect_tariff_changes(read_valid_trips(spark, data_dir))
