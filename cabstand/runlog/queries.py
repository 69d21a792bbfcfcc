"""Run log queries over the ``run_events`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.runlog import reports
from cabstand.sources.datasets import read_run_events


def quality_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress events ranked by recency, with their output and dropped row counts."""
    return reports.rank_progress_events(read_run_events(spark, data_dir))


def logged_rule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly pass/fail counts and failure rates for every logged rule."""
    return reports.weekly_rule_rates(read_run_events(spark, data_dir))


def layer_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processing time and data volume per job and layer."""
    return reports.layer_metrics(read_run_events(spark, data_dir))


def update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, duration, long-running flag and consecutive failure count."""
    return reports.run_outcomes(read_run_events(spark, data_dir))


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive dependencies of every table in every job."""
    return reports.build_lineage(read_run_events(spark, data_dir))
