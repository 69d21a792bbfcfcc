"""Log table for data quality rule results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

QUALITY_LOG = Table(
    "quality_log",
    "Passed and failed records per rule, for each load of each checked table",
    partition_by=("dataset", "load_id"),
)


def build_load_id(warehouse: Warehouse, table: Table, batch_id: int = 0) -> str:
    """Return a load ID prefixed with the table version, which identifies the build."""
    return f"{warehouse.version(table)}-{table.name}-{batch_id}"


def record_rule_report(
    warehouse: Warehouse, dataset: str, report: DataFrame, load_id: str | None = None
) -> str:
    """Write a rule report to the log with its dataset, load ID and timestamp, and return the load ID.

    Recording the same load again overwrites its partition, so a retried batch is not counted twice.
    """
    load_id = load_id or f"run-{uuid.uuid4().hex}"
    audit_cols = {
        "logged_at": F.current_timestamp(),
        "dataset": F.lit(dataset),
        "load_id": F.lit(load_id),
    }
    warehouse.replace_partitions(QUALITY_LOG, report.withColumns(audit_cols))
    return load_id


def read_rule_report(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Read the logged rule report for one load."""
    report = warehouse.read(QUALITY_LOG).filter(F.col("load_id") == load_id)
    return report.drop("logged_at", *QUALITY_LOG.partition_by)


def summarize_rule_results(warehouse: Warehouse) -> DataFrame:
    """Sum passed and failed records per table and rule across the loads of each table's latest build."""
    counts = (F.sum(name).alias(name) for name in ("passed_records", "failed_records"))
    table_version = F.substring_index("load_id", "-", 1)
    is_latest = table_version == F.max(table_version).over(
        Window.partitionBy("dataset")
    )
    latest_loads = (
        warehouse.read(QUALITY_LOG)
        .withColumn("is_latest", is_latest)
        .filter("is_latest")
    )
    return latest_loads.groupBy("dataset", "rule_name").agg(*counts)
