"""Create scratch warehouses with the input tables of a single job step, loaded from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.models.dataset import read_model_rows
from cabstand.plans import demand_job, fare_job
from cabstand.runtime.sizing import bounded_tasks
from cabstand.sources.catalog import Table
from cabstand.sources.datasets import trips_path
from cabstand.sources.warehouse import Warehouse
from cabstand.trips import cleaning
from cabstand.trips.validation import read_valid_trips


def _create_warehouse_with_table(table: Table, df: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse


def with_raw_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    fare_job.ingest(warehouse, trips_path(data_dir))
    return warehouse


def with_valid_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    return _create_warehouse_with_table(
        fare_job.VALID_TRIPS, read_valid_trips(spark, data_dir)
    )


def with_model_rows(spark: SparkSession, data_dir: str) -> Warehouse:
    return _create_warehouse_with_table(
        fare_job.MODEL_ROWS, read_model_rows(spark, data_dir)
    )


def with_trip_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the raw trips, valid trips and model rows produced by the fare job."""
    warehouse = with_raw_trips(spark, data_dir)
    fare_job.validate(warehouse)
    fare_job.append_model_rows(warehouse)
    return warehouse


def with_year_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    return _create_warehouse_with_table(
        demand_job.RAW_YEAR_TRIPS, cleaning.read_year_trips(spark, data_dir)
    )


def with_clean_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    with bounded_tasks(spark, trips_path(data_dir)):
        return _create_warehouse_with_table(
            demand_job.CLEAN_TRIPS, cleaning.read_clean_trips(spark, data_dir)
        )


def with_hourly_demand(spark: SparkSession, data_dir: str) -> Warehouse:
    hourly_demand = cleaning.aggregate_hourly_demand(
        cleaning.read_clean_trips(spark, data_dir)
    )
    with bounded_tasks(spark, trips_path(data_dir)):
        return _create_warehouse_with_table(demand_job.HOURLY_DEMAND, hourly_demand)
