"""Readers for the input tables in a data directory. Each is a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.files import stream_files


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def trips_path(data_dir: str) -> str:
    return dataset_path(data_dir, "taxi_trips")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trip records, including nulls, invalid values and duplicates."""
    return spark.read.parquet(trips_path(data_dir))


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trip records as a file stream."""
    return stream_files(spark, trips_path(data_dir))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table: one row per ``locationid``, with its borough and name."""
    return spark.read.parquet(dataset_path(data_dir, "taxi_zones"))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the city's single weather station."""
    return spark.read.parquet(dataset_path(data_dir, "weather_readings"))


def read_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fare model registration requests, including their weights."""
    return spark.read.parquet(dataset_path(data_dir, "model_versions"))


def read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job run event log, which may contain duplicate events."""
    return spark.read.parquet(dataset_path(data_dir, "run_events"))
