"""Queries that stream all trip files in a data directory and return the resulting tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.sources.datasets import read_zones, stream_trips
from cabstand.sources.warehouse import Warehouse
from cabstand.streaming import frequent, live


def _run_streams_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *lookups: DataFrame,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start_query(warehouse, stream_trips(spark, data_dir), *lookups).awaitTermination()
    return warehouse


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plausible trips deduplicated by pickup, even when duplicates arrive days later."""
    return live.read_stream_output(
        _run_streams_to_completion(spark, data_dir, live.keep_clean_trips),
        live.CLEAN_TRIPS,
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated pickup counts per zone and hour, updated for late-arriving trips."""
    return _run_streams_to_completion(spark, data_dir, live.keep_hourly_demand).read(
        live.HOURLY_DEMAND
    )


def stream_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily route mart, which includes routes with at least five trips that day."""
    return _run_streams_to_completion(spark, data_dir, live.keep_route_metrics).read(
        live.ROUTE_METRICS
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and fare metrics per zone over 60-minute windows that slide every 15 minutes."""
    warehouse = _run_streams_to_completion(spark, data_dir, live.keep_sliding_demand)
    return warehouse.read(live.SLIDING_DEMAND).drop("window_date")


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per trip whose total differs from the predicted fare by more than 10."""
    warehouse = _run_streams_to_completion(
        spark, data_dir, live.keep_fare_alerts, read_zones(spark, data_dir)
    )
    return live.read_stream_output(warehouse, live.FARE_ALERTS)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, missing-vendor, dropped, kept and warned row counts per source file."""
    return live.read_file_totals(
        _run_streams_to_completion(spark, data_dir, live.keep_file_counts)
    )


def frequent_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with at least 0.5% of all trips, tracked with bounded state."""
    return frequent.frequent_routes(
        _run_streams_to_completion(spark, data_dir, frequent.keep_route_counters)
    )
