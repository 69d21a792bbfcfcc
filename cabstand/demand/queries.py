"""Demand queries that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.defaults import FORECAST_HISTORY, REPORTING_PERIOD
from cabstand.demand import clusters, forecast, patterns, statistics
from cabstand.functions.clock import Period
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.cleaning import read_clean_trips, read_zone_demand
from cabstand.trips.validation import read_valid_trips


def seasonal_demand_profile(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each zone's demand by day of week and hour, counting hours without trips as zero."""
    return patterns.build_weekly_profile(
        patterns.build_hourly_series(read_zone_demand(spark, data_dir), period)
    )


def demand_lag_features(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each zone's zero-filled hourly series with lags and rolling statistics, for forecasting."""
    return patterns.with_lags(
        patterns.build_hourly_series(read_zone_demand(spark, data_dir), period)
    )


def demand_surges(
    spark: SparkSession, data_dir: str, history_start: date = REPORTING_PERIOD.first
) -> DataFrame:
    """Return zone-hours whose demand far exceeds the same hour's mean over the previous four weeks."""
    return patterns.detect_surges(read_zone_demand(spark, data_dir), history_start)


def demand_features_backfill(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backfill point-in-time zone features for each date, using only demand up to that date."""
    history = statistics.compute_statistics_by_date(
        read_zone_demand(spark, data_dir), period
    )
    return Warehouse.scratch(spark).replace(statistics.FEATURE_HISTORY, history)


def demand_forecast(
    spark: SparkSession, data_dir: str, history: Period = FORECAST_HISTORY
) -> DataFrame:
    """Return forecast, baseline and actual pickups per zone and hour for the week after the history."""
    return forecast.forecast_week(read_zone_demand(spark, data_dir), history)


def forecast_backtest(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backtest the forecast and its baseline on each of the last four weeks."""
    return forecast.backtest(read_zone_demand(spark, data_dir), period)


def surge_pricing(
    spark: SparkSession, data_dir: str, history: Period = FORECAST_HISTORY
) -> DataFrame:
    """Compute next week's price multiplier per zone and hour from demand and supply forecasts."""
    return forecast.price_from_trips(read_clean_trips(spark, data_dir), history)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their daily demand profile, for shift planning."""
    return clusters.cluster_zones(
        clusters.build_daily_profiles(read_valid_trips(spark, data_dir)), num_clusters
    )
