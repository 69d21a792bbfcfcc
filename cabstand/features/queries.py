"""Queries that build additional model features from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.defaults import REPORTING_PERIOD
from cabstand.features.extended import store_extended_features
from cabstand.features.history import compute_route_history, with_zone_demand
from cabstand.features.popularity import with_popularity
from cabstand.functions.clock import Period
from cabstand.models.dataset import read_model_rows
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.cleaning import read_zone_demand
from cabstand.trips.validation import read_valid_trips


def extended_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a high-tip label and calendar, interaction and polynomial features for each valid trip."""
    return store_extended_features(
        Warehouse.scratch(spark), read_valid_trips(spark, data_dir)
    )


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's zone and route popularity, computed from the training split."""
    feature_cols = (
        "pickup_popularity",
        "dropoff_popularity",
        "route_popularity",
        "route_rank",
    )
    return with_popularity(read_model_rows(spark, data_dir)).select(
        "trip_id", "is_training", *feature_cols
    )


def route_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's route averages over the four weeks before its pickup."""
    return compute_route_history(read_valid_trips(spark, data_dir))


def trip_demand_lookup(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Look up each model row's pickup-zone demand features, using only data from before the trip."""
    df = with_zone_demand(
        read_model_rows(spark, data_dir), read_zone_demand(spark, data_dir), period
    )
    feature_cols = (
        "feature_date",
        "demand_mean",
        "demand_last_7d_avg",
        "prev_hour_trips",
    )
    return df.select(
        "trip_id", "is_training", "pulocationid", "pickup_date", *feature_cols
    )
