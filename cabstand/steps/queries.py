"""Run individual steps of the fare and demand jobs against a data folder.

Each job output is built in many steps. Every query here runs one step, using the same code as the
job, and returns its inputs alongside its result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.defaults import REPORTING_PERIOD
from cabstand.demand.statistics import compute_zone_statistics
from cabstand.functions.trips import DROPOFF, PICKUP, ROUTE, paid_by
from cabstand.models import dataset, evaluation, scoring
from cabstand.models.dataset import read_model_rows
from cabstand.operators.rules import WARN, failed_rule_names, filter_by_action
from cabstand.plans import demand_job, fare_job, marts, one_off
from cabstand.runlog import quality_log
from cabstand.sources.datasets import read_trips
from cabstand.sources.inventory import describe_columns
from cabstand.sources.warehouse import Warehouse
from cabstand.trips import cleaning, validation
from cabstand.trips.validation import read_valid_trips


def _encode_model_rows(
    spark: SparkSession, data_dir: str, features: dict[str, Column], *input_cols: str
) -> DataFrame:
    return (
        read_model_rows(spark, data_dir)
        .select("trip_id", *input_cols)
        .withColumns(features)
    )


def _score_model_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return scoring.score(read_model_rows(spark, data_dir)).select("trip_id", *columns)


def _zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly_demand = cleaning.read_zone_demand(spark, data_dir)
    period_demand = hourly_demand.filter(F.col("date") >= F.lit(REPORTING_PERIOD.first))
    return compute_zone_statistics(period_demand, F.lit(REPORTING_PERIOD.last))


def ingest_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and types inferred during ingestion, with their non-null counts."""
    columns = describe_columns(
        one_off.with_raw_trips(spark, data_dir), [fare_job.RAW_TRIPS]
    )
    return columns.select("column_name", "data_type", "filled_rows")


def sink_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files into the raw table and read it back."""
    return one_off.with_raw_trips(spark, data_dir).read(fare_job.RAW_TRIPS)


def scan_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule counts logged while streaming new rows from the raw table."""
    warehouse = one_off.with_raw_trips(spark, data_dir)
    fare_job.validate(warehouse)
    return quality_log.summarize_rule_results(warehouse)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of the valid trips table that the marts read."""
    return one_off.with_valid_trips(spark, data_dir).read(fare_job.VALID_TRIPS)


def scan_sql_since(
    spark: SparkSession, data_dir: str, since: date = REPORTING_PERIOD.first
) -> DataFrame:
    """Query the hourly demand table by name in SQL for dates on or after ``since``."""
    table_name = one_off.with_hourly_demand(spark, data_dir).name_of(
        demand_job.HOURLY_DEMAND
    )
    return spark.sql(
        f"SELECT * FROM {table_name} WHERE date >= :since", {"since": since}
    )


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full snapshot of the model dataset to a named table and read it back."""
    return one_off.with_model_rows(spark, data_dir).read(fare_job.MODEL_ROWS)


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid trips partitioned by pickup date and read them back."""
    return Warehouse.scratch(spark).replace(
        fare_job.VALID_TRIPS, read_valid_trips(spark, data_dir)
    )


def sink_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone statistics to a feature table with a primary key and read them back."""
    statistics = _zone_statistics(spark, data_dir)
    return Warehouse.scratch(spark).replace(demand_job.ZONE_FEATURES, statistics)


def filter_known_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a vendor ID, which are the input to the fare job's rules."""
    return validation.drop_missing_vendor(read_trips(spark, data_dir))


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass the fare job's drop rules."""
    return read_valid_trips(spark, data_dir)


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip with any of the fare job's warn rules that it fails."""
    warnings = F.array_join(
        failed_rule_names(filter_by_action(validation.TRIP_RULES, WARN)), ","
    )
    trips = read_valid_trips(spark, data_dir)
    return trips.select(
        "trip_id", "tip_amount", "total_amount", warnings.alias("warnings")
    )


def expect_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip with any of the demand job's warn rules that it fails."""
    warnings = F.array_join(failed_rule_names(cleaning.DEMAND_RULES), ",")
    trips = cleaning.read_clean_trips(spark, data_dir)
    return trips.select("trip_id", "passenger_count", warnings.alias("warnings"))


def filter_plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's records that pass the demand job's plausibility checks, including duplicates."""
    return cleaning.read_year_trips(spark, data_dir).filter(cleaning.is_plausible())


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the plausible records by pickup time and zone."""
    return cleaning.deduplicate_pickups(filter_plausible_trips(spark, data_dir))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's duration in minutes."""
    return read_valid_trips(spark, data_dir).select(
        "trip_id", PICKUP, DROPOFF, "trip_duration_minutes"
    )


def speed_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's speed as computed by the fare job."""
    trips = read_valid_trips(spark, data_dir)
    return trips.select(
        "trip_id", "trip_distance", "trip_duration_minutes", "speed_mph"
    )


def speed_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip's speed as computed by the demand job."""
    trips = cleaning.read_clean_trips(spark, data_dir)
    return trips.select(
        "trip_id", "trip_distance", "trip_duration_minutes", "speed_mph"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's pickup hour, day of week and date."""
    trips = read_valid_trips(spark, data_dir)
    return trips.select(
        "trip_id", PICKUP, "pickup_hour", "pickup_day_of_week", "pickup_date"
    )


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's time-of-day bucket."""
    return read_valid_trips(spark, data_dir).select(
        "trip_id", "pickup_hour", "time_of_day"
    )


def airport_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each valid trip starts or ends at an airport."""
    trips = read_valid_trips(spark, data_dir)
    return trips.select("trip_id", *ROUTE, "is_airport_pickup", "is_airport_dropoff")


def trip_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's distance category."""
    return read_valid_trips(spark, data_dir).select(
        "trip_id", "trip_distance", "trip_category"
    )


def peak_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each valid trip starts during peak hours."""
    return read_valid_trips(spark, data_dir).select(
        "trip_id", "pickup_hour", "peak_hour_flag"
    )


def multi_passenger_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each valid trip has more than one passenger."""
    trips = read_valid_trips(spark, data_dir)
    return trips.select("trip_id", "passenger_count", "multi_passenger_flag")


def conditional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marts' airport and payment shares per pickup date."""
    shares = marts.counts_and_percentages(
        airport_pickup=F.col("is_airport_pickup"),
        credit_card=paid_by("credit"),
        cash=paid_by("cash"),
    )
    return read_valid_trips(spark, data_dir).groupBy("pickup_date").agg(*shares)


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marts' exact distinct zone counts per pickup date."""
    return (
        read_valid_trips(spark, data_dir)
        .groupBy("pickup_date")
        .agg(*marts.zone_coverage())
    )


def filter_min_support(
    spark: SparkSession, data_dir: str, min_trips: int = marts.MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return the date and route combinations that meet the route mart's minimum trip count."""
    routes = marts.by_route(read_valid_trips(spark, data_dir), min_trips)
    return routes.select("pickup_date", *ROUTE, "route_trip_count")


def zone_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each zone's hourly pickups."""
    return _zone_statistics(spark, data_dir).select(
        "pickup_zone", "demand_mean", "demand_std"
    )


def zone_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and mean of each zone's recent hourly pickups."""
    return _zone_statistics(spark, data_dir).drop("demand_mean", "demand_std")


def filter_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the valid trips for the model dataset."""
    return dataset.remove_outliers(read_valid_trips(spark, data_dir))


def project_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the target and features after outlier removal and before the train/test split."""
    return dataset.select_target_and_features(filter_training_range(spark, data_dir))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment and row count for each date and pickup zone."""
    groups = read_model_rows(spark, data_dir).groupBy(
        "pickup_date", "pulocationid", "is_training"
    )
    return groups.agg(F.count("*").alias("row_count"))


def filter_split_side(
    spark: SparkSession, data_dir: str, training: bool = False
) -> DataFrame:
    """Return the test split of the model dataset, or the training split if ``training`` is set."""
    select_split = dataset.training_side if training else dataset.held_out
    return select_split(read_model_rows(spark, data_dir))


def limit_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return the deterministic sample of test rows for which predictions are stored."""
    return scoring.deterministic_sample(filter_split_side(spark, data_dir), size)


def one_hot_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each model row's time of day into four indicator columns."""
    return _encode_model_rows(spark, data_dir, dataset.time_indicators(), "time_of_day")


def one_hot_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each model row's payment type into three indicator columns."""
    return _encode_model_rows(
        spark, data_dir, dataset.payment_indicators(), "payment_type"
    )


def bool_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model row's airport flags to numeric indicators."""
    flags = ("is_airport_pickup", "is_airport_dropoff")
    return _encode_model_rows(spark, data_dir, dataset.airport_indicators(), *flags)


def capped_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's distance, duration and speed, scaled and capped at 1."""
    input_cols = (name for name, _ in dataset.SCALE_CAPS.values())
    return _encode_model_rows(spark, data_dir, dataset.scaled_inputs(), *input_cols)


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's prediction for each model row."""
    return _score_model_rows(spark, data_dir, "is_training", scoring.PREDICTED)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed, absolute and relative prediction error for each model row."""
    return _score_model_rows(
        spark, data_dir, scoring.ACTUAL, scoring.PREDICTED, *scoring.ERROR_COLUMNS
    )


def error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large-error, underprediction and overprediction flags for each model row."""
    return _score_model_rows(spark, data_dir, "prediction_error", *scoring.FLAG_COLUMNS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE, MAE and correlation on the test split without storing them."""
    return evaluation.evaluate(filter_split_side(spark, data_dir)).drop(
        "training_timestamp"
    )


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model metrics and query their table by name in SQL, as a dashboard would."""
    warehouse = one_off.with_model_rows(spark, data_dir)
    fare_job.store_metrics(warehouse)
    table_name = warehouse.name_of(fare_job.MODEL_METRICS)
    return spark.sql(f"SELECT model_type, rmse, mae, correlation FROM {table_name}")
