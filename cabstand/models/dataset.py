"""Dataset preparation for the fare model: outlier removal, train/test split and feature encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent
from cabstand.functions.encoding import capped_scale, one_hot
from cabstand.functions.trips import (
    PAYMENT_CODES,
    TIMES_OF_DAY,
    has_credible_duration,
    get_record_number_columns,
)
from cabstand.operators.frames import explode_variants
from cabstand.trips.validation import read_valid_trips

TARGET = "target_total_amount"
# Feature columns available to a fare model, in storage order.
FEATURES = (
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "time_of_day",
    "pulocationid",
    "dolocationid",
    "is_airport_pickup",
    "is_airport_dropoff",
    "payment_type",
    "ratecodeid",
    "pickup_date",
    "trip_category",
    "peak_hour_flag",
    "multi_passenger_flag",
)
# Values must be strictly between 0 and these limits, even if the job's validation rules are relaxed.
OUTLIER_THRESHOLDS = {"trip_distance": 100, "total_amount": 500, "passenger_count": 7}
# Scaled feature name -> (source column, value that maps to 1).
SCALE_CAPS = {
    "trip_distance_norm": ("trip_distance", 50),
    "trip_duration_norm": ("trip_duration_minutes", 120),
    "speed_norm": ("speed_mph", 60),
}


def remove_outliers(
    trips: DataFrame, upper_bounds: Mapping[str, float] = OUTLIER_THRESHOLDS
) -> DataFrame:
    """Keep trips with a plausible duration, a positive fare, and positive values below ``upper_bounds``."""
    is_inlier = has_credible_duration() & (F.col("fare_amount") > 0)
    for name, limit in upper_bounds.items():
        is_inlier &= (F.col(name) > 0) & (F.col(name) < limit)
    return trips.filter(is_inlier)


def is_training_row(*, signed: bool = True, threshold: int = 80) -> Column:
    """Return whether a row is in the training set. Trips with the same pickup date and zone share a split.

    The split is assigned by a hash modulo 100. A signed remainder is below 80 for every negative
    hash, so about 90% of the groups go to training. This is the default because registered models
    were evaluated on that split. Use ``signed=False`` for a true 80/20 split.
    """
    # Cast to int because equal values hash differently across integer widths.
    split_hash = F.hash(F.col("pickup_date"), F.col("pulocationid").try_cast("int"))
    return (split_hash % 100 if signed else F.pmod(split_hash, F.lit(100))) < threshold


def select_target_and_features(
    trips: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the record number (if present), target, features and the passthrough columns in ``carry``."""
    return trips.select(
        *get_record_number_columns(trips),
        F.col("total_amount").alias(TARGET),
        *FEATURES,
        *carry,
    )


def model_rows(
    trips: DataFrame, carry: Sequence[str] = (), *, signed_split: bool = True
) -> DataFrame:
    """Build the dataset from valid trips: remove outliers, select model columns and add ``is_training``."""
    rows = select_target_and_features(remove_outliers(trips), carry)
    return rows.withColumn("is_training", is_training_row(signed=signed_split))


def training_side(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("is_training"))


def held_out(rows: DataFrame) -> DataFrame:
    """Return the test set."""
    return rows.filter(~F.col("is_training"))


def read_model_rows(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the dataset directly from the raw records in ``data_dir``."""
    return model_rows(read_valid_trips(spark, data_dir), carry)


def time_indicators() -> dict[str, Column]:
    return one_hot(
        F.col("time_of_day"), "time", {name: [name] for name in TIMES_OF_DAY}
    )


def payment_indicators() -> dict[str, Column]:
    return one_hot(F.col("payment_type"), "payment", PAYMENT_CODES)


def airport_indicators() -> dict[str, Column]:
    """Return numeric airport pickup and dropoff flags, which are null for unknown zones."""
    endpoints = ("pickup", "dropoff")
    return {
        f"airport_{endpoint}_flag": F.col(f"is_airport_{endpoint}").cast("double")
        for endpoint in endpoints
    }


def scaled_inputs() -> dict[str, Column]:
    return {
        name: capped_scale(F.col(source), cap)
        for name, (source, cap) in SCALE_CAPS.items()
    }


def numeric_inputs() -> dict[str, Column]:
    """Return all twelve encoded features. Vocabularies and caps are fixed, so no fitting is needed."""
    return (
        time_indicators()
        | payment_indicators()
        | airport_indicators()
        | scaled_inputs()
    )


def compare_splits(rows: DataFrame) -> DataFrame:
    """Compare train and test sizes and target statistics under the signed and non-negative split rules."""
    split_rules = {
        "signed": [is_training_row(signed=True).alias("is_training")],
        "nonnegative": [is_training_row(signed=False).alias("is_training")],
    }
    group_stats = rows.groupBy("pickup_date", "pulocationid").agg(
        F.count("*").alias("rows"),
        F.avg(TARGET).alias("mean"),
        F.var_pop(TARGET).alias("variance"),
    )
    row_count = F.sum("rows")
    mean = F.sum(F.col("rows") * F.col("mean")) / row_count
    sum_of_squares = (
        F.sum(F.col("rows") * (F.col("variance") + F.col("mean") ** 2))
        - row_count * mean**2
    )
    split_stats = (
        group_stats.select(
            "rows", "mean", "variance", explode_variants("split_rule", split_rules)
        )
        .groupBy("split_rule", "is_training")
        .agg(
            row_count.alias("row_count"),
            F.count("*").alias("group_count"),
            mean.alias("target_mean"),
            F.sqrt(
                F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), row_count - 1)
            ).alias("target_std"),
        )
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("split_rule"))
    return split_stats.select(
        "split_rule",
        "is_training",
        "row_count",
        "group_count",
        percent("row_count", total_rows).alias("row_pct"),
        "target_mean",
        "target_std",
    )
