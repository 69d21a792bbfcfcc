"""Score trips with the fare formula and compute per-trip prediction errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent
from cabstand.functions.trips import flag, get_record_number_columns
from cabstand.models.dataset import TARGET
from cabstand.models.formula import CURRENT_WEIGHTS, Weights, predict

HIGH_ERROR_THRESHOLD = 10
ACTUAL = "actual_total_amount"
PREDICTED = "predicted_total_amount"
ERROR_COLUMNS = ("prediction_error", "absolute_error", "error_percentage")
FLAG_COLUMNS = ("high_error_flag", "under_prediction_flag", "over_prediction_flag")
# Features stored with each sampled prediction to help explain it.
SAMPLE_FEATURES = (
    "trip_distance",
    "trip_duration_minutes",
    "trip_category",
    "peak_hour_flag",
    "multi_passenger_flag",
    "pickup_hour",
    "time_of_day",
    "is_airport_pickup",
    "is_airport_dropoff",
    "passenger_count",
)


def score(
    df: DataFrame,
    actual: str = TARGET,
    weights: Weights = CURRENT_WEIGHTS,
    high_error_threshold: float = HIGH_ERROR_THRESHOLD,
) -> DataFrame:
    """Add the actual and predicted totals, error columns and error flags.

    The error is predicted minus actual. No flag is set for an exact prediction or a null total.
    """
    error = F.col(PREDICTED) - F.col(ACTUAL)
    return df.withColumns(
        {ACTUAL: F.col(actual), PREDICTED: predict(weights)}
    ).withColumns(
        {
            "prediction_error": error,
            "absolute_error": F.abs(error),
            "error_percentage": percent(F.abs(error), ACTUAL),
            "high_error_flag": flag(F.abs(error) > high_error_threshold),
            "under_prediction_flag": flag(error < 0),
            "over_prediction_flag": flag(error > 0),
        }
    )


def deterministic_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows with the lowest ``trip_id``, or the lowest row hash if that column is absent.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    # Without the coalesce, Spark pushes a later projection below the limit and then sorts all rows.
    return (
        df.orderBy(get_record_number_columns(df) or F.xxhash64(*df.columns))
        .limit(sample_size)
        .coalesce(1)
    )


def prediction_sample(
    df: DataFrame, sample_size: int, weights: Weights = CURRENT_WEIGHTS
) -> DataFrame:
    """Return a deterministic sample of model rows with features, prediction, errors and flags."""
    scored_df = score(deterministic_sample(df, sample_size), weights=weights)
    return scored_df.select(
        *get_record_number_columns(df),
        *SAMPLE_FEATURES,
        ACTUAL,
        PREDICTED,
        *ERROR_COLUMNS,
        *FLAG_COLUMNS,
    )
