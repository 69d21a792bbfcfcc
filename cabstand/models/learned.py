"""Regression models for a trip's total amount, duration and high-tip probability.

All three are linear in engineered features, as tariffs are linear by design. Each is fitted on its
full training set; see :mod:`cabstand.operators.regression`.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics
from cabstand.functions.trips import (
    MAX_TRIP_MINUTES,
    ROUTE,
    has_credible_duration,
    is_high_tip,
    is_weekend,
    paid_by,
)
from cabstand.models.dataset import FEATURES, TARGET, held_out, training_side
from cabstand.models.formula import CURRENT_WEIGHTS, predict, prediction_sql
from cabstand.models.scoring import ACTUAL, PREDICTED
from cabstand.operators.regression import fit_linear
from cabstand.runtime.scratch import store
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

LEARNED_FARE_PREDICTIONS = Table(
    "learned_fare_predictions", "The test side as the learned fare model predicts it"
)
LEARNED_FARE_METRICS = Table(
    "learned_fare_metrics",
    "Test metrics of the learned fare model, and where it is saved",
)

_MILES = "trip_distance"
_MINUTES = "trip_duration_minutes"
_LOG_MILES = f"ln({_MILES} + 0.1)"
_LOG_MINUTES = f"ln({_MINUTES} + 1)"
_AIRPORT_FLAGS = ("is_airport_pickup", "is_airport_dropoff")
# Rate codes for metered fares, the flat airport fare and special fares.
_TARIFF_CONDITIONS = ("ratecodeid = 1", "ratecodeid = 2", "ratecodeid IN (3, 4, 5)")
# Spline knots on the formula's predicted price. The tip model fits a separate slope per interval.
_PRICE_KNOTS = (3, 16, 22, 28, 36, 50, 500)


def _build_ridge_regression(label_col: str, penalty: float) -> LinearRegression:
    # Without standardization, the penalty shrinks rare categories and barely affects other features.
    return LinearRegression(labelCol=label_col, regParam=penalty, standardization=False)


def fit_fare_model(df: DataFrame) -> SQLTransformer | None:
    """Fit base, per-mile and per-minute rates per tariff, with extra terms for card totals, which include tips."""
    conditions = (
        *_TARIFF_CONDITIONS,
        *(f"{tariff} AND payment_type = 1" for tariff in _TARIFF_CONDITIONS),
    )
    interactions = [
        f"IF({condition}, {feature}, 0)"
        for condition in conditions
        for feature in ("1", _MILES, _MINUTES)
    ]
    surcharges = [
        "time_of_day = 'evening'",
        "time_of_day = 'night'",
        "trip_category = 'long'",
    ]
    flags = [*_AIRPORT_FLAGS, "peak_hour_flag"]
    numeric_cols = [_MILES, _MINUTES, "passenger_count"]
    return fit_linear(
        df,
        _build_ridge_regression(TARGET, 0.05),
        [*numeric_cols, *interactions, *surcharges, *flags],
        ROUTE,
    )


def train_and_evaluate_fare_model(
    warehouse: Warehouse, df: DataFrame, model_path: str
) -> DataFrame:
    """Fit on the training set, save the model, then reload it to score the test set.

    ``model_path`` must not exist yet. Predictions and metrics are written to the warehouse. Falls
    back to the formula's prediction if the training set is empty.
    """
    test_df = held_out(df).withColumns(
        {ACTUAL: F.col(TARGET), "formula_total_amount": predict()}
    )
    if model := fit_fare_model(training_side(df)):
        model.save(model_path)
        predictions_df = SQLTransformer.load(model_path).transform(test_df)
    else:
        predictions_df = test_df.withColumn("prediction", F.col("formula_total_amount"))
    stored_df = warehouse.replace(
        LEARNED_FARE_PREDICTIONS,
        predictions_df.select(
            "trip_id",
            ACTUAL,
            "formula_total_amount",
            F.col("prediction").alias(PREDICTED),
        ),
    )
    metrics_df = stored_df.agg(
        F.lit(model_path if model else None).cast("string").alias("model_path"),
        *error_metrics(PREDICTED, ACTUAL, "row_count", "rmse", "mae", "r2"),
    )
    warehouse.replace(LEARNED_FARE_METRICS, metrics_df)
    return stored_df


def fit_duration_model(
    trips_df: DataFrame,
) -> tuple[SQLTransformer | None, float | None]:
    """Fit a trip duration model and return it with the overall pace in minutes per mile.

    Requires a ``traffic_hour`` column. The target is log-transformed because traffic has a
    multiplicative effect on duration.
    """
    model = fit_linear(
        trips_df.withColumn("log_minutes", F.ln(_MINUTES)),
        _build_ridge_regression("log_minutes", 0.0002),
        numbers=[_LOG_MILES, f"pow({_LOG_MILES}, 2)", *_AIRPORT_FLAGS],
        codes=["traffic_hour", *ROUTE],
        link=f"least(greatest(exp({{}}), 1 / 60), {MAX_TRIP_MINUTES})",
    )
    (minutes_per_mile,) = trips_df.agg(F.sum(_MINUTES) / F.sum(_MILES)).first()
    return model, minutes_per_mile


def predict_durations(trips_df: DataFrame, test_from: date) -> DataFrame:
    """Train on trips before ``test_from`` and predict the remaining trips' durations as of pickup.

    The baseline is trip distance times the training set's overall minutes per mile. Returns an empty
    DataFrame if there are no training trips.
    """
    # Encode weekday hours as 0-23 and weekend hours as 24-47.
    traffic_hour = F.col("pickup_hour") + 24 * is_weekend(
        F.col("pickup_day_of_week")
    ).cast("int")
    valid_df = trips_df.filter(has_credible_duration()).withColumn(
        "traffic_hour", traffic_hour
    )
    is_test = F.col("pickup_date") >= F.lit(test_from)
    model, minutes_per_mile = fit_duration_model(valid_df.filter(~is_test))
    if model:
        predictions_df = model.transform(valid_df.filter(is_test))
    else:
        predictions_df = valid_df.filter(F.lit(False)).withColumn(
            "prediction", F.lit(0.0)
        )
    return predictions_df.select(
        "trip_id",
        F.col(_MINUTES).alias("actual_minutes"),
        (F.col(_MILES) * F.lit(minutes_per_mile)).alias("baseline_minutes"),
        F.col("prediction").alias("predicted_minutes"),
    )


def fit_tip_model(df: DataFrame) -> SQLTransformer | None:
    """Fit a logistic regression for high tips on price and related features, as tips scale with price.

    Some riders never tip, so the probability plateaus well below 1. A piecewise-linear spline in log
    price lets the model capture this.
    """
    price_sql = prediction_sql(CURRENT_WEIGHTS)
    # Scale each feature to [0, 1] over its price interval to keep the fit well-conditioned.
    spline_features = [
        f"log({high / low}D, least(greatest({price_sql}, {low}), {high}) / {low})"
        for low, high in pairwise(_PRICE_KNOTS)
    ]
    # Materialize the training data because the solver makes several passes over it.
    train_df = store(
        df.select(F.col("high_tip").cast("double").alias("label"), *FEATURES),
        "tip-inputs",
    )
    return fit_linear(
        train_df,
        GeneralizedLinearRegression(family="binomial", regParam=0.0001, tol=1e-3),
        numbers=[
            *spline_features,
            f"{_LOG_MILES} - {_LOG_MINUTES}",
            *_AIRPORT_FLAGS,
            *_TARIFF_CONDITIONS,
        ],
        link="1 / (1 + exp(-({})))",
    )


def predict_high_tips(df: DataFrame) -> DataFrame:
    """Predict the high-tip probability for each card-paid test trip. Requires a ``tip_amount`` column.

    Only card payments are used because cash tips are not recorded and would all be labelled
    negative. The probability defaults to 0.5 if the training set is empty.
    """
    labelled_df = df.filter(
        paid_by("credit") & F.col("tip_amount").isNotNull()
    ).withColumn("high_tip", is_high_tip(F.col("tip_amount")))
    test_df = held_out(labelled_df)
    model = fit_tip_model(training_side(labelled_df))
    if model is None:
        return test_df.select("trip_id", "high_tip", F.lit(0.5).alias("probability"))
    return model.transform(test_df).select(
        "trip_id", "high_tip", F.col("prediction").alias("probability")
    )
