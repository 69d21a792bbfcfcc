"""The fare formula: a linear model of ten terms, each a weighted feature with an optional condition.

Evaluation, scoring, fitting and the registry all share these term definitions, which keeps them
consistent. A model is fully defined by one weight per term.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.text import quoted

Weights = Mapping[str, float | None]

# Maps each term to its SQL feature expression and, for surcharges, its condition. Terms are summed in
# this order, which affects floating-point rounding and so the sign of near-zero errors.
TERMS = {
    "intercept": ("1", None),
    "per_mile": ("trip_distance", None),
    "per_minute": ("trip_duration_minutes", None),
    "evening": ("1", "time_of_day = 'evening'"),
    "night": ("1", "time_of_day = 'night'"),
    "airport_pickup": ("1", "is_airport_pickup"),
    "airport_dropoff": ("1", "is_airport_dropoff"),
    "per_passenger": ("passenger_count", None),
    "peak_per_mile": ("trip_distance", "peak_hour_flag = 1"),
    "long_trip": ("1", "trip_category = 'long'"),
}

# Manually set weights: the initial release, and the current version with two more surcharges.
ORIGINAL_WEIGHTS: Weights = {
    "intercept": 3.0,
    "per_mile": 2.5,
    "per_minute": 0.5,
    "evening": 2.0,
    "night": 3.0,
    "airport_pickup": 5.0,
    "airport_dropoff": 5.0,
    "per_passenger": 0.5,
}
CURRENT_WEIGHTS: Weights = {**ORIGINAL_WEIGHTS, "peak_per_mile": 0.8, "long_trip": 4.0}
CURRENT_VERSION = "v1.0"


def _term_to_sql(name: str, weight_sql: str) -> str:
    feature_sql, condition = TERMS[name]
    term_sql = f"{weight_sql} * {feature_sql}"
    return term_sql if condition is None else f"IF({condition}, {term_sql}, 0)"


def feature_columns() -> list[Column]:
    """Return the feature column for each term, in ``TERMS`` order."""
    return [F.expr(_term_to_sql(name, "1D")) for name in TERMS]


def prediction_sql(weights: Weights) -> str:
    """Build the SQL expression for a valid trip's predicted total. Missing or null weights default to 0."""
    return " + ".join(
        _term_to_sql(name, f"double('{float(weights.get(name) or 0)}')")
        for name in TERMS
    )


def predict(weights: Weights = CURRENT_WEIGHTS) -> Column:
    return F.expr(prediction_sql(weights))


def predict_with_weights_column(weights_col: str) -> Column:
    """Like :func:`predict`, but read per-row weights from a struct column."""
    return F.expr(
        " + ".join(
            _term_to_sql(name, f"coalesce({quoted(weights_col)}.{name}, 0)")
            for name in TERMS
        )
    )


def weights_struct(weights: Weights) -> Column:
    """Convert weights to the struct column used to store them in tables."""
    return F.struct(
        *(F.lit(weights.get(name)).cast("double").alias(name) for name in TERMS)
    )
