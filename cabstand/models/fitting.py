"""Least-squares fitting of the fare formula's weights. Each fit scans the input once."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import varies
from cabstand.models.dataset import TARGET, training_side
from cabstand.models.formula import TERMS, Weights, predict, feature_columns
from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.least_squares import Moments, moments_by_fold
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

FITTED_WEIGHTS = Table(
    "fare_weights", "Fitted weight of each term of the fare formula", key=("term",)
)
RIDGE_PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def _to_named_weights(weights: Iterable[float]) -> Weights:
    return dict(zip(TERMS, map(float, weights), strict=True))


def _compute_split_moments(df: DataFrame) -> tuple[Moments | None, Moments | None]:
    """Return the moments of the training and test sets, with ``None`` for an empty set."""
    moments_by_split = moments_by_fold(
        df, feature_columns(), F.col(TARGET), F.col("is_training")
    )
    return moments_by_split.get(True), moments_by_split.get(False)


def fit_weights(df: DataFrame) -> Weights:
    """Fit the weights by least squares. Returns an empty mapping for empty input."""
    moments = moments_by_fold(df, feature_columns(), F.col(TARGET), F.lit(0))
    return _to_named_weights(moments[0].fit()) if moments else {}


def store_weights(warehouse: Warehouse, weights: Weights) -> None:
    weights_df = create_small_dataframe(
        warehouse.spark, weights.items(), "term string, weight double"
    )
    warehouse.replace(FITTED_WEIGHTS, weights_df)


def load_weights(warehouse: Warehouse) -> Weights:
    """Load the stored weights for use with :func:`cabstand.models.scoring.score`."""
    return dict(warehouse.read(FITTED_WEIGHTS).collect())


def train(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Fit on the training set and store the weights. Returns each weight with the train and test RMSE."""
    train_moments, test_moments = _compute_split_moments(df)
    results = []
    if train_moments:
        weights = train_moments.fit()
        store_weights(warehouse, _to_named_weights(weights))
        errors = (
            train_moments.rmse(weights),
            test_moments.rmse(weights) if test_moments else None,
        )
        results = [
            (term, weight, *errors) for term, weight in load_weights(warehouse).items()
        ]
    schema = "term string, weight double, train_rmse double, test_rmse double"
    return create_small_dataframe(warehouse.spark, results, schema)


def tune_ridge_penalty(
    warehouse: Warehouse,
    df: DataFrame,
    penalties: Sequence[float] = RIDGE_PENALTIES,
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate ridge penalties on the training set, then refit with the best and store the weights.

    Folds are grouped by day to avoid leakage between correlated same-day trips. Ties go to the
    larger penalty. With fewer than two non-empty folds, the result is empty and nothing is stored.
    """
    fold = F.pmod(F.unix_date("pickup_date"), F.lit(num_folds))
    by_fold = moments_by_fold(training_side(df), feature_columns(), F.col(TARGET), fold)
    fold_moments = [by_fold[fold_id] for fold_id in sorted(by_fold)]
    trials = []
    if len(fold_moments) >= 2:
        scores = {
            penalty: _cross_validate(fold_moments, penalty) for penalty in penalties
        }
        best_penalty = min(scores, key=lambda penalty: (scores[penalty][0], -penalty))
        store_weights(
            warehouse,
            _to_named_weights(reduce(operator.add, fold_moments).fit(best_penalty)),
        )
        trials = [
            (penalty, *score, penalty == best_penalty)
            for penalty, score in scores.items()
        ]
    schema = "penalty double, cv_rmse double, worst_fold_rmse double, is_best boolean"
    return create_small_dataframe(warehouse.spark, trials, schema)


def _cross_validate(
    fold_moments: Sequence[Moments], penalty: float
) -> tuple[float, float]:
    """Return the pooled and worst-fold RMSE from k-fold cross-validation."""
    squared_errors = []
    for fold in fold_moments:
        train_moments = reduce(
            operator.add, (other for other in fold_moments if other is not fold)
        )
        squared_errors.append(fold.squared_error(train_moments.fit(penalty)))
    pooled_mse = sum(squared_errors) / sum(fold.rows for fold in fold_moments)
    worst_mse = max(sse / fold.rows for sse, fold in zip(squared_errors, fold_moments))
    return math.sqrt(pooled_mse), math.sqrt(worst_mse)


def compute_term_importance(df: DataFrame) -> DataFrame:
    """Compute drop-column importance: the test RMSE after refitting without each non-intercept term.

    Unlike weight magnitude, this accounts for correlated terms. All refits share one scan. Returns
    an empty DataFrame if the training or test set is empty.
    """
    train_moments, test_moments = _compute_split_moments(df)
    results = []
    if train_moments and test_moments:
        weights = train_moments.fit()
        full_rmse = test_moments.rmse(weights)
        for index, term in list(enumerate(TERMS))[1:]:
            reduced_rmse = test_moments.without(index).rmse(
                train_moments.without(index).fit()
            )
            results.append(
                (
                    term,
                    weights[index],
                    full_rmse,
                    reduced_rmse,
                    reduced_rmse - full_rmse,
                )
            )
    schema = "term string, weight double, test_rmse double, test_rmse_without double, rmse_increase double"
    return create_small_dataframe(df.sparkSession, results, schema)


def fit_per_zone(
    df: DataFrame, min_rows: int = 30, max_squared_correlation: float = 0.9999
) -> DataFrame:
    """Fit a distance-and-duration fare model per pickup zone and compare it with the city-wide formula.

    Zones with too few training rows, or with constant or collinear features, are excluded. With two
    features, the weights and test error have a closed form in means and covariances, so all zones
    are fitted in one aggregation that is unaffected by data skew.
    """
    variables = {"x": "trip_distance", "t": "trip_duration_minutes", "y": TARGET}

    def aggregate_moments(in_split: Column) -> Column:
        values = {
            name: F.when(in_split, F.col(column)) for name, column in variables.items()
        }
        pairs = ("xx", "xt", "tt", "xy", "ty", "yy")
        return F.struct(
            F.count_if(in_split).alias("rows"),
            (varies(values["x"]) & varies(values["t"])).alias("inputs_vary"),
            *(F.avg(value).alias(name) for name, value in values.items()),
            *(F.covar_pop(values[a], values[b]).alias(a + b) for a, b in pairs),
        )

    is_training = F.col("is_training")
    formula_error = F.col("formula_error")
    zone_stats_df = (
        df.filter(F.col("pulocationid").isNotNull())
        .withColumn("formula_error", F.when(~is_training, predict() - F.col(TARGET)))
        .groupBy("pulocationid")
        .agg(
            aggregate_moments(is_training).alias("fit"),
            aggregate_moments(~is_training).alias("test"),
            F.sqrt(F.avg(formula_error * formula_error)).alias("formula_rmse"),
        )
    )

    fit, test = F.col("fit"), F.col("test")
    not_collinear = (
        fit["xt"] * fit["xt"] < max_squared_correlation * fit["xx"] * fit["tt"]
    )
    determinant = fit["xx"] * fit["tt"] - fit["xt"] * fit["xt"]
    fitted_df = zone_stats_df.filter(
        (fit["rows"] >= min_rows) & fit["inputs_vary"] & not_collinear
    ).withColumns(
        {
            "per_mile": (fit["tt"] * fit["xy"] - fit["xt"] * fit["ty"]) / determinant,
            "per_minute": (fit["xx"] * fit["ty"] - fit["xt"] * fit["xy"]) / determinant,
        }
    )

    a, b = F.col("per_mile"), F.col("per_minute")
    intercept = fit["y"] - a * fit["x"] - b * fit["t"]
    error_mean = intercept + a * test["x"] + b * test["t"] - test["y"]
    error_variance = (
        a * a * test["xx"]
        + b * b * test["tt"]
        + test["yy"]
        + 2 * (a * b * test["xt"] - a * test["xy"] - b * test["ty"])
    )
    return fitted_df.select(
        "pulocationid",
        fit["rows"].alias("train_rows"),
        test["rows"].alias("test_rows"),
        intercept.alias("intercept"),
        "per_mile",
        "per_minute",
        F.sqrt(error_mean * error_mean + F.greatest(error_variance, F.lit(0.0))).alias(
            "test_rmse"
        ),
        "formula_rmse",
    )
