"""Entry points for scoring, evaluating, fitting and registering models from a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.defaults import BASELINE_PERIOD, HOLDOUT_START, RETRAINING_PERIOD
from cabstand.functions.clock import Period, timestamp_ntz_literal
from cabstand.models import (
    diagnostics,
    drift,
    evaluation,
    fitting,
    intervals,
    learned,
    registry,
    root_causes,
)
from cabstand.models.calibration import compute_calibration_curve
from cabstand.models.dataset import (
    TARGET,
    compare_splits,
    held_out,
    numeric_inputs,
    read_model_rows,
)
from cabstand.models.formula import CURRENT_WEIGHTS, ORIGINAL_WEIGHTS
from cabstand.models.scoring import (
    ACTUAL,
    ERROR_COLUMNS,
    FLAG_COLUMNS,
    PREDICTED,
    score,
)
from cabstand.sources.datasets import read_model_requests
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.validation import read_valid_trips


def _read_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_out(read_model_rows(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the model dataset as indicator columns and scaled, capped numeric features."""
    encoded_cols = (column.alias(name) for name, column in numeric_inputs().items())
    return read_model_rows(spark, data_dir).select(
        "trip_id", "is_training", TARGET, *encoded_cols
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current train/test split (about 90/10) with a true 80/20 split."""
    return compare_splits(read_model_rows(spark, data_dir))


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formula's prediction, errors and flags for every valid trip."""
    scored_df = score(read_valid_trips(spark, data_dir), actual="total_amount")
    return scored_df.select(
        "trip_id", "pickup_date", ACTUAL, PREDICTED, *ERROR_COLUMNS, *FLAG_COLUMNS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original and improved formulas on the same test set."""
    formulas = {"original": ORIGINAL_WEIGHTS, "improved": CURRENT_WEIGHTS}
    metrics = ("row_count", "rmse", "mae", "bias", "r2", "correlation")
    return evaluation.compare_formulas(
        _read_test_rows(spark, data_dir), "formula", formulas, metrics
    )


def model_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test of the improved formula against the original, overall and per category."""
    return evaluation.run_paired_t_test(_read_test_rows(spark, data_dir))


def model_gain_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the improved formula's reduction in RMSE and MAE."""
    return evaluation.bootstrap_gain(_read_test_rows(spark, data_dir), seed=seed)


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the formula's absolute errors on the full test set, with exact quantiles."""
    return diagnostics.summarize_errors(score(_read_test_rows(spark, data_dir)))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the absolute error over all valid trips."""
    scored_df = score(read_valid_trips(spark, data_dir), actual="total_amount")
    return diagnostics.estimate_error_quantiles(scored_df)


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test errors by each of seven trip attributes."""
    return diagnostics.compute_segment_errors(score(_read_test_rows(spark, data_dir)))


def worst_predictions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the test trips with the largest errors per category, with charges that may explain them."""
    df = read_model_rows(spark, data_dir, carry=diagnostics.UNMODELLED_CHARGES)
    return diagnostics.get_worst_predictions_by_category(score(held_out(df)), count)


def daily_model_metrics(
    spark: SparkSession, data_dir: str, max_rmse: float = 20
) -> DataFrame:
    """Compute the formula's daily test metrics, using ``max_rmse`` as the alert threshold."""
    return diagnostics.compute_daily_errors(
        score(_read_test_rows(spark, data_dir)), max_rmse
    )


def error_root_causes(spark: SparkSession, data_dir: str, causes: int = 5) -> DataFrame:
    """Find the trip segments that best explain the formula's large errors and suggest a term for each."""
    return root_causes.explain_errors(
        score(read_model_rows(spark, data_dir, carry=["vendorid"])), causes
    )


def feature_drift(
    spark: SparkSession, data_dir: str, baseline: Period = BASELINE_PERIOD
) -> DataFrame:
    """Measure weekly feature and target drift (PSI) against the baseline period."""
    return drift.compute_psi(read_model_rows(spark, data_dir), baseline)


def error_drift(
    spark: SparkSession, data_dir: str, baseline: Period = BASELINE_PERIOD
) -> DataFrame:
    """Check each week's test error distribution for drift from the baseline period."""
    return drift.detect_error_drift(score(_read_test_rows(spark, data_dir)), baseline)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after merging all requests: one active version per model, the rest archived."""
    registry_df = registry.merge_requests(
        Warehouse.scratch(spark), read_model_requests(spark, data_dir)
    )
    return registry_df.select(
        *registry.VERSION_KEY,
        "model_status",
        "registration_id",
        "registered_at",
        "first_registered_at",
        "request_count",
        "description",
    )


def rank_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the registered versions of each model by test error."""
    return registry.rank_versions(
        _read_test_rows(spark, data_dir), read_model_requests(spark, data_dir)
    )


def score_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip with the model version that was active at pickup time."""
    scored_df = registry.score_as_deployed(
        read_valid_trips(spark, data_dir), read_model_requests(spark, data_dir)
    )
    return scored_df.select(
        "trip_id",
        "registration_id",
        "model_version",
        PREDICTED,
        F.col("total_amount").alias(ACTUAL),
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, period: Period = RETRAINING_PERIOD
) -> DataFrame:
    """Refit the formula on a period and promote it if it outperforms the version active at the time."""
    warehouse = Warehouse.scratch(spark)
    registered_by_period_end = F.col("registered_at") < timestamp_ntz_literal(
        period.last + timedelta(days=1)
    )
    registry.merge_requests(
        warehouse, read_model_requests(spark, data_dir).filter(registered_by_period_end)
    )
    return registry.retrain(warehouse, read_model_rows(spark, data_dir), period)


def fit_fare_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the formula's ten weights by least squares instead of setting them manually."""
    return fitting.train(Warehouse.scratch(spark), read_model_rows(spark, data_dir))


def tune_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation error for each ridge penalty and flag the best one."""
    return fitting.tune_ridge_penalty(
        Warehouse.scratch(spark), read_model_rows(spark, data_dir)
    )


def fare_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in test error when the formula is refitted without each term."""
    return fitting.compute_term_importance(read_model_rows(spark, data_dir))


def fare_quote_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the formula's 90% prediction intervals and their coverage on the test set."""
    return intervals.compute_quote_intervals(score(read_model_rows(spark, data_dir)))


def zone_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple fare model per pickup zone and compare it with the city-wide formula."""
    return fitting.fit_per_zone(read_model_rows(spark, data_dir))


def learned_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a model that adds tariff, payment type and zone features."""
    warehouse = Warehouse.scratch(spark)
    df = read_model_rows(spark, data_dir)
    return learned.train_and_evaluate_fare_model(
        warehouse, df, f"{warehouse.root}/learned_fare_model"
    )


def eta_model(
    spark: SparkSession, data_dir: str, test_from: date = HOLDOUT_START
) -> DataFrame:
    """Train on trips before ``test_from`` and return predicted and actual durations for the rest."""
    return learned.predict_durations(read_valid_trips(spark, data_dir), test_from)


def high_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-tip probability and actual label for each card-paid test trip."""
    return learned.predict_high_tips(
        read_model_rows(spark, data_dir, carry=["tip_amount"])
    )


def tip_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tip model's calibration curve (predicted vs. observed high-tip rate) on the test set."""
    return compute_calibration_curve(high_tip_model(spark, data_dir), "high_tip")
