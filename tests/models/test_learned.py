"""Test the learned models for holdout accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from cabstand.defaults import HOLDOUT_START
from cabstand.functions.clock import timestamp_ntz_literal
from cabstand.functions.trips import DROPOFF, PICKUP, has_credible_duration
from cabstand.models import learned, queries
from cabstand.models.calibration import compute_calibration_curve
from cabstand.models.dataset import (
    FEATURES,
    TARGET,
    held_out,
    model_rows,
    read_model_rows,
)
from cabstand.operators.frames import create_small_dataframe
from cabstand.trips.validation import (
    read_valid_trips,
    valid_trips,
    with_derived_columns,
)
from tests.comparing import to_pandas, assert_same_rows, run_sql_definition
from tests.made_up import make_df, trip, write_data_folder

MODEL_QUERIES = [
    queries.learned_fare_predictions,
    queries.eta_model,
    queries.high_tip_model,
]


def mean_absolute_error(pdf, prediction_col, label_col):
    return (pdf[prediction_col] - pdf[label_col]).abs().mean()


def replace_in_test_split(column, value):
    return F.when(F.col("is_training"), F.col(column)).otherwise(value)


def test_fare_model_outperforms_formula(spark, sample_dir):
    predictions = queries.learned_fare_predictions(spark, sample_dir)
    reference_cols = ["trip_id", "actual_total_amount", "formula_total_amount"]
    expected = run_sql_definition("scored_test_rows", sample_dir).rename_columns(
        {"predicted_total_amount": reference_cols[-1]}
    )
    assert_same_rows(
        predictions.select(*reference_cols), expected.select(reference_cols)
    )
    pdf = to_pandas(predictions)
    formula_mae = mean_absolute_error(
        pdf, "formula_total_amount", "actual_total_amount"
    )
    assert (
        mean_absolute_error(pdf, "predicted_total_amount", "actual_total_amount")
        <= 0.85 * formula_mae
    )


def test_saved_fare_model_needs_only_features_and_ignores_test_labels(
    spark, warehouse, awkward_dir, tmp_path
):
    df = read_model_rows(spark, awkward_dir)
    stored_df = learned.train_and_evaluate_fare_model(
        warehouse, df, str(tmp_path / "model")
    )
    stored_pdf = to_pandas(stored_df)
    assert np.isfinite(stored_pdf.predicted_total_amount).all()
    metrics = warehouse.read(learned.LEARNED_FARE_METRICS).first()
    assert metrics.mae == pytest.approx(
        mean_absolute_error(stored_pdf, "predicted_total_amount", "actual_total_amount")
    )

    perturbed_df = df.withColumn(TARGET, replace_in_test_split(TARGET, 400.0))
    learned.train_and_evaluate_fare_model(
        warehouse, perturbed_df, str(tmp_path / "other")
    )
    features_df = held_out(df).select("trip_id", *FEATURES)
    rescored_df = SQLTransformer.load(str(tmp_path / "other")).transform(features_df)
    assert_same_rows(
        rescored_df.select(
            "trip_id", F.col("prediction").alias("predicted_total_amount")
        ),
        stored_df.select("trip_id", "predicted_total_amount"),
    )


def fit_and_predict_fares(spark, records):
    df = model_rows(valid_trips(make_df(spark, records)))
    return [
        row.prediction
        for row in learned.fit_fare_model(df).transform(df).sort("trip_id").collect()
    ]


def test_fare_model_learns_per_zone_weights(spark):
    totals = {189: 10.0, 999: 90.0, 0: 30.0, None: 60.0, -(2**31): 45.0}
    records = [
        trip(pulocationid=zone, total_amount=total) for zone, total in totals.items()
    ]
    assert fit_and_predict_fares(spark, records) == pytest.approx(
        list(totals.values()), abs=1
    )


def test_fare_model_learns_price_per_mile_within_single_route(spark):
    records = [
        trip(trip_distance=miles / 5, total_amount=3.0 + miles)
        for miles in range(10, 50)
    ]
    assert fit_and_predict_fares(spark, records) == pytest.approx(
        [row["total_amount"] for row in records], abs=0.1
    )


def test_duration_model_outperforms_constant_pace_baseline(spark, sample_dir):
    pdf = to_pandas(queries.eta_model(spark, sample_dir))
    baseline_mae = mean_absolute_error(pdf, "baseline_minutes", "actual_minutes")
    assert (
        mean_absolute_error(pdf, "predicted_minutes", "actual_minutes")
        <= 0.8 * baseline_mae
    )


def test_holdout_actual_and_baseline_durations_match_reference_sql(spark, awkward_dir):
    result_df = queries.eta_model(spark, awkward_dir).drop("predicted_minutes")
    assert_same_rows(
        result_df, run_sql_definition("constant_pace_minutes", awkward_dir)
    )


def test_holdout_durations_do_not_leak_into_predictions(spark, awkward_dir):
    trips = read_valid_trips(spark, awkward_dir).where(has_credible_duration())
    is_holdout = F.col(PICKUP) >= timestamp_ntz_literal(HOLDOUT_START)
    dropoff = F.when(is_holdout, F.col(PICKUP) + F.lit(timedelta(minutes=1))).otherwise(
        F.col(DROPOFF)
    )
    original_preds, perturbed_preds = (
        learned.predict_durations(df, HOLDOUT_START).drop("actual_minutes")
        for df in (trips, with_derived_columns(trips.withColumn(DROPOFF, dropoff)))
    )
    assert_same_rows(original_preds, perturbed_preds)
    minutes = to_pandas(original_preds).predicted_minutes
    assert len(minutes) == trips.where(is_holdout).count()
    assert (np.isfinite(minutes) & (minutes > 0)).all()


def test_tip_model_meets_auc_threshold_and_outperforms_base_rate(spark, sample_dir):
    pdf = to_pandas(queries.high_tip_model(spark, sample_dir))
    n_pos = pdf.high_tip.sum()
    n_neg = (~pdf.high_tip).sum()
    roc_auc = (pdf.probability.rank()[pdf.high_tip].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert roc_auc >= 0.8
    assert ((pdf.probability - pdf.high_tip) ** 2).mean() < pdf.high_tip.var(ddof=0)


def test_holdout_tips_do_not_leak_into_predictions(spark, awkward_dir):
    df = read_model_rows(spark, awkward_dir, carry=["tip_amount"]).dropna(
        subset="tip_amount"
    )
    perturbed_df = df.withColumn("tip_amount", replace_in_test_split("tip_amount", 9.0))
    original_preds, perturbed_preds = (
        learned.predict_high_tips(variant).drop("high_tip")
        for variant in (df, perturbed_df)
    )
    assert_same_rows(original_preds, perturbed_preds)
    assert to_pandas(original_preds).probability.between(0, 1).all()


def test_tip_model_is_invariant_to_replicating_training_rows(spark, awkward_dir):
    df = read_model_rows(spark, awkward_dir, carry=["tip_amount"])
    replicated_df = df.withColumn(
        "copy", F.expr("explode(sequence(1, IF(is_training, 500, 1)))")
    )
    assert_same_rows(
        learned.predict_high_tips(replicated_df), learned.predict_high_tips(df)
    )


def test_calibration_curve_distinguishes_calibrated_and_overconfident_bins(spark):
    calibrated = [(0.25, n < 20) for n in range(100)]
    overconfident = [(1.0, n < 5) for n in range(10)]
    predictions = create_small_dataframe(
        spark, calibrated + overconfident, "probability double, came boolean"
    )
    assert [
        tuple(row)
        for row in compute_calibration_curve(predictions, "came")
        .orderBy("probability_from")
        .collect()
    ] == [
        pytest.approx((0.2, 100, 0.25, 0.2, 0.1334, 0.2888, True), abs=1e-4),
        pytest.approx((0.9, 10, 1.0, 0.5, 0.2366, 0.7634, False), abs=1e-4),
    ]


def test_tip_model_has_low_expected_calibration_error(spark, sample_dir):
    bins = to_pandas(queries.tip_model_calibration(spark, sample_dir))
    calibration_errors = (bins.mean_probability - bins.observed_share).abs()
    assert np.average(calibration_errors, weights=bins.row_count) < 0.05


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_predicts_for_unseen_zone_with_single_training_trip(spark, tmp_path, query):
    records = [
        trip("2024-01-01", pulocationid=132),
        trip("2024-03-23", pulocationid=1, dolocationid=None),
    ]
    (row,) = query(spark, write_data_folder(tmp_path, taxi_trips=records)).collect()
    assert 0 <= row[-1] < 100


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
