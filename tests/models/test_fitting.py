"""Compare models fitted from single-pass sufficient statistics with NumPy fits on row-level data."""

import numpy as np
import pytest

from cabstand.models import fitting, queries
from cabstand.models.dataset import TARGET, held_out, model_rows, read_model_rows
from cabstand.models.evaluation import evaluate
from cabstand.models.formula import TERMS
from cabstand.trips.validation import valid_trips
from tests.comparing import to_pandas, run_sql_definition_as_pandas, run_sql
from tests.made_up import make_df, trip


def build_design_matrix(pdf):
    columns = [
        np.ones(len(pdf)),
        pdf.trip_distance,
        pdf.trip_duration_minutes,
        pdf.time_of_day == "evening",
        pdf.time_of_day == "night",
        pdf.is_airport_pickup.eq(True),
        pdf.is_airport_dropoff.eq(True),
        pdf.passenger_count,
        pdf.trip_distance * pdf.peak_hour_flag,
        pdf.trip_category == "long",
    ]
    return np.column_stack(columns).astype(float)


def solve_ridge_regression(pdf, terms=range(10), penalty=0.0):
    """Return ten weights, 0 for excluded terms. The L2 penalty is applied by augmenting the design matrix."""
    terms = list(terms)
    penalty_rows = np.sqrt(penalty * len(pdf)) * np.eye(10)[1:]
    design_matrix = np.vstack([build_design_matrix(pdf), penalty_rows])[:, terms]
    weights = np.zeros(10)
    weights[terms] = np.linalg.lstsq(
        design_matrix, np.append(pdf[TARGET], np.zeros(9))
    )[0]
    return weights


def errors(pdf, weights):
    return build_design_matrix(pdf) @ weights - pdf[TARGET].to_numpy()


def rmse(misses):
    return np.sqrt(np.mean(misses**2)) if len(misses) else np.nan


def train_test_split(data_dir):
    pdf = run_sql_definition_as_pandas("training_data", data_dir)
    return pdf[pdf.is_training], pdf[~pdf.is_training]


def test_weights_match_ordinary_least_squares(spark, filled_dir):
    train_pdf, test_pdf = train_test_split(filled_dir)
    weights = solve_ridge_regression(train_pdf)
    actual = to_pandas(queries.fit_fare_weights(spark, filled_dir))
    assert actual.set_index("term").weight.to_dict() == pytest.approx(
        dict(zip(TERMS, weights, strict=True))
    )
    assert list(actual.train_rmse) == pytest.approx(
        [rmse(errors(train_pdf, weights))] * 10
    )
    assert list(actual.test_rmse) == pytest.approx(
        [rmse(errors(test_pdf, weights))] * 10
    )


def test_collinear_features_get_zero_weight(spark):
    # Every trip takes two minutes per mile, has one passenger and starts in the evening rush hour.
    records = [
        trip("2024-01-10 18:00", 2 * n, trip_distance=n, total_amount=5 + 3 * n)
        for n in range(1, 9)
    ]
    weights = fitting.fit_weights(model_rows(valid_trips(make_df(spark, records))))
    assert weights == pytest.approx(
        dict.fromkeys(TERMS, 0) | {"intercept": 5, "per_mile": 3}
    )


def test_stored_weights_reproduce_reported_rmse(spark, warehouse, awkward_dir):
    df = read_model_rows(spark, awkward_dir)
    reported_rmse = fitting.train(warehouse, df).first().test_rmse
    assert evaluate(
        held_out(df), fitting.load_weights(warehouse)
    ).first().rmse == pytest.approx(reported_rmse)


def test_cross_validation_groups_folds_by_day_and_stores_best_model(
    spark, warehouse, filled_dir
):
    train_pdf, _ = train_test_split(filled_dir)
    fold_ids = train_pdf.pickup_date.to_numpy("datetime64[D]").astype(int) % 5
    trials = fitting.tune_ridge_penalty(
        warehouse, read_model_rows(spark, filled_dir)
    ).collect()
    assert [trial.penalty for trial in trials] == [0.0001, 0.001, 0.01, 0.1, 1]
    for trial in trials:
        fold_errors = [
            errors(
                train_pdf[fold_ids == fold],
                solve_ridge_regression(
                    train_pdf[fold_ids != fold], penalty=trial.penalty
                ),
            )
            for fold in set(fold_ids)
        ]
        assert trial.cv_rmse == pytest.approx(rmse(np.concatenate(fold_errors)))
        assert trial.worst_fold_rmse == pytest.approx(max(map(rmse, fold_errors)))
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert best_trial.cv_rmse == min(trial.cv_rmse for trial in trials)
    expected_weights = dict(
        zip(
            TERMS,
            solve_ridge_regression(train_pdf, penalty=best_trial.penalty),
            strict=True,
        )
    )
    assert fitting.load_weights(warehouse) == pytest.approx(expected_weights)


def test_per_zone_models_match_least_squares(spark, filled_dir):
    train_pdf, test_pdf = train_test_split(filled_dir)
    actual = to_pandas(queries.zone_fare_models(spark, filled_dir)).set_index(
        "pulocationid"
    )
    zone_counts = train_pdf.pulocationid.value_counts()
    assert set(actual.index) == set(zone_counts[zone_counts >= 30].index)
    formula_weights = np.array([3, 2.5, 0.5, 2, 3, 5, 5, 0.5, 0.8, 4])
    for zone, model in actual.iterrows():
        zone_train, zone_test = (
            split[split.pulocationid == zone] for split in (train_pdf, test_pdf)
        )
        weights = solve_ridge_regression(zone_train, terms=range(3))
        test_rmses = [
            rmse(errors(zone_test, weights)),
            rmse(errors(zone_test, formula_weights)),
        ]
        assert list(model) == pytest.approx(
            [len(zone_train), len(zone_test), *weights[:3], *test_rmses], nan_ok=True
        )


def test_term_importance_matches_drop_column_rmse_increase(spark, filled_dir):
    train_pdf, test_pdf = train_test_split(filled_dir)
    baseline_rmse = rmse(errors(test_pdf, solve_ridge_regression(train_pdf)))
    expected = [
        rmse(errors(test_pdf, solve_ridge_regression(train_pdf, set(range(10)) - {i})))
        - baseline_rmse
        for i in range(1, 10)
    ]
    actual = to_pandas(queries.fare_term_importance(spark, filled_dir))
    assert list(actual.rmse_increase) == pytest.approx(expected, abs=1e-8)


def test_model_with_lower_holdout_rmse_becomes_active(spark, filled_dir):
    pdf = run_sql_definition_as_pandas("training_data", filled_dir)
    pickup_dates = pdf.pickup_date.astype(str)
    holdout_pdf = pdf[pickup_dates >= "2024-03-01"]
    (champion,) = run_sql(
        """
        SELECT * FROM model_versions
        WHERE model_name = 'taxi_fare_prediction_model' AND registered_at < '2024-03-01'
        ORDER BY registered_at DESC, registration_id DESC LIMIT 1
        """,
        filled_dir,
    ).to_pylist()
    weights_by_version = {
        champion["model_version"]: [
            (champion["weights"] or {}).get(term) or 0 for term in TERMS
        ],
        "retrained_2024_03_01": solve_ridge_regression(
            pdf[pickup_dates.str.startswith("2024-02")]
        ),
    }
    actual = queries.retrain_and_promote(spark, filled_dir).orderBy("rmse").collect()
    assert [row.model_status for row in actual] == ["active", "archived"]
    for row in actual:
        residuals = errors(holdout_pdf, weights_by_version.pop(row.model_version))
        assert row[2:5] == pytest.approx(
            (len(holdout_pdf), rmse(residuals), np.abs(residuals).mean())
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.fit_fare_weights,
        queries.tune_fare_model,
        queries.zone_fare_models,
        queries.fare_term_importance,
        queries.retrain_and_promote,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
