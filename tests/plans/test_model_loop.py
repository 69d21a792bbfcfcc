"""Test the weekly retraining loop against a NumPy reference and verify failure recovery."""

from datetime import date, timedelta

import numpy as np
import pytest

from cabstand.defaults import MODEL_WEEKS
from cabstand.models import registry
from cabstand.models.dataset import TARGET, model_rows
from cabstand.models.formula import CURRENT_WEIGHTS, TERMS
from cabstand.plans import model_loop, queries
from cabstand.plans.fare_job import VALID_TRIPS
from cabstand.trips.validation import valid_trips
from tests.comparing import SQL_DEFINITIONS, run_sql
from tests.made_up import make_df, trip
from tests.stopping import stopped


def test_weekly_cycles_on_sample_data_match_numpy_reference(spark, sample_dir):
    terms = (
        f"if({condition or True}, {amount}, 0)::DOUBLE AS {name}"
        for name, (amount, condition) in TERMS.items()
    )
    sql = f"SELECT pickup_date, {TARGET}, {', '.join(terms)} FROM ({SQL_DEFINITIONS['training_data']})"
    pdf = run_sql(sql, sample_dir).to_pandas()

    def get_features_and_labels(start_date, num_days):
        window_pdf = pdf[
            (pdf.pickup_date >= start_date)
            & (pdf.pickup_date < start_date + timedelta(days=num_days))
        ]
        return window_pdf[list(TERMS)].to_numpy(), window_pdf[TARGET].to_numpy()

    active_version, active_weights = "v1.0", np.array(
        [CURRENT_WEIGHTS[name] for name in TERMS]
    )
    cycles = (
        queries.model_loop_end_to_end(spark, sample_dir).orderBy("week_start").collect()
    )
    for week, cycle in zip(MODEL_WEEKS, cycles, strict=True):
        challenger_weights, (features, labels) = np.linalg.lstsq(
            *get_features_and_labels(week - timedelta(days=28), 28)
        )[0], get_features_and_labels(week, 7)
        active_rmse, challenger_rmse = (
            np.sqrt(np.mean((features @ w - labels) ** 2))
            for w in (active_weights, challenger_weights)
        )
        challenger_version = f"retrained_{week:%Y_%m_%d}"
        assert cycle[:4] == (
            week,
            len(labels),
            active_version,
            pytest.approx(active_rmse),
        )
        assert cycle[4:] == (
            challenger_version,
            pytest.approx(challenger_rmse),
            challenger_rmse < active_rmse,
        )
        if challenger_rmse < active_rmse:
            active_version, active_weights = challenger_version, challenger_weights


def test_loop_resumes_after_failure_and_rerun_is_idempotent(spark, warehouse):
    rates = {"2024-01-01": 4, "2024-01-08": 4, "2024-01-15": 2}
    records = [
        trip(day, trip_distance=miles, total_amount=miles * rates[day])
        for day in rates
        for miles in range(1, 6)
    ]
    trips_df = warehouse.replace(VALID_TRIPS, valid_trips(make_df(spark, records)))
    weeks = [date(2024, 1, day) for day in (1, 8, 22)]
    model_loop.run(warehouse, weeks[:1], training_days=7)
    with stopped("before", "upsert", registry.REGISTRY):
        model_loop.run(warehouse, weeks, training_days=7)
    for _ in range(2):
        cycles = (
            model_loop.run(warehouse, weeks, training_days=7)
            .orderBy("week_start")
            .collect()
        )

    assert [
        (c.row_count, c.active_version, c.challenger_version, c.promoted)
        for c in cycles
    ] == [
        (5, "v1.0", None, False),
        (5, "v1.0", "retrained_2024_01_08", True),
        (0, "retrained_2024_01_08", "retrained_2024_01_22", False),
    ]
    assert warehouse.read(model_loop.WEEKLY_PREDICTIONS).count() == 10
    versions = warehouse.read(registry.REGISTRY).orderBy("registered_at").collect()
    assert [row.model_status for row in versions] == ["archived", "active", "archived"]

    high_fare_df = model_rows(trips_df).where("pickup_date < '2024-01-15'")
    ranked_versions = registry.rank_versions(
        high_fare_df, warehouse.read(registry.REQUESTS)
    ).collect()
    mae_by_version = {row.model_version: row.mae for row in ranked_versions}
    assert (
        mae_by_version["retrained_2024_01_08"],
        mae_by_version["retrained_2024_01_22"],
    ) == pytest.approx((0, 6), abs=1e-9)
