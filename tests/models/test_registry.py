from datetime import datetime

import pytest

from cabstand.defaults import RETRAINING_PERIOD
from cabstand.models import registry
from cabstand.models.dataset import held_out, model_rows, read_model_rows
from cabstand.sources.datasets import read_model_requests
from cabstand.trips.validation import valid_trips
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import make_df, trip


def make_registration(registration_id, version, registered_at, **weights):
    return {
        "registration_id": registration_id,
        "model_name": registry.FARE_MODEL,
        "model_version": version,
        "registered_at": datetime.fromisoformat(registered_at),
        "weights": weights,
    }


def read_model_statuses(warehouse):
    return {
        row.model_version: row.model_status
        for row in warehouse.read(registry.REGISTRY).collect()
    }


def test_registry_does_not_depend_on_request_batching(
    spark, warehouse, awkward, awkward_dir
):
    requests = awkward["model_versions"]
    for batch in (requests[30:], requests[:35], requests[30:] * 2):
        registry_df = registry.merge_requests(
            warehouse, make_df(spark, batch, "model_versions")
        )
    expected = run_sql_definition("registry_history", awkward_dir)
    assert_same_rows(registry_df.select(*expected.column_names), expected)


def test_reregistering_old_version_rolls_back_to_it(spark, warehouse):
    initial_requests = [
        make_registration(1, "v0.9", "2024-01-01"),
        make_registration(2, "v0.10", "2024-01-02"),
    ]
    registry.merge_requests(
        warehouse, make_df(spark, initial_requests, "model_versions")
    )
    assert read_model_statuses(warehouse) == {"v0.9": "archived", "v0.10": "active"}
    registry.merge_requests(
        warehouse,
        make_df(spark, [make_registration(3, "v0.9", "2024-01-02")], "model_versions"),
    )
    assert read_model_statuses(warehouse) == {"v0.9": "active", "v0.10": "archived"}


@pytest.mark.parametrize(
    ("march_price", "winner"), [(4, "retrained_2024_03_01"), (2, "v1")]
)
def test_challenger_is_registered_once_and_promoted_only_if_better(
    spark, warehouse, march_price, winner
):
    champion = make_registration(1, "v1", "2024-01-01", per_mile=2.0)
    registry.merge_requests(warehouse, make_df(spark, [champion], "model_versions"))
    records = [
        trip(day, trip_distance=miles, total_amount=miles * price)
        for day, price in {"2024-02-10": 4, "2024-03-10": march_price}.items()
        for miles in range(1, 6)
    ]
    for _ in range(2):
        registry.retrain(
            warehouse,
            model_rows(valid_trips(make_df(spark, records))),
            RETRAINING_PERIOD,
        )
    assert read_model_statuses(warehouse) == {
        "v1": "archived",
        "retrained_2024_03_01": "archived",
        winner: "active",
    }
    challenger = (
        warehouse.read(registry.REGISTRY).filter("model_version != 'v1'").first()
    )
    assert (challenger.request_count, challenger.weights.per_mile) == (
        1,
        pytest.approx(4),
    )
    assert challenger.mae == pytest.approx((4 - march_price) * 3, abs=1e-9)


def test_multi_scan_ranking_matches_reference_sql(spark, awkward_dir):
    test_df = held_out(read_model_rows(spark, awkward_dir))
    requests = read_model_requests(spark, awkward_dir)
    ranked_df = registry.rank_versions(test_df, requests, versions_per_scan=7)
    assert_same_rows(
        ranked_df, run_sql_definition("rank_registered_models", awkward_dir)
    )
