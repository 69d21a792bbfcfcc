"""Tests for zone flow rank, occupancy and fleet rebalancing, using brute-force reference implementations."""

from collections import Counter

import pytest

from cabstand.fleet import queries, routes, supply
from cabstand.trips.validation import read_valid_trips, valid_trips
from tests import brute_force
from tests.comparing import to_pandas, run_sql_definition_as_pandas
from tests.made_up import make_df, trip


def test_zone_scores_match_reference_page_rank_per_time_of_day(spark, data_dir):
    expected = {}
    for time_of_day, trips in run_sql_definition_as_pandas(
        "routed_trips", data_dir
    ).groupby("time_of_day"):
        flows = Counter(zip(trips.pulocationid, trips.dolocationid, strict=True))
        expected |= {
            (time_of_day, zone): score
            for zone, score in brute_force.page_rank(flows).items()
        }
    actual = {
        (time_of_day, zone): score
        for time_of_day, zone, score in queries.zone_flow_rank(
            spark, data_dir
        ).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-10)


def test_back_to_back_trips_do_not_overlap(spark):
    records = [
        trip("2024-01-10 09:30", 90),
        trip("2024-01-10 10:10", 10),
        trip("2024-01-10 10:20", 10),
    ]
    occupancy = (
        supply.compute_hourly_occupancy(valid_trips(make_df(spark, records)))
        .orderBy("hour_start")
        .collect()
    )
    actual = [
        (
            row.trips_started,
            row.peak_trips,
            f"{row.peak_at:%H:%M}",
            row.occupied_seconds,
        )
        for row in occupancy
    ]
    assert actual == [(1, 1, "09:30", 1800), (2, 2, "10:10", 4800)]


def test_stored_rebalancing_plans_are_feasible_and_optimal(
    spark, warehouse, awkward_dir
):
    trips = read_valid_trips(spark, awkward_dir)
    report = supply.rebalance(warehouse, trips, routes.fastest_paths(trips))
    actual = {day: tuple(metrics) for day, *metrics in report.collect()}
    plan = to_pandas(warehouse.read(supply.REBALANCING_PLAN))
    paths = (
        run_sql_definition_as_pandas("fastest_zone_paths", awkward_dir)
        .set_index(["from_zone", "to_zone"])
        .best_seconds
    )

    for day, daily_trips in run_sql_definition_as_pandas(
        "routed_trips", awkward_dir
    ).groupby("pickup_date"):
        dropoffs = Counter(daily_trips.dolocationid)
        pickups = Counter(daily_trips.pulocationid)
        surplus = dropoffs - pickups
        deficit = pickups - dropoffs
        cabs_moved, seconds = brute_force.min_cost_max_flow(
            paths.to_dict(), surplus, deficit
        )
        assert actual.pop(day) == (surplus.total(), cabs_moved, seconds)

        moves = plan[plan.pickup_date == day]
        assert Counter(moves.groupby("from_zone").cabs.sum().to_dict()) <= surplus
        assert Counter(moves.groupby("to_zone").cabs.sum().to_dict()) <= deficit
        assert (
            sum(
                move.cabs * paths[move.from_zone, move.to_zone]
                for move in moves.itertuples()
            )
            == seconds
        )
    assert not actual


def test_rebalancing_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.fleet_rebalancing(spark, empty_dir).collect() == []
