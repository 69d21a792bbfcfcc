"""Tests that the additional model features do not leak future or test data, using hand-computed cases."""

from datetime import date, datetime, timedelta

from cabstand.features.history import compute_route_history, with_zone_demand
from cabstand.features.popularity import with_popularity
from cabstand.functions.clock import Period
from cabstand.operators.frames import create_small_dataframe
from cabstand.trips.cleaning import count_hourly_pickups
from cabstand.trips.validation import valid_trips
from tests.made_up import make_df, trip


def test_route_history_includes_trip_for_exactly_four_weeks_after_dropoff(spark):
    dropoff = datetime(2024, 1, 10, 10, 30)
    epsilon = timedelta(microseconds=1)
    past_trip = trip("2024-01-10 10:00", 30, fare_amount=12.345)
    # These trips exceed the duration limit, so they receive history features without contributing to them.
    offsets = (timedelta(0), epsilon, timedelta(days=28), timedelta(days=28) + epsilon)
    probes = [trip(dropoff + offset, 500) for offset in offsets] + [
        trip(dropoff + epsilon, 500, dolocationid=7)
    ]
    rows = (
        compute_route_history(
            valid_trips(make_df(spark, [past_trip, past_trip, *probes]))
        )
        .orderBy("trip_id")
        .collect()
    )
    no_history = (0, None, None)
    with_history = (2, 30, 12.345)
    assert [row[3:] for row in rows] == [
        no_history,
        no_history,
        no_history,
        with_history,
        with_history,
        no_history,
        no_history,
    ]


def test_zone_demand_uses_previous_hour_and_day(spark):
    pickups = [
        "2024-01-10 23:10",
        "2024-01-10 23:20",
        "2024-01-11 00:30",
        "2024-02-20 09:00",
    ]
    raw_df = make_df(spark, list(map(trip, pickups)))
    january = Period(date(2024, 1, 1), date(2024, 1, 31))
    rows = (
        with_zone_demand(valid_trips(raw_df), count_hourly_pickups(raw_df), january)
        .orderBy("trip_id")
        .collect()
    )
    assert [
        (row.feature_date, row.demand_mean, row.prev_hour_trips) for row in rows
    ] == [
        (None, None, 0),
        (None, None, 0),
        (date(2024, 1, 10), 2.0, 2),
        (date(2024, 1, 31), 1.5, 0),
    ]


def test_popularity_uses_only_training_rows(spark):
    train_rows = (
        [(1, 2, True)] * 2 + [(1, 3, True)] * 2 + [(2, 3, True)] + [(1, None, True)] * 5
    )
    test_rows = [(2, 3, False)] * 9 + [(4, 4, False)]
    df = create_small_dataframe(
        spark,
        train_rows + test_rows,
        "pulocationid int, dolocationid int, is_training boolean",
    )
    scores = {
        (row.pulocationid, row.dolocationid): (
            row.pickup_popularity,
            row.route_popularity,
            row.route_rank,
        )
        for row in with_popularity(df).collect()
    }
    assert scores == {
        (1, 2): (0.9, 0.2, 1),
        (1, 3): (0.9, 0.2, 1),
        (2, 3): (0.1, 0.1, 3),
        (1, None): (0.9, None, None),
        (4, 4): (0.0, 0.0, None),
    }
