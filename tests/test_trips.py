"""Tests for record filtering and derived columns in the fare and demand jobs, using hand-computed cases."""

from datetime import datetime

import pytest

from cabstand.functions.trips import DROPOFF, PICKUP
from cabstand.models.dataset import model_rows
from cabstand.models.scoring import score
from cabstand.quality.reports import rejected
from cabstand.trips.cleaning import clean, read_clean_trips, read_zone_demand
from cabstand.trips.validation import read_valid_trips, valid_trips
from tests.comparing import to_pandas, assert_same_rows, get_physical_plan
from tests.made_up import NAN, make_df, trip

EXAMPLE_TRIPS = [
    trip(
        "2024-01-01 08:00",
        30,
        trip_distance=10.0,
        passenger_count=2,
        pulocationid=132,
        total_amount=70.0,
    ),
    trip("2024-01-07 22:00", 6, trip_distance=1.5, total_amount=13.25),
    trip(
        "2024-01-06 19:59", 12, trip_distance=2.0, passenger_count=6, total_amount=20.0
    )
    | {"pulocationid": 138, "dolocationid": 1},
]

# Each case overrides one field of the default trip and lists the stages that retain it (fare, model, demand).
BOUNDARY_CASES = [
    ({}, "fare model demand"),
    ({"vendorid": None}, "demand"),
    ({"trip_distance": None}, ""),
    ({"trip_distance": 0.0}, ""),
    ({"trip_distance": 0.1}, "fare model"),
    ({"trip_distance": 100.0}, "demand"),
    ({"trip_distance": NAN}, "demand"),
    ({"fare_amount": 0.0}, ""),
    ({"fare_amount": 499.99}, "fare model demand"),
    ({"fare_amount": 500.0}, "demand"),
    ({"passenger_count": None}, ""),
    ({"passenger_count": 0}, ""),
    ({"passenger_count": 6}, "fare model demand"),
    ({"passenger_count": 7}, "demand"),
    ({"passenger_count": 9}, "demand"),
    ({"minutes": 0}, ""),
    ({"minutes": 0.001}, "fare demand"),
    ({"minutes": 180}, "fare demand"),
    ({"tip_amount": -0.01}, "fare model demand"),
    ({"total_amount": 0.0}, "fare demand"),
    ({"total_amount": 500.0}, "fare demand"),
    ({"pulocationid": None}, "fare model demand"),
]


def test_features_and_scores_match_expected_values(spark):
    scored_pdf = to_pandas(
        score(model_rows(valid_trips(make_df(spark, EXAMPLE_TRIPS)))).orderBy("trip_id")
    )
    expected = {
        "pickup_day_of_week": [2, 1, 7],
        "time_of_day": ["morning", "night", "evening"],
        "trip_category": ["long", "court", "moyen"],
        "peak_hour_flag": [1, 0, 1],
        "multi_passenger_flag": [1, 0, 1],
        "speed_mph": pytest.approx([20, 15, 10]),
        "predicted_total_amount": pytest.approx([61, 13.25, 30.6]),
        "error_percentage": pytest.approx([12.857143, 0, 53]),
        "high_error_flag": [0, 0, 1],
        "under_prediction_flag": [1, 0, 0],
        "over_prediction_flag": [0, 0, 1],
    }
    assert scored_pdf[list(expected)].to_dict("list") == expected


def test_demand_job_smooths_speeds(spark):
    speeds = to_pandas(clean(make_df(spark, EXAMPLE_TRIPS)).orderBy("trip_id"))[
        "speed_mph"
    ]
    assert list(speeds) == pytest.approx([16.666667, 7.5, 6.666667])


def test_timezone_aware_timestamps_use_session_timezone(spark):
    raw_df = make_df(spark, EXAMPLE_TRIPS)
    tz_aware_df = raw_df.withColumns(
        {name: raw_df[name].cast("timestamp") for name in (PICKUP, DROPOFF)}
    )
    for transform in (valid_trips, clean):
        assert_same_rows(
            transform(tz_aware_df).drop(PICKUP, DROPOFF),
            transform(raw_df).drop(PICKUP, DROPOFF),
        )


def test_stage_filters_at_boundary_values(spark):
    records = [
        trip(datetime(2024, 1, 10, 10, i), trip_id=i, **overrides)
        for i, (overrides, _) in enumerate(BOUNDARY_CASES)
    ]
    raw_df = make_df(spark, records)
    stages = {
        "fare": valid_trips(raw_df),
        "model": model_rows(valid_trips(raw_df)),
        "demand": clean(raw_df),
    }
    retained_ids = {name: set(to_pandas(df)["trip_id"]) for name, df in stages.items()}
    for i, (overrides, expected_stages) in enumerate(BOUNDARY_CASES):
        assert (
            " ".join(name for name in stages if i in retained_ids[name])
            == expected_stages
        ), overrides


def test_union_of_valid_and_rejected_records_equals_input(spark, awkward):
    raw_df = make_df(spark, awkward["taxi_trips"])
    union_df = (
        valid_trips(raw_df).select("trip_id").union(rejected(raw_df).select("trip_id"))
    )
    assert sorted(to_pandas(union_df)["trip_id"]) == sorted(
        row["trip_id"] for row in awkward["taxi_trips"]
    )


def test_implausible_records_are_filtered_before_deduplication(spark):
    records = [
        trip(trip_id=1, fare_amount=-10.0),
        trip(trip_id=3),
        trip(trip_id=2),
        trip(trip_id=2),
    ]
    assert list(to_pandas(clean(make_df(spark, records)))["trip_id"]) == [2]


@pytest.mark.parametrize(("signed", "share"), [(True, 0.9), (False, 0.8)])
def test_train_test_split_is_grouped_by_date_and_zone(spark, sample_dir, signed, share):
    model_pdf = to_pandas(
        model_rows(read_valid_trips(spark, sample_dir), signed_split=signed)
    )
    train_fractions = model_pdf.groupby(
        ["pickup_date", "pulocationid"], dropna=False
    ).is_training.mean()
    assert set(train_fractions) == {0, 1}
    assert train_fractions.mean() == pytest.approx(share, abs=0.015)


def test_model_rows_avoid_shuffle_and_push_down_filters(spark, sample_dir):
    plan = get_physical_plan(model_rows(read_valid_trips(spark, sample_dir)))
    assert "Exchange" not in plan
    assert "LessThan(fare_amount,500.0)" in plan
    assert "source_file" not in plan


def test_pickups_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        read_clean_trips(spark, sample_dir)
    )


def test_zone_demand_pushes_down_file_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(read_zone_demand(spark, sample_dir))
    assert "StringStartsWith(source_file,yellow_tripdata_2024-)" in plan
    assert "total_amount" not in plan
