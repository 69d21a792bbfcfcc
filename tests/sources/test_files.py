import pyarrow as pa
import pytest

from cabstand.sources.layouts import read_matching, read_mixed_layouts
from tests.made_up import NAN, to_arrow_table, write_trip_file, trip


def test_glob_pattern_matches_file_name_only(spark, tmp_path):
    landing_dir = tmp_path / "landing [1] {a,b}"
    matching_files = ["trips_2024-01.parquet", "trips_2024-.parquet"]
    ignored_files = [
        "trips_2023-12.parquet",
        "Trips_2024-01.parquet",
        "trips_2024-01.parquet.old",
        "trips_2024-1",
    ]
    for name in matching_files + ignored_files:
        write_trip_file(landing_dir, [trip(source_file=name)], name)
    rows = read_matching(spark, str(landing_dir), "trips_2024-*.parquet").collect()
    assert sorted(row.source_file for row in rows) == sorted(matching_files)


def test_unmatched_pattern_returns_no_rows_and_missing_directory_raises(
    spark, tmp_path
):
    assert read_matching(spark, str(tmp_path), "*.parquet").count() == 0
    with pytest.raises(FileNotFoundError):
        read_matching(spark, str(tmp_path / "mistyped"), "*.parquet")


def test_detects_schema_per_file(spark, tmp_path):
    landing_dir = tmp_path / "mixed 100%"
    write_trip_file(landing_dir, [trip(trip_id=1, airport_fee=1.75)])
    legacy_trips = [
        trip(trip_id=2, passenger_count=2.0, surcharge=0.5),
        trip(trip_id=3, passenger_count=1.5, ratecodeid=NAN, dolocationid=2**31),
    ]
    write_trip_file(landing_dir, to_arrow_table(legacy_trips, "legacy_trips"))
    write_trip_file(
        landing_dir,
        pa.table(
            {
                "trip_id": [4],
                "VendorID": pa.array([2], pa.int8()),
                "cab.colour": ["green"],
            }
        ),
    )

    result_df = read_mixed_layouts(spark, str(landing_dir)).orderBy("trip_id")
    columns = (
        "vendorid",
        "passenger_count",
        "airport_fee",
        "surcharge",
        "`cab.colour`",
        "unfit_columns",
    )
    assert [tuple(row) for row in result_df.select(*columns).collect()] == [
        (1, 1, 1.75, None, None, None),
        (1, 2, None, 0.5, None, None),
        (1, None, None, None, None, "dolocationid,passenger_count,ratecodeid"),
        (2, None, None, None, "green", None),
    ]


def test_mixed_schema_read_of_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_mixed_layouts(spark, str(tmp_path)).count() == 0
