"""Test the rule change dry run against a plain Python diff of two builds."""

import json
import math
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest
from pyspark.sql import DataFrameWriter

from cabstand.defaults import RULE_CHANGES
from cabstand.plans import dry_run, fare_job, queries
from cabstand.plans.marts import ROUTES, TIME_PATTERNS, ZONE_HOURS
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.validation import TRIP_RULES, override_trip_rules, valid_trips
from tests.comparing import SQL_DEFINITIONS, run_sql, get_shuffled_columns
from tests.made_up import make_df, write_trip_file, trip
from tests.stopping import get_warehouse_path

DIFF_COUNT_COLUMNS = ("added_rows", "removed_rows", "changed_rows", "unchanged_rows")
TABLES = {
    fare_job.VALID_TRIPS.name: ("trip_features", ["trip_id"]),
    ZONE_HOURS.name: ("hourly_location_metrics", ZONE_HOURS.key),
    TIME_PATTERNS.name: ("daily_time_patterns", TIME_PATTERNS.key),
    ROUTES.name: ("location_pair_metrics", ROUTES.key),
}


def same(old, new):
    if isinstance(old, float) and isinstance(new, float):
        return math.isclose(old, new, abs_tol=1e-9) or (
            math.isnan(old) and math.isnan(new)
        )
    return old == new


def reference_row_changes(definition, key_columns, data_dir):
    live_sql = SQL_DEFINITIONS[definition]
    trial_sql = live_sql.replace(
        "trip_distance > 0 AND", "trip_distance > 0.1 AND"
    ).replace("1 AND 6", "1 AND 8")
    rows_by_key = defaultdict(lambda: ([], []))
    for side, sql in enumerate((live_sql, trial_sql)):
        for row in run_sql(sql, data_dir).to_pylist():
            rows_by_key[row["pickup_date"], *map(row.get, key_columns)][side].append(
                row
            )
    for (day, *_), rows_by_side in rows_by_key.items():
        for old, new in zip_longest(*rows_by_side):
            if old and new:
                yield day, (
                    "unchanged_rows"
                    if all(map(same, old.values(), new.values()))
                    else "changed_rows"
                )
            else:
                yield day, "added_rows" if new else "removed_rows"


def test_diff_counts_match_row_by_row_comparison(spark, data_dir):
    expected = Counter(
        (name, *change)
        for name, table in TABLES.items()
        for change in reference_row_changes(*table, data_dir)
    )
    report = queries.rule_change_dry_run(spark, data_dir).collect()
    assert {
        (row.dataset, row.pickup_date, c): row[c]
        for row in report
        for c in DIFF_COUNT_COLUMNS
        if row[c]
    } == expected


def test_diff_is_stored_separately_without_modifying_live_files(
    spark, warehouse, tmp_path
):
    over_capacity_trip = trip(passenger_count=7)
    write_trip_file(tmp_path, [trip(), over_capacity_trip, over_capacity_trip])
    fare_job.update_marts(warehouse, str(tmp_path))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in get_warehouse_path(warehouse).rglob("*")
    }

    trial_warehouse = Warehouse.scratch(spark)
    dry_run.run(warehouse, trial_warehouse, TRIP_RULES)
    assert trial_warehouse.read(dry_run.DIFFERENCES).isEmpty()
    dry_run.run(warehouse, trial_warehouse, override_trip_rules(RULE_CHANGES))
    diff_by_dataset = {
        row.dataset: row for row in trial_warehouse.read(dry_run.DIFFERENCES).collect()
    }
    trip_diff = diff_by_dataset[fare_job.VALID_TRIPS.name]
    assert (json.loads(trip_diff.row_key)["trip_id"], trip_diff.added_rows) == (
        over_capacity_trip["trip_id"],
        2,
    )
    assert (
        diff_by_dataset[ZONE_HOURS.name].differing_columns
        == "trip_count,avg_passenger_count,total_revenue"
    )
    assert {
        path: path.stat().st_mtime_ns
        for path in get_warehouse_path(warehouse).rglob("*")
    } == original_mtimes
    with pytest.raises(ValueError, match="of its own"):
        dry_run.run(warehouse, warehouse, TRIP_RULES)


def test_unchanged_added_and_removed_trips_avoid_full_row_shuffle(
    spark, warehouse, monkeypatch, tmp_path
):
    write_trip_file(
        tmp_path, [trip(), trip(passenger_count=7), trip(trip_distance=0.05)]
    )
    fare_job.update_marts(warehouse, str(tmp_path))
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path):
        shuffles.extend(get_shuffled_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    dry_run.run(warehouse, Warehouse.scratch(spark), override_trip_rules(RULE_CHANGES))
    assert [
        "fare_amount" in columns for columns in shuffles if "trip_id" in columns
    ] == [False]


def test_changed_trips_are_compared_column_by_column(spark, warehouse, tmp_path):
    changed = trip(extra=None, tip_amount=2.0)
    within_tolerance = trip()
    duplicated = trip()
    write_trip_file(tmp_path, [changed, changed, within_tolerance, duplicated])
    fare_job.update_marts(warehouse, str(tmp_path))
    live_records = [
        {**changed, "extra": 2.0, "tip_amount": None},
        {**within_tolerance, "fare_amount": 10 + 1e-12},
    ]
    warehouse.replace(
        fare_job.VALID_TRIPS,
        valid_trips(make_df(spark, live_records + [duplicated] * 3)),
    )

    trial_warehouse = Warehouse.scratch(spark)
    trips_filter = f"dataset = '{fare_job.VALID_TRIPS.name}'"
    report_df = dry_run.run(warehouse, trial_warehouse, TRIP_RULES).filter(trips_filter)
    assert report_df.select(*DIFF_COUNT_COLUMNS).collect() == [(1, 2, 1, 2)]
    diff_rows = trial_warehouse.read(dry_run.DIFFERENCES).filter(trips_filter).collect()
    assert sorted(
        (json.loads(row.row_key)["trip_id"], row.differing_columns) for row in diff_rows
    ) == [
        (changed["trip_id"], "extra,tip_amount"),
        (duplicated["trip_id"], ""),
    ]
