"""Test the fare job's incremental loads, reruns, failure recovery and rule changes."""

import os
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstand.models.dataset import held_out, model_rows
from cabstand.operators.rules import build_rule_report
from cabstand.plans import demand_job, fare_job, one_off, queries
from cabstand.plans.fare_job import MODEL_ROWS, PREDICTIONS, RAW_TRIPS, VALID_TRIPS
from cabstand.plans.marts import CORE_MARTS, PAYMENTS, ROUTES, TIME_PATTERNS
from cabstand.runlog import quality_log, reports
from cabstand.runlog.recorder import RUN_EVENTS
from cabstand.sources.files import BATCH_LIMIT_SETTING
from cabstand.sources.inventory import storage_usage
from cabstand.sources.warehouse import Warehouse
from cabstand.trips.validation import (
    TRIP_RULES,
    prepare_trips_for_validation,
    valid_trips,
    partition_valid_trips_by_date,
)
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    get_shuffled_columns,
)
from tests.made_up import to_arrow_table, make_df, write_trip_file, trip
from tests.stopping import get_warehouse_path, delete_last_checkpoint_commits, stopped

FIRST_LOAD = [
    *(trip("2024-01-10 10:00") for _ in range(4)),
    *(trip("2024-01-11 10:00") for _ in range(5)),
    trip("2024-01-12 10:00", passenger_count=8),
    trip("2024-01-11 10:00", vendorid=None),
]
# A late-arriving fifth trip for the first date, a duplicate row on a new date, and a fare reversal.
SECOND_LOAD = [
    trip("2024-01-10 23:00"),
    *[trip("2024-01-13 10:00", pulocationid=None)] * 2,
    trip("2024-01-11 10:00", fare_amount=-10.0),
]


def assert_matches_batch_build(warehouse, records):
    raw_df = make_df(warehouse.spark, records)
    assert_same_rows(warehouse.read(RAW_TRIPS), raw_df)
    assert_same_rows(warehouse.read(VALID_TRIPS), valid_trips(raw_df))
    assert_same_rows(warehouse.read(MODEL_ROWS), model_rows(valid_trips(raw_df)))
    for mart in CORE_MARTS:
        assert_same_rows(
            warehouse.read(mart.table), mart.aggregate(valid_trips(raw_df))
        )


def list_mart_files(warehouse, day):
    return set(
        get_warehouse_path(warehouse).glob(f"gold_*/*/pickup_date={day}/*.parquet")
    )


def test_late_arriving_trip_rewrites_only_its_date_partition(warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.update_marts(warehouse, str(tmp_path))
    assert [row.pickup_date.day for row in warehouse.read(ROUTES.table).collect()] == [
        11
    ]
    unaffected_files = list_mart_files(warehouse, "2024-01-11")
    assert len(unaffected_files) == len(CORE_MARTS)

    write_trip_file(tmp_path, SECOND_LOAD)
    assert fare_job.update_marts(warehouse, str(tmp_path)) == [
        "2024-01-10",
        "2024-01-13",
    ]
    assert sorted(
        row.pickup_date.day for row in warehouse.read(ROUTES.table).collect()
    ) == [10, 11]
    assert list_mart_files(warehouse, "2024-01-11") == unaffected_files
    assert fare_job.update_marts(warehouse, str(tmp_path)) == []


def test_job_resumes_under_different_catalog_schema(spark, warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.run(warehouse, str(tmp_path))
    write_trip_file(tmp_path, SECOND_LOAD)
    reopened = Warehouse(spark, f"{warehouse.schema}_again", warehouse.root)
    fare_job.run(reopened, str(tmp_path))
    assert_matches_batch_build(reopened, FIRST_LOAD + SECOND_LOAD)


def test_job_recovers_from_failure_at_every_step(spark, warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.run(warehouse, str(tmp_path))
    write_trip_file(tmp_path, SECOND_LOAD)
    failure_points = [
        ("after", "append_load", RAW_TRIPS),
        ("after", "replace_partitions", quality_log.QUALITY_LOG),
        ("before", "replace_partitions", TIME_PATTERNS.table),
        ("before", "replace", PREDICTIONS),
    ]
    for failure_point in failure_points:
        with stopped(*failure_point):
            fare_job.run(warehouse, str(tmp_path))
    delete_last_checkpoint_commits(warehouse)
    fare_job.run(warehouse, str(tmp_path))

    records = FIRST_LOAD + SECOND_LOAD
    assert_matches_batch_build(warehouse, records)
    columns = ("rule_name", "passed_records", "failed_records")
    expected = build_rule_report(
        prepare_trips_for_validation(make_df(spark, records)), TRIP_RULES
    )
    assert_same_rows(
        quality_log.summarize_rule_results(warehouse).select(*columns),
        expected.select(*columns),
    )
    runs = (
        reports.run_outcomes(warehouse.read(RUN_EVENTS)).orderBy("started_at").collect()
    )
    assert [run.failure_streak for run in runs] == [0, 1, 2, 3, 4, 0]


def test_full_refresh_replaces_results_of_old_rules_even_if_interrupted(
    warehouse, tmp_path
):
    relaxed_rules = [
        replace(rule, condition="true") if "passenger_count" in rule.name else rule
        for rule in TRIP_RULES
    ]
    write_trip_file(tmp_path, FIRST_LOAD)
    assert "2024-01-12" in fare_job.update_marts(
        warehouse, str(tmp_path), rules=relaxed_rules
    )
    fare_job.append_model_rows(warehouse)
    fare_job.refresh_marts(warehouse, [PAYMENTS])
    old_mart = warehouse.read(TIME_PATTERNS.table).toArrow()

    for failure_point in (
        ("after", "reset", VALID_TRIPS),
        ("before", "replace", TIME_PATTERNS.table),
    ):
        with stopped(*failure_point):
            fare_job.run(warehouse, str(tmp_path), full_refresh=True)
        assert_same_rows(warehouse.read(TIME_PATTERNS.table), old_mart)
    fare_job.run(warehouse, str(tmp_path))
    assert_matches_batch_build(warehouse, FIRST_LOAD)
    totals = quality_log.summarize_rule_results(warehouse).collect()
    assert {row.passed_records + row.failed_records for row in totals} == {10}
    fare_job.refresh_marts(warehouse, [PAYMENTS])
    assert_same_rows(
        warehouse.read(PAYMENTS.table), PAYMENTS.aggregate(warehouse.read(VALID_TRIPS))
    )

    write_trip_file(tmp_path, SECOND_LOAD)
    fare_job.run(warehouse, str(tmp_path))
    assert_matches_batch_build(warehouse, FIRST_LOAD + SECOND_LOAD)


def test_partitioning_by_date_does_not_shuffle_derived_columns(spark):
    raw_df = make_df(spark, FIRST_LOAD + SECOND_LOAD)
    rules = [
        *TRIP_RULES,
        replace(TRIP_RULES[0], name="by_day", condition="time_of_day != 'night'"),
    ]
    assert get_shuffled_columns(partition_valid_trips_by_date(raw_df, rules)) == [
        {*raw_df.columns, "pickup_date"}
    ]
    assert_same_rows(
        partition_valid_trips_by_date(raw_df, rules), valid_trips(raw_df, rules)
    )


@pytest.mark.parametrize(("named", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_compression_defaults_to_zstd_unless_configured(
    configure, warehouse, tmp_path, named, used
):
    if named:
        configure("spark.sql.parquet.compression.codec", named)
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.ingest(warehouse, str(tmp_path))
    fare_job.validate(warehouse)
    for table in (RAW_TRIPS, VALID_TRIPS):
        files = (get_warehouse_path(warehouse) / table.name).rglob("*.parquet")
        assert {
            pq.read_metadata(path).row_group(0).column(0).compression for path in files
        } == {used}


def test_each_file_is_ingested_once_regardless_of_mtime(warehouse, tmp_path):
    assert fare_job.ingest(warehouse, str(tmp_path)) == 0
    write_trip_file(tmp_path, FIRST_LOAD)
    assert fare_job.ingest(warehouse, str(tmp_path)) == len(FIRST_LOAD)
    write_trip_file(tmp_path, SECOND_LOAD, "restored.parquet")
    os.utime(tmp_path / "restored.parquet", (1, 1))
    assert fare_job.ingest(warehouse, str(tmp_path)) == len(SECOND_LOAD)
    assert fare_job.ingest(warehouse, str(tmp_path)) == 0


def test_job_handles_extreme_timestamps(warehouse, tmp_path):
    micros_per_year = 365 * 24 * 3600 * 10**6
    pickup_times = [-3000 * micros_per_year, 0, 20_000 * micros_per_year]
    records = [
        trip(tpep_pickup_datetime=ts, tpep_dropoff_datetime=ts + 10**9)
        for ts in pickup_times
    ]
    write_trip_file(tmp_path, records)
    assert len(fare_job.update_marts(warehouse, str(tmp_path))) == 3
    assert_same_rows(
        warehouse.read(TIME_PATTERNS.table),
        TIME_PATTERNS.aggregate(valid_trips(make_df(warehouse.spark, records))),
    )


def test_orphan_files_from_failed_tasks_are_ignored(warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.ingest(warehouse, str(tmp_path))
    write_trip_file(
        get_warehouse_path(warehouse)
        / RAW_TRIPS.name
        / warehouse.version(RAW_TRIPS)
        / "_draft-lost",
        FIRST_LOAD,
    )
    fare_job.validate(warehouse)
    committed_file = next(
        get_warehouse_path(warehouse).glob(
            f"{VALID_TRIPS.name}/*/pickup_date=*/*.parquet"
        )
    )
    committed_file.with_name("left-behind.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert warehouse.read(RAW_TRIPS).count() == len(FIRST_LOAD)
    assert warehouse.read(VALID_TRIPS).count() == 9


def test_schema_evolution_propagates_new_column(warehouse, tmp_path):
    for load in (
        to_arrow_table([trip()]),
        to_arrow_table([trip()]).append_column("cab colour", pa.array(["green"])),
    ):
        write_trip_file(tmp_path, load)
        fare_job.ingest(warehouse, str(tmp_path))
        fare_job.validate(warehouse)
    stored_rows = warehouse.read(VALID_TRIPS).orderBy("trip_id").collect()
    assert [row["cab colour"] for row in stored_rows] == [None, "green"]


@pytest.mark.parametrize("older_comes", [0, 1], ids=["first", "between"])
def test_legacy_schema_rows_reach_marts_exactly_once(
    spark, warehouse, tmp_path, older_comes
):
    valid_trip = trip(passenger_count=2, surcharge=0.5)
    overflow_trip = trip(dolocationid=2**40, surcharge=0.5)
    loads = [FIRST_LOAD, SECOND_LOAD]
    loads.insert(
        older_comes, to_arrow_table([valid_trip, overflow_trip], "legacy_trips")
    )
    for load in loads:
        write_trip_file(tmp_path, load)
        fare_job.update_marts(warehouse, str(tmp_path))

    converted_df = make_df(
        spark,
        [
            *FIRST_LOAD,
            *SECOND_LOAD,
            valid_trip,
            {**overflow_trip, "dolocationid": None},
        ],
    )
    assert_same_rows(
        warehouse.read(RAW_TRIPS).select(converted_df.columns), converted_df
    )
    assert_same_rows(
        warehouse.read(TIME_PATTERNS.table),
        TIME_PATTERNS.aggregate(valid_trips(converted_df)),
    )
    legacy_rows = (
        warehouse.read(VALID_TRIPS)
        .filter("surcharge IS NOT NULL")
        .orderBy("trip_id")
        .collect()
    )
    assert [row.unfit_columns for row in legacy_rows] == [None, "dolocationid"]


def test_ingested_file_is_never_reopened(warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD, "first.parquet")
    fare_job.ingest(warehouse, str(tmp_path))
    (tmp_path / "first.parquet").write_text("corrupted on purpose")
    assert fare_job.ingest(warehouse, str(tmp_path)) == 0
    write_trip_file(tmp_path, SECOND_LOAD, "100% [odd] name.parquet")
    assert fare_job.ingest(warehouse, str(tmp_path)) == len(SECOND_LOAD)


def test_row_count_includes_batches_beyond_recent_progress_limit(
    configure, warehouse, tmp_path
):
    configure(BATCH_LIMIT_SETTING, 1)
    configure("spark.sql.streaming.numRecentProgressUpdates", 3)
    write_trip_file(tmp_path, [trip(f"2024-01-0{day} 10:00") for day in range(1, 7)])
    fare_job.ingest(warehouse, str(tmp_path))
    fare_job.validate(warehouse)
    assert fare_job.append_model_rows(warehouse) == 6


def test_full_refresh_with_no_valid_trips_empties_marts(warehouse, tmp_path):
    write_trip_file(tmp_path, FIRST_LOAD)
    fare_job.update_marts(warehouse, str(tmp_path))
    reject_all_rules = [replace(TRIP_RULES[0], condition="false")]
    fare_job.update_marts(
        warehouse, str(tmp_path), full_refresh=True, rules=reject_all_rules
    )
    assert all(warehouse.read(mart.table).isEmpty() for mart in CORE_MARTS)


@pytest.mark.parametrize(
    ("stage", "table", "definition"),
    [
        (one_off.with_valid_trips, VALID_TRIPS, "trip_features"),
        (one_off.with_model_rows, MODEL_ROWS, "training_data"),
        (one_off.with_clean_trips, demand_job.CLEAN_TRIPS, "clean_trips"),
    ],
)
def test_standalone_step_reads_entire_upstream_table(
    spark, awkward_dir, stage, table, definition
):
    assert_same_rows(
        stage(spark, awkward_dir).read(table),
        run_sql_definition(definition, awkward_dir),
    )


def test_reading_test_split_prunes_training_partition(spark, awkward_dir):
    plan = get_physical_plan(
        held_out(one_off.with_model_rows(spark, awkward_dir).read(MODEL_ROWS))
    )
    assert re.search(r"PartitionFilters: .*NOT is_training", plan)


def test_job_accepts_files_without_ingestion_metadata_columns(warehouse, tmp_path):
    held_out_trip = trip("2024-01-02 10:00", pulocationid=1)
    source_table = to_arrow_table([*FIRST_LOAD, held_out_trip]).drop_columns(
        ["trip_id", "source_file", "arrived_at"]
    )
    write_trip_file(
        tmp_path,
        source_table.rename_columns(
            {"vendorid": "VendorID", "pulocationid": "PULocationID"}
        ),
    )
    fare_job.run(warehouse, str(tmp_path))
    counts = {
        row.dataset: row.row_count for row in fare_job.table_report(warehouse).collect()
    }
    assert (counts[VALID_TRIPS.name], counts[PREDICTIONS.name]) == (10, 1)

    usage_rows = storage_usage(warehouse, fare_job.TABLES).collect()
    assert {row.dataset: row.row_count for row in usage_rows} == counts
    files = list(
        get_warehouse_path(warehouse).glob(f"{VALID_TRIPS.name}/*/*/*.parquet")
    )
    (trips_usage,) = (row for row in usage_rows if row.dataset == VALID_TRIPS.name)
    assert (trips_usage.file_count, trips_usage.stored_bytes) == (
        len(files),
        sum(map(os.path.getsize, files)),
    )

    lineage_df = reports.build_lineage(warehouse.read(RUN_EVENTS)).filter(
        F.col("dataset") == PREDICTIONS.name
    )
    upstream = [row.upstream for row in lineage_df.orderBy("hops").collect()]
    assert upstream == [MODEL_ROWS.name, VALID_TRIPS.name, RAW_TRIPS.name]


def test_metrics_registry_and_predictions_use_same_weights(spark, warehouse, tmp_path):
    write_trip_file(
        tmp_path, [trip("2024-01-02 10:00", pulocationid=1, total_amount=15.0)]
    )
    fare_job.run(
        warehouse, str(tmp_path), weights={"intercept": 19.0}, model_version="flat"
    )

    def query_first_row(columns, table):
        return tuple(
            spark.sql(f"SELECT {columns} FROM {warehouse.schema}.{table}").first()
        )

    assert query_first_row("model_version, rmse", "ml_model_registry") == ("flat", 4)
    assert query_first_row("percentile(absolute_error, 0.95)", "ml_predictions") == (4,)
    assert query_first_row(
        "string(max(pickup_date)), count(*)", "silver_taxi_features"
    ) == ("2024-01-02", 1)


def test_registry_entry_includes_stored_metrics(spark, data_dir):
    entry_df = queries.registry_entry(spark, data_dir)
    metrics = run_sql_definition("formula_metrics", data_dir)
    assert_same_rows(entry_df.select(*metrics.column_names), metrics)
    row = entry_df.first()
    assert row[:4] == (
        "taxi_fare_prediction_model",
        "v1.0",
        "simple_linear_model",
        "active",
    )
    assert all([row.catalog, row.schema, row.description])
    assert row.training_timestamp <= row.registered_at


def test_evaluation_includes_training_timestamp(spark, awkward_dir):
    evaluation_df = queries.model_evaluation(spark, awkward_dir)
    assert_same_rows(
        evaluation_df.drop("training_timestamp"),
        run_sql_definition("formula_metrics", awkward_dir),
    )
    assert evaluation_df.first().training_timestamp is not None


def test_data_dictionary_covers_all_tables_and_columns(spark, awkward_dir):
    entries = queries.data_dictionary(spark, awkward_dir).orderBy("position").collect()
    assert {row.dataset: row.description for row in entries} == {
        t.name: t.comment for t in fare_job.TABLES
    }
    partition_column_counts = {"pickup_date": 4, "is_training": 1}
    assert (
        Counter(row.column_name for row in entries if row.role == "partition")
        == partition_column_counts
    )

    trips = run_sql_definition("trip_features", awkward_dir)
    trip_entries = [row for row in entries if row.dataset == VALID_TRIPS.name]
    assert [row.column_name for row in trip_entries] == trips.column_names
    assert [row.filled_pct for row in trip_entries] == pytest.approx(
        [100 - column.null_count / trips.num_rows * 100 for column in trips.columns]
    )
