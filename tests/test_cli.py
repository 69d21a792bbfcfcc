"""Tests for the CLI commands, run in the shared test Spark session."""

import subprocess
import sys
from pathlib import Path

import pytest

import cabstand
from cabstand.cli import main
from cabstand.models.registry import REGISTRY
from cabstand.plans import demand_job, history_job, monitoring_job, planning_job
from cabstand.plans.marts import PAYMENTS
from cabstand.quality.reports import QUARANTINE
from cabstand.queries import get_all_queries
from cabstand.sources.layouts import ALL_LAYOUTS
from cabstand.streaming import live
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import to_arrow_table, write_trip_file


@pytest.fixture
def target(warehouse):
    return ["--namespace", warehouse.schema, "--root", warehouse.root]


@pytest.fixture
def source(tmp_path, awkward):
    write_trip_file(tmp_path, awkward["taxi_trips"], "trips_2024.parquet")
    return ["--source", str(tmp_path)]


def test_fare_model_lifecycle_end_to_end(
    warehouse, source, target, awkward_dir, capsys
):
    dry_run_args = [
        "--trial-namespace",
        f"{warehouse.schema}_trial",
        "--trial-root",
        f"{warehouse.root}-trial",
    ]
    commands = [
        ["fare", *source],
        ["monitor", "--baseline", "2024-01-01", "2024-01-31"],
        ["register", f"{awkward_dir}/model_versions.parquet"],
        ["retrain", "--period", "2024-02-01", "2024-02-29"],
        ["score"],
        ["cycle", "--weeks", "2024-03-04"],
        ["dry-run", "--rule", "valid_fare", "fare_amount > 5", *dry_run_args],
        ["status"],
    ]
    for command in commands:
        assert main([*command, *target]) == 0, command
    assert capsys.readouterr().out.count("COMPLETED") == 4
    assert_same_rows(
        warehouse.read(monitoring_job.ALERTS),
        run_sql_definition("monitoring_alerts", awkward_dir),
    )
    assert (
        warehouse.read(QUARANTINE).count()
        == run_sql_definition("rejected_trips", awkward_dir).num_rows
    )
    assert (
        warehouse.read(REGISTRY)
        .filter("model_version = 'retrained_2024_03_01'")
        .count()
        == 1
    )


def test_plan_command_uses_demand_and_fare_job_outputs(
    warehouse, source, target, awkward_dir
):
    assert (
        main(
            [
                "demand",
                *source,
                *target,
                "--pattern",
                "trips_*.parquet",
                "--as-of",
                "2024-03-17",
            ]
        )
        == 0
    )
    assert {
        str(row.as_of) for row in warehouse.read(demand_job.ZONE_FEATURES).collect()
    } == {"2024-03-17"}
    assert main(["fare", *source, *target]) == 0
    assert main(["plan", "--history", "2024-01-01", "2024-03-10", *target]) == 0
    assert [
        table.name for table in planning_job.TABLES if warehouse.read(table).isEmpty()
    ] == []
    assert_same_rows(
        warehouse.read(planning_job.ZONE_PATHS),
        run_sql_definition("fastest_zone_paths", awkward_dir),
    )
    assert_same_rows(
        warehouse.read(PAYMENTS.table),
        run_sql_definition("hourly_revenue_by_payment", awkward_dir),
    )


def test_archive_command_merges_current_and_legacy_schemas(
    warehouse, source, target, awkward, awkward_dir
):
    write_trip_file(
        Path(source[-1]), to_arrow_table(awkward["legacy_trips"], "legacy_trips")
    )
    assert main(["archive", *source, *target]) == 0
    assert_same_rows(
        warehouse.read(ALL_LAYOUTS),
        run_sql_definition("ingest_schema_drift", awkward_dir),
    )


def test_history_command_loads_and_compacts_trips(
    warehouse, source, target, awkward_dir
):
    assert main(["history", *source, *target, "--release"]) == 0
    assert_same_rows(
        history_job.open_history(warehouse).read(),
        run_sql_definition("trip_features", awkward_dir),
    )


def test_live_command_processes_available_files_and_exits(
    warehouse, source, target, awkward_dir
):
    zones_path = f"{awkward_dir}/taxi_zones.parquet"
    assert main(["live", "fare-alerts", *source, *target, "--zones", zones_path]) == 0
    assert_same_rows(
        live.read_stream_output(warehouse, live.FARE_ALERTS),
        run_sql_definition("stream_fare_alerts", awkward_dir),
    )
    assert main(["live", "clean-trips", *source, *target, "--pattern", "*_2025-*"]) == 0
    assert warehouse.read(live.CLEAN_TRIPS).isEmpty()


def test_failed_run_exits_with_code_one_and_is_logged(target, tmp_path, capsys):
    assert main(["fare", "--source", str(tmp_path / "mistyped"), *target]) == 1
    assert main(["status", *target]) == 0
    assert "FAILED" in capsys.readouterr().out


def test_query_command_writes_full_result_and_does_not_overwrite(
    spark, awkward_dir, tmp_path
):
    command = [
        "query",
        "score_trips",
        awkward_dir,
        "--output",
        str(tmp_path / "scores"),
    ]
    assert (main(command), main(command)) == (0, 1)
    assert_same_rows(
        spark.read.parquet(command[-1]), run_sql_definition("score_trips", awkward_dir)
    )


def test_module_entry_point_lists_all_queries():
    result = subprocess.run(
        [sys.executable, "-m", "cabstand", "list"],
        cwd=Path(cabstand.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert set(get_all_queries()) <= set(result.stdout.split())
