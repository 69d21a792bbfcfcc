"""Tests for the streaming tables with incremental file arrival, restarts and batch replays."""

from collections import Counter
from datetime import date

import pytest

from cabstand.operators.frames import create_small_dataframe
from cabstand.sources.catalog import Table
from cabstand.sources.datasets import read_zones
from cabstand.sources.files import BATCH_LIMIT_SETTING, stream_files
from cabstand.streaming import frequent, live, queries, sinks
from cabstand.trips.cleaning import PICKUP_KEY
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    run_sql_definition_as_pandas,
)
from tests.made_up import write_trip_file, trip
from tests.stopping import get_warehouse_path, delete_last_checkpoint_commits, stopped


@pytest.fixture
def feed(spark, warehouse, tmp_path, awkward):
    """Stream the edge-case trips in three runs; the last run starts by replaying the previous batch."""

    def run_stream(start_query, *lookup_dfs):
        for run_index in range(3):
            write_trip_file(tmp_path, awkward["taxi_trips"][run_index::3])
            if run_index == 2:
                delete_last_checkpoint_commits(warehouse)
            start_query(
                warehouse, stream_files(spark, str(tmp_path)), *lookup_dfs
            ).awaitTermination()

    return run_stream


def assert_one_source_record_per_pickup(output_df, data_dir):
    assert_same_rows(
        output_df.select(*PICKUP_KEY),
        run_sql_definition("clean_trips", data_dir).select(PICKUP_KEY),
    )
    candidates = (
        run_sql_definition("plausible_trips", data_dir)
        .select(output_df.columns)
        .to_pylist()
    )
    assert set(map(repr, output_df.toArrow().to_pylist())) <= set(map(repr, candidates))


def test_deduplicates_pickups_across_batches_without_state_store(
    feed, warehouse, awkward_dir
):
    feed(live.keep_clean_trips)
    assert_one_source_record_per_pickup(
        live.read_stream_output(warehouse, live.CLEAN_TRIPS), awkward_dir
    )
    assert not list(get_warehouse_path(warehouse).glob("_checkpoints/*/*/state"))


def test_stream_clean_trips_returns_one_record_per_pickup(spark, data_dir):
    assert_one_source_record_per_pickup(
        queries.stream_clean_trips(spark, data_dir), data_dir
    )


@pytest.mark.parametrize(
    ("keep", "table", "definition"),
    [
        (live.keep_hourly_demand, live.HOURLY_DEMAND, "stream_hourly_demand"),
        (live.keep_route_metrics, live.ROUTE_METRICS, "stream_route_metrics"),
        (live.keep_sliding_demand, live.SLIDING_DEMAND, "stream_sliding_demand"),
    ],
)
def test_streaming_aggregate_matches_batch_result(
    feed, warehouse, awkward_dir, keep, table, definition
):
    feed(keep)
    assert_same_rows(
        warehouse.read(table).drop("window_date"),
        run_sql_definition(definition, awkward_dir),
    )


def test_fare_alert_is_emitted_once_per_trip(spark, feed, warehouse, awkward_dir):
    feed(live.keep_fare_alerts, read_zones(spark, awkward_dir))
    assert_same_rows(
        live.read_stream_output(warehouse, live.FARE_ALERTS),
        run_sql_definition("stream_fare_alerts", awkward_dir),
    )


def test_file_spanning_batches_is_counted_once(feed, warehouse, awkward_dir):
    feed(live.keep_file_counts)
    assert_same_rows(
        live.read_file_totals(warehouse),
        run_sql_definition("stream_quality_metrics", awkward_dir),
    )


def test_running_stream_publishes_route_on_fifth_trip(spark, warehouse, tmp_path):
    write_trip_file(tmp_path, [trip(minutes=10) for _ in range(4)])
    query = live.keep_route_metrics(
        warehouse, stream_files(spark, str(tmp_path)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert warehouse.read(live.ROUTE_METRICS).isEmpty()
        write_trip_file(tmp_path, [trip(minutes=60)])
        query.processAllAvailable()
    finally:
        query.stop()
    (route,) = warehouse.read(live.ROUTE_METRICS).collect()
    assert (route.route_trip_count, route.avg_route_duration) == (5, 20.0)


def test_batch_replay_restores_partition_lost_during_overwrite(spark, warehouse):
    table = Table("counts", "Counts per date and zone", ("date",))
    day = date(2024, 1, 10)

    def upsert(batch_id, *rows):
        updates_df = create_small_dataframe(
            spark, rows, "date date, zone int, trips int"
        )
        sinks.upsert_batch(warehouse, table, updates_df, ["zone"], batch_id)

    upsert(0, (day, 1, 10), (day, None, 20))
    with stopped("before", "replace_partitions", table):
        upsert(1, (day, None, 21))
    for file in get_warehouse_path(warehouse).glob("counts/*/date=*/*.parquet"):
        file.unlink()
    upsert(1, (day, None, 21))
    assert {row.zone: row.trips for row in warehouse.read(table).collect()} == {
        1: 10,
        None: 21,
    }


def test_error_bound_holds_across_batches_with_few_counters(
    spark, configure, warehouse, tmp_path
):
    num_counters, exact_counts = 5, Counter()
    for batch in range(4):
        zones = (
            [1] * 12
            + [2] * (20 if batch == 3 else 1)
            + list(range(10 * batch + 10, 10 * batch + 20)) * 2
        )
        exact_counts.update(zones)
        write_trip_file(tmp_path, [trip(pulocationid=zone) for zone in zones])
    configure(BATCH_LIMIT_SETTING, 1)
    for _ in range(2):
        raw_df = stream_files(spark, str(tmp_path))
        frequent.keep_route_counters(
            warehouse, raw_df, counters=num_counters
        ).awaitTermination()
        delete_last_checkpoint_commits(warehouse)

    assert warehouse.read(frequent.ROUTE_COUNTERS).count() == 2 * (num_counters + 1)
    estimates = frequent.frequent_routes(
        warehouse, share=0.25, counters=num_counters
    ).collect()
    assert 1 in {row.pulocationid for row in estimates}
    for row in estimates:
        assert row.total_trips == exact_counts.total()
        assert (
            0
            <= exact_counts[row.pulocationid] - row.estimated_trips
            <= exact_counts.total() / (num_counters + 1)
        )


def test_approximate_frequent_routes_are_within_error_bounds(spark, data_dir):
    trips_pdf = run_sql_definition_as_pandas("routed_trips", data_dir)
    counts = Counter(
        zip(trips_pdf["pulocationid"], trips_pdf["dolocationid"], strict=True)
    )
    total = len(trips_pdf)
    rows = queries.frequent_routes_approx(spark, data_dir).collect()
    estimates = {
        (origin, destination): estimate for origin, destination, estimate, _ in rows
    }
    assert {row.total_trips for row in rows} <= {total}
    assert {route for route, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for route, estimate in estimates.items():
        assert counts[route] >= 0.004 * total
        assert abs(estimate - counts[route]) <= 0.001 * total
