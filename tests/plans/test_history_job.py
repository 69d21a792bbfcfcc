"""Test trip history loads, compaction, failure recovery and cleanup of superseded files."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cabstand.plans import history_job
from cabstand.runtime import filesystem
from cabstand.sources.dated_loads import DatePartitionedTable
from cabstand.trips.validation import valid_trips
from tests.comparing import assert_same_rows
from tests.made_up import make_df, write_trip_file, trip


def make_daily_rows(spark, day, count=3):
    return spark.range(count).select(F.lit(day).cast("date").alias("day"), "id")


def list_data_files(table, day):
    return set(Path(urlparse(table.folder).path).glob(f"load_step=*/*={day}/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with two loads that overlap only on the first of three date partitions."""
    table = DatePartitionedTable(spark, str(tmp_path / "table"), "day")
    table.append(
        make_daily_rows(spark, "2024-01-01", 5000).union(
            make_daily_rows(spark, "2024-01-02")
        ),
        0,
    )
    table.append(
        make_daily_rows(spark, "2024-01-01", 5000).union(
            make_daily_rows(spark, "2024-01-03")
        ),
        1,
    )
    return table


def test_compacted_partition_accepts_late_trips_without_reloading_files(
    spark, warehouse, tmp_path
):
    loads = [
        [
            trip("2024-01-10 10:00"),
            trip("2024-01-11 10:00"),
            trip("2024-01-12 10:00", vendorid=None),
        ],
        [trip("2024-01-10 11:00")] * 2,
        [trip("2024-01-10 12:00")],
    ]
    history = history_job.open_history(warehouse)
    for records in loads[:2]:
        write_trip_file(tmp_path, records)
        history_job.load(history, str(tmp_path))
    report = (
        history_job.compact_history(history, release=True)
        .orderBy("pickup_date")
        .collect()
    )
    assert [row[1:5] for row in report] == [(3, 3, 2, 1), (1, 1, 1, 1)]
    assert report[0].bytes_after < report[0].bytes_before

    write_trip_file(tmp_path, loads[2])
    history_job.load(history_job.open_history(warehouse), str(tmp_path))
    assert_same_rows(history.read(), valid_trips(make_df(spark, sum(loads, []))))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_snapshots(table):
    snapshot_df = table.read()
    unaffected_files = list_data_files(table, "2024-01-02")
    assert table.merge_small_files() == ["2024-01-01"]
    assert table.merge_small_files() == []
    assert list_data_files(table, "2024-01-02") == unaffected_files
    assert_same_rows(table.read(), snapshot_df)


def test_compaction_splits_partition_by_target_size_and_keeps_new_columns(spark, table):
    table.append(
        make_daily_rows(spark, "2024-01-01", 5000).withColumn("note", F.lit("new")), 2
    )
    table.merge_small_files(table.usage().orderBy("day").first().bytes // 2 + 1)
    assert table.usage().orderBy("day").first()[1:3] == (15000, 2)
    assert table.read().filter("note = 'new'").count() == 5000


def test_failed_compaction_and_replayed_load_leave_rows_unchanged(spark, table):
    def fail_rename(*_):
        raise RuntimeError("stopped for the test")

    snapshot_df = table.read()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(filesystem, "rename", fail_rename)
        table.merge_small_files()
    assert_same_rows(table.read(), snapshot_df)
    assert table.merge_small_files() == ["2024-01-01"]
    table.append(make_daily_rows(spark, "2024-01-01"), 1)
    assert_same_rows(table.read(), snapshot_df)


def test_release_preserves_files_from_earlier_runs(spark, table):
    existing_files = list_data_files(table, "*")
    reopened = DatePartitionedTable(spark, table.folder, "day")
    reopened.append(make_daily_rows(spark, "2024-01-01"), 2)
    new_files = list_data_files(table, "*") - existing_files
    reopened.merge_small_files()
    reopened.release()
    assert existing_files <= list_data_files(
        table, "*"
    ) and not new_files & list_data_files(table, "*")
    assert len(reopened.superseded()) == 2
    assert reopened.read().count() == 10009


def test_read_skips_listing_steps_before_last_compaction(spark, table, monkeypatch):
    table.merge_small_files()
    table.append(make_daily_rows(spark, "2024-01-02"), 2)
    table.merge_small_files()
    table.append(make_daily_rows(spark, "2024-01-02"), 3)

    listed_dirs = []
    original_child_names = filesystem.child_names

    def record_listing(spark, folder):
        listed_dirs.append(Path(folder).name)
        return original_child_names(spark, folder)

    monkeypatch.setattr(filesystem, "child_names", record_listing)
    df = DatePartitionedTable(spark, table.folder, "day").read()
    assert [count for _, count in sorted(df.groupBy("day").count().collect())] == [
        10000,
        9,
        3,
    ]
    assert set(listed_dirs) == {
        "table",
        "load_step=000000002-0001",
        "load_step=000000003-0000",
    }


def test_read_returns_same_rows_without_compaction_manifest(table):
    snapshot_df = table.read()
    table.merge_small_files()
    (manifest_path,) = Path(urlparse(table.folder).path).glob("load_step=*/_kept")
    manifest_path.unlink()
    assert_same_rows(table.read(), snapshot_df)
    assert len(table.superseded()) == 2


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="holds id as bigint"):
        table.append(
            make_daily_rows(spark, "2024-01-01").withColumn("id", F.lit("one")), 2
        )
