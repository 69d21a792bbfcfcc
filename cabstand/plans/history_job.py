"""The history job: stores the valid trips for long-range analysis, in a few large files per date.

Late-arriving trips add a small file to many date partitions with every load. The fare job's valid trips
table cannot be compacted, because downstream streams would read the compacted files as new trips. No
stream reads the history table, so it can be compacted at any time between loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabstand.operators.rules import Rule, apply_drop_rules
from cabstand.runtime.filesystem import glob_escape
from cabstand.runtime.scratch import store
from cabstand.sources.dated_loads import TARGET_FILE_BYTES, DatePartitionedTable
from cabstand.sources.files import stream_paths
from cabstand.sources.layouts import read_conformed
from cabstand.sources.warehouse import Warehouse, stream_writer
from cabstand.trips.validation import TRIP_RULES, prepare_trips_for_validation

_MEASURES = ("rows", "files", "bytes")


def open_history(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the warehouse's valid trip history table, partitioned by pickup date."""
    return DatePartitionedTable(
        warehouse.spark, f"{warehouse.root}/valid_trip_history", "pickup_date"
    )


def load(
    history: DatePartitionedTable, source_dir: str, rules: Sequence[Rule] = TRIP_RULES
) -> None:
    """Append the valid trips from files that have landed since the last load, ingesting each file once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(glob_escape(path) for (path,) in batch_df.collect()):
            raw_df = read_conformed(history.spark, paths, history.schema())
            history.append(
                apply_drop_rules(prepare_trips_for_validation(raw_df), rules), batch_id
            )

    writer = stream_writer(
        stream_paths(history.spark, source_dir), f"{history.folder}/_checkpoint"
    )
    writer.foreachBatch(append_batch).start().awaitTermination()


def compact_history(
    history: DatePartitionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    release: bool = False,
) -> DataFrame:
    """Compact each date partition's small files, and report its rows, files and bytes before and after.

    With ``release``, the replaced files are deleted where :meth:`DatePartitionedTable.release` allows.
    """

    def snapshot_usage(suffix: str) -> DataFrame:
        usage_df = history.usage().withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in _MEASURES}
        )
        return store(usage_df, "usage")

    before_df = snapshot_usage("before")
    history.merge_small_files(target_bytes)
    if release:
        history.release()
    usage_cols = (
        f"{name}_{suffix}" for name in _MEASURES for suffix in ("before", "after")
    )
    return (
        before_df.join(snapshot_usage("after"), history.day, "full")
        .select(history.day, *usage_cols)
        .fillna(0)
    )
