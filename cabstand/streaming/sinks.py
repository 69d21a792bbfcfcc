"""Idempotent streaming sinks that tolerate interruptions and replayed batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.operators.joins import join_null_safe
from cabstand.operators.keys import first_per_key
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse, stream_writer

BATCH_ID_COLUMN = "batch_id"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only a metric, and tracking it adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block. Session settings take precedence.

    A watermark would drop late trips, and one trip from a meter set to the wrong year would advance it
    past all others. State is therefore retained indefinitely and must stay off the executor heap.
    """
    missing_config = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)


def collect_partition_dates(batch_df: DataFrame, date_column: str) -> list[str]:
    """Collect the distinct dates in a batch. The result is small, with one value per date partition.

    Dates are returned as strings because a faulty meter can report a year outside Python's date range.
    """
    dates_df = (
        batch_df.select(date_column)
        .distinct()
        .select(F.col(date_column).cast("string"))
    )
    return sorted(day for (day,) in dates_df.collect())


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))


def start_deduplicated_append(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    keys: Sequence[str],
    trigger_interval: str | None,
    after_batch: Callable[[list[str]], None] | None = None,
) -> StreamingQuery:
    """Start a stateless query that appends one row per key, however late its duplicates arrive.

    The table must be partitioned by a date determined by the key and by :data:`BATCH_ID_COLUMN`. It takes
    the place of a state store: each batch is deduplicated with map-side aggregation, then anti-joined
    against the stored keys of the affected dates only. A replay selects the same rows and overwrites its
    own partitions. ``after_batch`` is called with the affected dates.
    """
    date_column, _ = table.partition_by

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = first_per_key(batch_df, keys, batch_df.columns).persist()
        try:
            dates = collect_partition_dates(deduplicated_df, date_column)
            existing_df = warehouse.read(table).filter(
                F.col(date_column).isin(dates) & (F.col(BATCH_ID_COLUMN) < batch_id)
            )
            new_df = join_null_safe(
                deduplicated_df, existing_df.select(*keys), keys, "left_anti"
            )
            warehouse.replace_partitions(table, with_batch_id(new_df, batch_id))
        finally:
            deduplicated_df.unpersist()
        if after_batch:
            after_batch(dates)

    warehouse.ensure(table, with_batch_id(stream_df, 0).schema)
    return (
        stream_writer(
            stream_df, warehouse.checkpoint(table.name, table), trigger_interval
        )
        .foreachBatch(append_batch)
        .start()
    )


def start_batch_summaries(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    summarize: Callable[[DataFrame, int], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that writes each batch's summary to a partition of an existing table.

    A replayed batch overwrites its own partition, so it is never counted twice.
    """

    def write_summary(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(
            table, with_batch_id(summarize(batch_df, batch_id), batch_id)
        )

    writer = stream_writer(
        stream_df, warehouse.checkpoint(table.name, table), trigger_interval
    )
    return writer.foreachBatch(write_summary).start()


def upsert_batch(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Upsert a batch into a date-partitioned table, matching on date and ``keys``.

    Overwriting Parquet partitions is not atomic, so an interruption could lose a partition's unchanged
    rows. The new contents of the affected partitions are staged first, and a replay resumes from staging.
    """
    if batch_id == 0:
        warehouse.replace_partitions(table, updates_df)
        return
    (date_column,) = table.partition_by
    staging = Table(
        f"{table.name}_staged",
        f"The dates last rewritten in {table.name}",
        ("version",),
    )
    metadata = {
        BATCH_ID_COLUMN: F.lit(batch_id).cast("long"),
        "version": F.lit(warehouse.version(table)),
    }
    is_current_batch = (F.col(BATCH_ID_COLUMN) == metadata[BATCH_ID_COLUMN]) & (
        F.col("version") == metadata["version"]
    )
    updates_df.persist()
    try:
        dates = collect_partition_dates(updates_df, date_column)
        if not dates:
            return
        if (
            not warehouse.exists(staging)
            or warehouse.read(staging).filter(is_current_batch).isEmpty()
        ):
            existing_df = warehouse.read(table).filter(F.col(date_column).isin(dates))
            unchanged_df = join_null_safe(
                existing_df, updates_df, [date_column, *keys], "left_anti"
            )
            warehouse.replace_partitions(
                staging, unchanged_df.unionByName(updates_df).withColumns(metadata)
            )
    finally:
        updates_df.unpersist()
    warehouse.replace_partitions(
        table, warehouse.read(staging).filter(is_current_batch).drop(*metadata)
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a date-partitioned table, one row per key."""

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, table, updates_df, keys, batch_id)

    warehouse.ensure(table, aggregated_df.schema)
    writer = stream_writer(
        aggregated_df, warehouse.checkpoint(table.name, table), trigger_interval
    )
    with state_on_disk(warehouse.spark):
        return writer.outputMode("update").foreachBatch(merge_batch).start()
