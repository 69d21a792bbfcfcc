"""Manage named Parquet tables and their comments in one namespace of the session catalog.

Plain Parquet has no transactions, so tables are never truncated and reloaded. New data is written to
a new folder and validated before the catalog entry is pointed at it. If a run fails partway, the
previous version stays readable.

Superseded folders are not deleted here, because a reader may still be using them.
:meth:`Warehouse.superseded_folders` lists them for a retention policy. Each table assumes a single
writer at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from cabstand.functions.text import quoted, sql_string
from cabstand.operators.frames import spread
from cabstand.operators.keys import validate_primary_key
from cabstand.runtime import filesystem
from cabstand.runtime.progress import run_stream_and_count
from cabstand.runtime.scratch import scratch_folder
from cabstand.runtime.session import clone_session, with_settings
from cabstand.sources.catalog import Table, register
from cabstand.sources.files import batch_limit_options, parquet_write_options
from cabstand.sources.table_folders import TableFolders, TableVersion

# Keeping one writer open per partition lets a task skip the sort. Above this limit it falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Shuffle by the partition columns to avoid every task writing to every partition."""
    # A boolean partition column yields only two files per task, which does not justify a shuffle.
    if all(rows.schema[name].dataType == BooleanType() for name in table.partition_by):
        return rows
    if table.summary:
        return spread(rows, *table.partition_by)
    # Unlike repartition, rebalance splits a skewed date partition across multiple tasks.
    return rows.hint("rebalance", *table.partition_by)


def stream_writer(
    rows: DataFrame, checkpoint: str, every: str | None = None
) -> DataStreamWriter:
    """Return a writer triggered at an interval such as ``"15 minutes"``, or ``availableNow`` by default."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


class Warehouse:
    """The tables in ``namespace`` (``schema`` or ``catalog.schema``), stored under ``root``."""

    def __init__(self, spark: SparkSession, namespace: str, root: str) -> None:
        catalog, _, schema = namespace.rpartition(".")
        self.spark = spark
        self.catalog = catalog or spark.catalog.currentCatalog()
        self.schema = schema
        self.root = filesystem.qualify_path(spark, root)
        self._namespace = f"{quoted(self.catalog)}.{quoted(schema)}"
        self._registered: dict[str, TableVersion] = {}
        self._catalog_lock = threading.Lock()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._namespace} LOCATION {sql_string(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder, for one-off runs."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def name_of(self, table: Table) -> str:
        """Return the fully qualified table name for use in SQL."""
        return f"{self._namespace}.{quoted(table.name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been built and has not been reset since."""
        current = self._folders(table).live()
        return current is not None and len(current.schema) > 0

    def read(self, table: Table) -> DataFrame:
        """Read the current version of the table."""
        columns = self._open(table, self._live(table))
        return self.spark.table(self.name_of(table)).selectExpr(*columns)

    def read_stream(
        self, table: Table, *, in_one_batch: bool = False, unsorted: bool = False
    ) -> DataFrame:
        """Read an append-only table as a stream, with size-limited micro-batches by default.

        With ``unsorted``, downstream tasks that write to only a few partitions skip the pre-write sort.
        """
        columns = self._open(table, self._live(table))
        options = {} if in_one_batch else batch_limit_options(self.spark)
        # Clone the session, because changing this setting would break any write in progress there.
        spark = (
            clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS)
            if unsorted
            else self.spark
        )
        return (
            spark.readStream.options(**options)
            .table(self.name_of(table))
            .selectExpr(*columns)
        )

    def replace(
        self, table: Table, rows: DataFrame, *, shuffle: bool = True
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read the new version back.

        Without ``shuffle``, each task writes a file to every partition for which it has rows.
        """
        version = self._folders(table).unused(rows.schema)
        writer = (
            _repartition_for_write(table, rows) if shuffle else rows
        ).write.options(**parquet_write_options(rows))
        writer.partitionBy(*table.partition_by).parquet(version.folder)
        if table.key:
            validate_primary_key(
                self.spark.read.schema(rows.schema).parquet(version.folder), table.key
            )
        self._folders(table).publish(version)
        return self.read(table)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows by primary key and return the updated table.

        This rewrites the whole table, which suits features, registries and alerts but not trips.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        if not self.exists(table):
            return self.replace(table, rows)
        unchanged_df = self.read(table).join(rows, list(table.key), "left_anti")
        return self.replace(table, rows.unionByName(unchanged_df))

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. The write is idempotent."""
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        columns = self.ensure(table, rows.schema).schema.names
        ordered_columns = [
            *(name for name in columns if name not in table.partition_by),
            *table.partition_by,
        ]
        writer = _repartition_for_write(
            table, rows.selectExpr(*map(quoted, ordered_columns))
        ).write
        writer.insertInto(self.name_of(table), overwrite=True)

    def append_stream(
        self,
        table: Table,
        rows: DataFrame,
        *sources: Table,
        every: str | None = None,
        shuffle: bool = True,
    ) -> StreamingQuery:
        """Start appending a stream to a table. Each batch is committed exactly once, even across restarts."""
        folder = self.ensure(table, rows.schema).folder
        rows = _repartition_for_write(table, rows) if shuffle else rows
        writer = stream_writer(
            rows, self.checkpoint(table.name, table, *sources), every
        )
        options = parquet_write_options(rows)
        codec = options.pop("compression")
        # The file sink ignores Parquet-specific options unless they are set on the session when it starts.
        with with_settings(rows.sparkSession, options):
            return writer.start(
                folder, "parquet", partitionBy=table.partition_by, compression=codec
            )

    def catch_up(
        self, table: Table, rows: DataFrame, *sources: Table, shuffle: bool = True
    ) -> int:
        """Append all currently available data from a stream and return the number of rows written."""
        return run_stream_and_count(
            rows, lambda df: self.append_stream(table, df, *sources, shuffle=shuffle)
        )

    def append_load(self, table: Table, rows: DataFrame, load_id: int) -> int:
        """Atomically append a numbered load and return the number of rows written.

        Nothing is written if the load already exists, so replaying a batch is idempotent.
        """
        folder = self.ensure(table, rows.schema).folder
        if not table.in_loads or filesystem.is_folder(
            self.spark, f"{folder}/_spark_metadata"
        ):
            raise ValueError(
                f"{table.name} is not kept in loads; if a stream wrote it, refresh it in full"
            )
        # The leading underscore hides the staging folder from readers.
        load_path = f"{folder}/load-{load_id:09d}"
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        if filesystem.is_folder(self.spark, load_path):
            return 0
        rows.write.options(**parquet_write_options(rows)).parquet(staging_path)
        filesystem.rename(self.spark, staging_path, load_path)
        return self.spark.read.schema(rows.schema).parquet(load_path).count()

    def follow(
        self, table: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Incrementally load an append-only source through ``transform``, reprocessing it after a reset."""
        if self.exists(table) and not self.has_started(table.name, table, source):
            self.reset(table)
        return self.catch_up(
            table, transform(self.read_stream(source, unsorted=True)), source
        )

    def ensure(self, table: Table, schema: StructType) -> TableVersion:
        """Create the table or add any missing columns. Changing a column's type raises ``TypeError``."""
        folders = self._folders(table)
        version = folders.live() or folders.unused(StructType())
        stored_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in version.schema
        }
        for field in schema:
            incoming_type = field.dataType.simpleString()
            if (
                stored_type := stored_types.get(field.name.lower(), incoming_type)
            ) != incoming_type:
                raise TypeError(
                    f"{table.name} holds {field.name} as {stored_type}, not as {incoming_type}"
                )
        if new_fields := [
            field for field in schema if field.name.lower() not in stored_types
        ]:
            version = TableVersion(
                version.name, version.folder, StructType([*version.schema, *new_fields])
            )
            folders.publish(version)
        self._register(table, version)
        return version

    def reset(self, table: Table) -> None:
        """Publish a new, empty version of the table. The next write defines its schema."""
        folders = self._folders(table)
        folders.publish(folders.unused(StructType()))

    def version(self, table: Table) -> str:
        """Return the current version name, which changes when the table is replaced or reset."""
        return (self._folders(table).live() or self._live(table)).name

    def folder(self, table: Table) -> str:
        """Return the folder of the table's current version."""
        return self._live(table).folder

    def checkpoint(self, stream_name: str, *tables: Table) -> str:
        """Return a stream's checkpoint location. Resetting any of the tables gives it a fresh checkpoint."""
        return f"{self.root}/_checkpoints/{stream_name}/{'-'.join(map(self.version, tables))}"

    def has_started(self, stream_name: str, *tables: Table) -> bool:
        """Return whether a stream has recorded any offsets for the current versions of the tables."""
        return bool(
            filesystem.child_names(
                self.spark, f"{self.checkpoint(stream_name, *tables)}/offsets"
            )
        )

    def superseded_folders(self, table: Table) -> list[str]:
        """Return the folders of older versions that the table no longer uses."""
        return self._folders(table).superseded()

    def _folders(self, table: Table) -> TableFolders:
        return TableFolders(self.spark, f"{self.root}/{table.name}")

    def _live(self, table: Table) -> TableVersion:
        current = self._folders(table).live()
        if current is None or len(current.schema) == 0:
            raise LookupError(f"{table.name} has not been built in {self.root}")
        return current

    def _register(self, table: Table, version: TableVersion) -> None:
        with self._catalog_lock:
            if self._registered.get(table.name) != version:
                register(self.spark, self.name_of(table), table, version)
                self._registered[table.name] = version

    def _open(self, table: Table, version: TableVersion) -> list[str]:
        """Register and refresh the table, and return its quoted column names in the order written."""
        self._register(table, version)
        self.spark.catalog.refreshTable(self.name_of(table))
        return [quoted(name) for name in version.schema.names]
