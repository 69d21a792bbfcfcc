"""Register tables in the session catalog so they can be queried by name in SQL."""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabstand.functions.text import quoted, sql_string
from cabstand.runtime import filesystem
from cabstand.sources.table_folders import TableVersion

_FINGERPRINT_PROPERTY = "cabstand.fingerprint"


@dataclass(frozen=True)
class Table:
    """A table's name, description and storage layout.

    ``key`` is the primary key: data with null or duplicate keys is rejected. ``summary`` marks an
    aggregate table whose partitions do not grow with trip volume, so one file per partition is enough.
    ``in_loads`` marks an unpartitioned table that adds one directory per load.
    """

    name: str
    comment: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    summary: bool = False
    in_loads: bool = False


def register(
    spark: SparkSession, name: str, table: Table, version: TableVersion
) -> None:
    """Point the catalog entry ``name`` at the given table version.

    This is normally a single location update. The entry is recreated if its definition has changed, or
    if a partitioned table has moved, because its partitions would otherwise keep their old locations.
    """
    fingerprint = _fingerprint(table, version)
    existing_fingerprint = _registered_fingerprint(spark, name)
    if existing_fingerprint != fingerprint:
        if existing_fingerprint is not None:
            # The table is external, so dropping it does not delete its files.
            spark.sql(f"DROP TABLE {name}")
        _create_empty_table(spark, name, table, version, fingerprint)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(version.folder)}")
    if table.partition_by:
        spark.catalog.recoverPartitions(name)


def _fingerprint(table: Table, version: TableVersion) -> str:
    definition = (
        table,
        version.schema.toNullable().toDDL(),
        version.folder if table.partition_by else None,
    )
    return hashlib.sha256(repr(definition).encode()).hexdigest()


def _registered_fingerprint(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _FINGERPRINT_PROPERTY not in properties:
        raise ValueError(f"{name} exists and was not made by this library")
    return properties[_FINGERPRINT_PROPERTY]


def _create_empty_table(
    spark: SparkSession,
    name: str,
    table: Table,
    version: TableVersion,
    fingerprint: str,
) -> None:
    # A table created directly on partitioned streaming output would lose its schema and partitioning.
    empty_dir = f"{posixpath.dirname(version.folder)}/empty"
    filesystem.make_folder(spark, empty_dir)
    properties = {_FINGERPRINT_PROPERTY: fingerprint}
    if table.key:
        properties["primary_key"] = ",".join(table.key)
    partition_cols = ", ".join(map(quoted, table.partition_by))
    spark.sql(f"""
        CREATE TABLE {name} ({version.schema.toNullable().toDDL()})
        USING parquet
        OPTIONS (partitionOverwriteMode 'dynamic', recursiveFileLookup '{table.in_loads}')
        {f"PARTITIONED BY ({partition_cols})" if partition_cols else ""}
        LOCATION {sql_string(empty_dir)}
        COMMENT {sql_string(table.comment)}
        TBLPROPERTIES ({", ".join(f"'{key}' = {sql_string(value)}" for key, value in properties.items())})
        """)
