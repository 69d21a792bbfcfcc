"""Data dictionary and storage usage reports for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent, total
from cabstand.functions.text import quoted
from cabstand.operators.frames import explode_variants, union_by_name
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 16 * 1024 * 1024


def describe_columns(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Build a data dictionary with each column's position, type, role and fill rate."""

    def describe_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        roles = dict.fromkeys(table.partition_by, "partition") | dict.fromkeys(
            table.key, "key"
        )

        def profile_column(position: int, name: str, data_type: str) -> list[Column]:
            return [
                F.lit(position + 1).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.lit(roles.get(name, "value")).alias("role"),
                F.col("filled")[position].alias("filled_rows"),
            ]

        columns = {
            name: profile_column(i, name, data_type)
            for i, (name, data_type) in enumerate(df.dtypes)
        }
        non_null_counts = F.array(*(F.count(quoted(name)) for name in columns))
        return df.agg(
            F.count("*").alias("rows"), non_null_counts.alias("filled")
        ).select(
            F.lit(table.name).alias("dataset"),
            F.lit(table.comment).alias("description"),
            explode_variants("column_name", columns),
            "rows",
        )

    profile_df = union_by_name(map(describe_table, tables))
    return profile_df.withColumn("filled_pct", percent("filled_rows", "rows")).drop(
        "rows"
    )


def storage_usage(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return row, file and byte counts per table. Many ``small_files`` suggest that jobs run too often."""

    def summarize_storage(table: Table) -> DataFrame:
        files = (
            warehouse.read(table)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        return files.agg(
            F.lit(table.name).alias("dataset"),
            total("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.count_if(F.col("file_size") < SMALL_FILE_BYTES).alias("small_files"),
            total("file_size").alias("stored_bytes"),
            F.lit(len(warehouse.superseded_folders(table))).alias("superseded_folders"),
        )

    return union_by_name(map(summarize_storage, tables))
