"""Read trip files that were written with different schemas.

Spark's schema merging reads the footers on the executors, but fails on the first type conflict, such as
``int`` in one file and ``double`` in another. Files with compatible schemas are therefore read in one
scan, and only conflicting groups are bisected until they merge. Files with the same schema tend to sort
together by name, so few splits are needed. The scans are then cast to the declared types and unioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cabstand.functions.encoding import exact_cast
from cabstand.functions.text import quoted
from cabstand.operators.frames import create_small_dataframe, union_by_name
from cabstand.runtime.filesystem import glob_escape
from cabstand.runtime.session import run_concurrently
from cabstand.sources.catalog import Table
from cabstand.sources.files import TRIP_SCHEMA, matching_globs

ALL_LAYOUTS = Table(
    "bronze_all_trips", "Trip records of every file layout, in the current types"
)
INCOMPATIBLE_COLUMNS = "unfit_columns"
_MAX_CONCURRENT_MERGES = 16


def read_conformed(
    spark: SparkSession, globs: Sequence[str], stored_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Read all files matching the globs into a common schema. Files in the current schema are not cast.

    Each column takes its type from ``TRIP_SCHEMA``, falling back to ``stored_fields`` and then to the
    first file that contains it. Names are case-insensitive. Values that cannot be cast losslessly
    become null, and ``unfit_columns`` lists the affected columns for each row. That column is only
    added if at least one file needs casting.
    """
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for schema, paths in _group_globs_by_schema(spark, list(globs)):
        layouts.setdefault(schema.simpleString(), (schema, []))[1].extend(paths)

    target_types: dict[str, DataType] = {}
    for schema in (
        StructType.fromDDL(TRIP_SCHEMA),
        stored_fields,
        *(schema for schema, _ in layouts.values()),
    ):
        target_types = {
            field.name.lower(): field.dataType for field in schema
        } | target_types
    scans = (
        spark.read.schema(schema).parquet(*paths) for schema, paths in layouts.values()
    )
    return union_by_name(_conform(scan, target_types) for scan in scans)


def read_matching(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Read and conform the files whose names match a pattern. Other files are never opened."""
    if globs := matching_globs(spark, folder, *patterns):
        return read_conformed(spark, globs)
    return create_small_dataframe(spark, [], TRIP_SCHEMA)


def read_mixed_layouts(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ("*.parquet",)
) -> DataFrame:
    """Read matching files with all ``TRIP_SCHEMA`` columns, then extra columns, then ``unfit_columns``."""
    empty_df = create_small_dataframe(
        spark, [], f"{TRIP_SCHEMA}, {INCOMPATIBLE_COLUMNS} string"
    )
    df = union_by_name([empty_df, read_matching(spark, folder, *patterns)])
    extra_columns = sorted(df.columns[len(empty_df.columns) :])
    return df.select(
        *empty_df.columns[:-1], *map(quoted, extra_columns), INCOMPATIBLE_COLUMNS
    )


def _group_globs_by_schema(
    spark: SparkSession, globs: list[str], at_once: int = _MAX_CONCURRENT_MERGES
) -> list[tuple[StructType, list[str]]]:
    """Return groups of consecutive globs with compatible schemas, each with its merged schema.

    A glob is only expanded into individual files if its own files have conflicting schemas.
    """
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*globs).schema, globs)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(globs) == 1:
        paths_df = spark.read.format("binaryFile").load(globs).select("path")
        globs = sorted(glob_escape(path) for (path,) in paths_df.collect())
    middle = len(globs) // 2
    tasks = [
        partial(_group_globs_by_schema, spark, half, at_once // 2)
        for half in (globs[:middle], globs[middle:])
    ]
    left, right = (
        run_concurrently(spark, tasks) if at_once > 1 else [task() for task in tasks]
    )
    return left + right


def _conform(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    casts, cast_failures = {}, []
    for field in sorted(df.schema, key=lambda field: field.name.lower()):
        value = F.col(quoted(field.name))
        target_type = target_types[field.name.lower()]
        if field.dataType != target_type:
            casts[field.name] = exact_cast(value, field.dataType, target_type)
            cast_failures.append(
                F.when(
                    value.isNotNull() & casts[field.name].isNull(), field.name.lower()
                )
            )
    if not casts:
        return df
    return df.withColumns(
        {
            **casts,
            INCOMPATIBLE_COLUMNS: F.nullif(F.concat_ws(",", *cast_failures), F.lit("")),
        }
    )
