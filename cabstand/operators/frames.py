"""Helpers for creating and repartitioning DataFrames."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted weights, without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_variants(
    label_col: str, variants: Mapping[object, Sequence[Column]]
) -> Column:
    """Build an expression that explodes each row into one row per variant, keyed by ``label_col``.

    Use it to compute several groupings in one scan, or to unpivot a wide aggregate to long format.
    """
    structs = [
        F.struct(F.lit(key).alias(label_col), *columns)
        for key, columns in variants.items()
    ]
    return F.inline(F.array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a compute-heavy stage.

    Adaptive query execution sizes a stage by its input bytes and would otherwise give it too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
