"""Helpers for joining aggregates to fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from cabstand.runtime.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.cabstand.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_WORD_BYTES = 8


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's in-memory row format."""
    if isinstance(data_type, StructType):
        field_bytes = (
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_bytes, F.lit(_WORD_BYTES).cast("long"))
    if isinstance(data_type, ArrayType):
        header_bytes = F.lit(2 * _WORD_BYTES).cast("long")
        array_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, header_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, AtomicType):
        return F.lit(_WORD_BYTES)
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")


def apply_join_hint(df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Apply a join hint based on the estimated size of ``df``, which should be cheap to rescan.

    Within the broadcast limit it is broadcast, so the other side is never shuffled. Above the limit the
    join shuffles using the ``otherwise`` hint, and adaptive query execution splits skewed partitions.
    Without a hint, Spark would only learn the size after it had started shuffling the large side.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = (
        df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= max_bytes else df.hint(otherwise)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and choose its join strategy with :func:`apply_join_hint`."""
    return apply_join_hint(materialize(df))


def join_lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key. Null keys never match."""
    return facts.join(broadcast_if_small(lookup_df), list(keys), "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
