"""Stateless, row-wise expressions for encoding, scaling and casting values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, NumericType

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def one_hot(
    value: Column, prefix: str, categories: Mapping[str, Sequence]
) -> dict[str, Column]:
    """One-hot encode a value as a 0.0/1.0 column per category. Null and unlisted values are all zeros."""
    return {
        f"{prefix}_{category}": F.when(value.isin(*members), 1.0).otherwise(0.0)
        for category, members in categories.items()
    }


def capped_scale(value: Column, cap: float) -> Column:
    """Divide the value by ``cap`` and clip at 1. There is no lower bound, and null maps to 1."""
    return F.least(value / cap, F.lit(1.0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value.cast("double")) < float("inf")


def exact_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, returning null if an integer cast would truncate or overflow."""
    castable = value
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        # Check the range first: try_cast throws and catches an expensive exception per NaN or overflow.
        limit = 2.0 ** (_INTEGER_BITS[target_type.simpleString()] - 1)
        castable = F.when(F.abs(value.cast("double")) <= limit, value)
    converted = castable.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        # 2**63 casts to the largest bigint, which then compares equal to it as a double.
        return F.when((converted == value) & (value < 2.0**63), converted)
    return converted
