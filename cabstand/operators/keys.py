"""Primary key validation and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class PrimaryKeyViolation(ValueError):
    """Raised when a primary key is null or duplicated."""


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`PrimaryKeyViolation` with an example if any key is null or duplicated."""
    has_null = F.array_contains(F.array(*(F.col(key).isNull() for key in keys)), True)
    violation = (
        df.groupBy(*keys).count().filter(has_null | (F.col("count") > 1)).first()
    )
    if violation is not None:
        raise PrimaryKeyViolation(f"null or repeated key: {violation.asDict()}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is a regular key value.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one row
    per key, so even a heavily skewed key adds very little load to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )
