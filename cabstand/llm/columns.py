"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.text import quoted

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words. Null produces an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes rows even when their ids are null or duplicated."""
    # Cast to the type the key has after a Parquet round trip, so joins on it preserve partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id long, text_hash long>"
    )


def alias_to_temp_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns to temporary names to avoid collisions with intermediate columns."""
    return [
        F.col(quoted(name)).alias(f"_aside_{i}") for i, name in enumerate(docs.columns)
    ]


def restore_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Undo :func:`alias_to_temp_columns`, replacing or appending the columns in ``overrides``."""
    columns = {
        name.lower(): F.col(f"_aside_{i}").alias(name)
        for i, name in enumerate(docs.columns)
    }
    return list(
        (
            columns
            | {name.lower(): value.alias(name) for name, value in overrides.items()}
        ).values()
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seeds, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array that is sent to the JVM as one literal, not one expression per element."""
    csv_values = ",".join(map(str, values))
    return (F.split(F.lit(csv_values), ",") if csv_values else F.array()).cast(
        "array<long>"
    )


def search_sorted(sorted_array: Column, key: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``key``, using binary search."""
    highest_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(1)) + 0.5).cast("int")

    def advance(position: Column, bit: Column) -> Column:
        candidate = position + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= key, candidate).otherwise(
            position
        )

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def range_partition_id(key: Column, boundaries: Iterable[int]) -> Column:
    """Return the key's range partition id. Each of the ascending ``boundaries`` starts a new partition."""
    return search_sorted(long_array_literal(boundaries), key)
