"""Summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, LongType, StructField

from cabstand.functions.aggregates import sum_if
from cabstand.functions.encoding import is_finite
from cabstand.functions.text import quoted
from cabstand.operators.frames import explode_variants, create_small_dataframe
from cabstand.runtime.scratch import materialize

# These low bits distinguish bigints that round to the same double.
_LOW_BITS_MASK = 0xFFF


def _encode_numeric_value(field: StructField) -> list[Column]:
    value = F.col(quoted(field.name))
    low_bits = (
        value.bitwiseAND(_LOW_BITS_MASK)
        if isinstance(field.dataType, LongType)
        else F.lit(0)
    )
    return [
        F.when(is_finite(value), value.cast("double")).alias("value"),
        low_bits.cast("int").alias("low_bits"),
    ]


def profile_columns(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Return one row per integer or floating-point column with counts, range, mean and standard deviation.

    Null, NaN and infinite values count as missing and are excluded from the other statistics. All
    statistics are derived from per-column value counts computed in a single scan. This keeps distinct
    counts exact, and a heavily skewed value is shuffled only once per task.
    """
    numeric_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | FloatType | DoubleType)
        and field.name not in skip
    ]
    value_counts = materialize(
        df.select(
            explode_variants(
                "position", dict(enumerate(map(_encode_numeric_value, numeric_fields)))
            )
        )
        .groupBy("position", "value", "low_bits")
        .agg(F.count("*").alias("occurrences"))
    )

    value = F.col("value")
    occurrences = F.col("occurrences")
    valid_count = sum_if(value.isNotNull(), occurrences)
    means_df = value_counts.groupBy("position").agg(
        F.try_divide(F.sum(value * occurrences), valid_count).alias("mean_value")
    )
    names_df = create_small_dataframe(
        df.sparkSession,
        [
            (position, field.name.lower())
            for position, field in enumerate(numeric_fields)
        ],
        "position int, column_name string",
    )
    # Add a zero-count row per column so every column is reported even when the input is empty.
    zero_counts = names_df.select(
        "position", F.lit(0).cast("long").alias("occurrences")
    )
    column_lookup = F.broadcast(names_df.join(means_df, "position", "left"))
    deviation = value - F.col("mean_value")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .join(column_lookup, "position")
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            sum_if(value.isNull(), occurrences).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            sum_if(value == 0, occurrences).alias("zero_count"),
            sum_if(value < 0, occurrences).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            F.when(
                valid_count > 1,
                F.sqrt(F.sum(deviation * deviation * occurrences) / (valid_count - 1)),
            ).alias("std_value"),
        )
    )
