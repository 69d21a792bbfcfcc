"""Exact quantiles that, unlike ``percentile``, never hold a group's values in memory.

:func:`cumulative_counts` aggregates to one row per distinct value, with its cumulative row count.
For high-cardinality values, :func:`counts_near_quantiles` computes only the rows needed for the given
quantiles. Group either result by the same keys, and aggregate with the other functions here.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.operators.running import running_totals, window_totals

# Histogram cells per unit on the log scale. The full double range spans under six million cells.
_CELLS_PER_UNIT = 4096


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: Column, *, few_values: bool = False
) -> DataFrame:
    """Return the cumulative frequency distribution of non-null ``value`` within each group.

    Each row has the value's count (``occurrences``), the cumulative count (``rows_up_to``) and the
    group total (``group_rows``).

    Set ``few_values`` only for low-cardinality values, such as whole seconds below three hours. A
    plain window is then bounded regardless of group size, and saves a pass.
    """
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
    occurrences = F.col("occurrences")
    totals_fn = window_totals if few_values else running_totals
    return totals_fn(
        counts,
        keys,
        ["value"],
        {"rows_up_to": occurrences},
        {"group_rows": occurrences},
    )


def counts_near_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Sequence[float | Fraction],
) -> DataFrame:
    """Return the :func:`cumulative_counts` rows near the given quantiles, with the ``group_mean``.

    ``value`` must be numeric. The first scan builds a histogram of narrow log-scale cells, whose exact
    counts locate the target ranks. The second scan keeps only the values in those cells, at most four
    cells per group and quantile. The result is exact, but most values are never shuffled.
    """
    value_col = F.col("value")
    occurrences = F.col("occurrences")
    group_rows = F.col("group_rows")
    log_magnitude = F.log1p(F.abs(value_col.cast("double")))
    cell = F.rint(F.signum(value_col) * log_magnitude * _CELLS_PER_UNIT)
    values = (
        df.filter(value.isNotNull())
        .select(*keys, value.alias("value"))
        .withColumn("cell", cell)
    )
    histogram = values.groupBy(*keys, "cell").agg(
        F.count("*").alias("occurrences"), F.sum(value_col.cast("double")).alias("sum")
    )
    group_totals = {"group_rows": occurrences, "group_sum": F.col("sum")}
    cells = window_totals(
        histogram, keys, ["cell"], {"rows_up_to": occurrences}, group_totals
    )

    cum_count = F.col("rows_up_to")
    ranks = (group_rows * float(quantile) for quantile in quantiles)
    near_rank = F.array(
        *(
            (cum_count - occurrences < rank + 2) & (cum_count >= rank - 1)
            for rank in ranks
        )
    )
    target_cells = cells.filter(F.array_contains(near_rank, True)).select(
        *keys,
        "cell",
        (cum_count - occurrences).alias("rows_before"),
        group_rows,
        (F.col("group_sum") / group_rows).alias("group_mean"),
    )
    candidates = join_null_safe(
        values, broadcast_if_small(target_cells), [*keys, "cell"], "inner"
    )
    counts = candidates.groupBy(*candidates.columns).agg(
        F.count("*").alias("occurrences")
    )
    cumulative = running_totals(
        counts, [*keys, "cell"], ["value"], {"rows_up_to": occurrences}
    )
    return cumulative.withColumn("rows_up_to", cum_count + F.col("rows_before")).drop(
        "cell", "rows_before"
    )


def reaches_quantile(share: Fraction) -> Column:
    """Check that at least ``share`` of the group is at or below the value, using integer arithmetic."""
    return (
        F.col("rows_up_to") * share.denominator >= F.col("group_rows") * share.numerator
    )


def nearest_rank(share: Fraction) -> Column:
    """Return the smallest observed value with at least ``share`` of the group at or below it."""
    return F.min(F.when(reaches_quantile(share), F.col("value")))


def interpolated(share: float) -> Column:
    """Return the linearly interpolated quantile at position ``share * (n - 1)`` of n sorted values."""

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rows_up_to") > index, F.col("value")))

    position = (F.col("group_rows") - 1) * share
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
