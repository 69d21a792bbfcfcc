"""Running totals over groups of any size.

A window function processes each group in a single task, or the whole input if there is no partition key.
:func:`running_totals` uses a parallel prefix sum instead: rows are range-partitioned into even slices,
each slice is summed independently, and groups that span slices are offset by the totals of the
preceding slices. For time-ordered data, :func:`bucketed_totals` and :func:`with_next_event` partition
by time bucket, which needs no sampling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.joins import join_null_safe
from cabstand.runtime.scratch import materialize

Measures = Mapping[str, Column]

_SLICE = "_slice"


def window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Measures,
    overall: Measures | None = None,
) -> DataFrame:
    """Add sums of non-null measures within each group of ``keys``. Each group must fit in one task.

    The columns named in ``running`` are cumulative sums including the current row, and those in
    ``overall`` are group totals. Rows that tie in ``order`` are summed in nondeterministic order.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    overall_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {name: F.sum(measure).over(running_window) for name, measure in running.items()}
        | {
            name: F.sum(measure).over(overall_window)
            for name, measure in (overall or {}).items()
        }
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: Measures,
    overall: Measures | None = None,
) -> DataFrame:
    """Compute the same result as :func:`window_totals` for groups of any size, or without any ``keys``.

    Rows that tie in ``order`` stay in one slice, so the ordering should have only a modest number
    of ties to avoid skew.
    """
    overall = overall or {}
    # Range boundaries are sampled. Materialize the slices to keep them stable across both passes and retries.
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    # Assign one slice per task. Hash partitioning would give some tasks several slices and others none.
    repartitioned_df = sliced_df.repartitionById(
        sliced_df.rdd.getNumPartitions() or 1, _SLICE
    )
    local_totals_df = window_totals(
        repartitioned_df, [*keys, _SLICE], order, running, overall
    )

    offsets_df = F.broadcast(_compute_slice_offsets(sliced_df, keys, running, overall))
    total_cols = {
        name: F.coalesce(F.col(name) + F.col("_carried")[name], name)
        for name in [*running, *overall]
    }
    joined_df = join_null_safe(local_totals_df, offsets_df, [_SLICE, *keys], "left")
    return joined_df.withColumns(total_cols).drop(_SLICE, "_carried")


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], running: Measures, overall: Measures
) -> DataFrame:
    """Compute the offsets (``_carried``) to add to the per-slice totals of groups that span slices.

    Only a slice's first and last group can span slices, so there are at most two rows per slice.
    """
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in overall
        ),
    )
    return (
        sliced_df.groupBy(_SLICE, *keys)
        .agg(
            *(
                F.sum(measure).alias(name)
                for name, measure in {**running, **overall}.items()
            )
        )
        .select(
            _SLICE,
            *keys,
            offsets.alias("_carried"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )


def bucketed_totals(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    running: Measures,
) -> DataFrame:
    """Compute the running sums of :func:`window_totals`, with only each ``bucket`` needing to fit in a task.

    The bucket, such as the hour, must be non-decreasing in ``order``. Each bucket is offset by the
    total of its group's preceding buckets. For rows with a null key, the sums restart in every bucket.
    """
    bucketed_df = rows.withColumn(_SLICE, bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running)
    ).alias("_carried")
    sums = (F.sum(measure).alias(name) for name, measure in running.items())
    offsets_df = (
        bucketed_df.groupBy(*keys, _SLICE).agg(*sums).select(*keys, _SLICE, offsets)
    )
    joined_df = bucketed_df.join(offsets_df, [*keys, _SLICE], "left")
    total_cols = {
        name: F.coalesce(F.col(name) + F.col("_carried")[name], name)
        for name in running
    }
    return (
        window_totals(joined_df, [*keys, _SLICE], order, running)
        .withColumns(total_cols)
        .drop(_SLICE, "_carried")
    )


def with_next_event(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_event: Column,
    output_col: str,
) -> DataFrame:
    """Add the time of the next event in each row's group, strictly after the row's own time.

    Key matching is null-safe. Event times must be unique within a group. A task holds one day of a
    group, or one row per day.
    """
    dated_df = rows.withColumns(
        {_SLICE: F.to_date(time_col), "_event": F.when(is_event, F.col(time_col))}
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = preceding_window.partitionBy(*keys).orderBy(F.desc(_SLICE))
    same_day_window = preceding_window.partitionBy(*keys, _SLICE).orderBy(
        F.desc(time_col), F.asc_nulls_first("_event")
    )
    later_days_df = dated_df.groupBy(*keys, _SLICE).agg(
        F.min(F.min("_event")).over(later_days_window).alias("_carried")
    )
    same_day_df = dated_df.withColumn(output_col, F.min("_event").over(same_day_window))
    joined_df = join_null_safe(same_day_df, later_days_df, [*keys, _SLICE], "left")
    return joined_df.withColumn(output_col, F.coalesce(output_col, "_carried")).drop(
        _SLICE, "_event", "_carried"
    )
