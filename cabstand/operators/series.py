"""Gap filling to turn sparse aggregates into regular series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.frames import spread


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_col: str, steps: range
) -> DataFrame:
    """Return one row per step for every group that has at least one row within ``steps``.

    ``step_col`` is an integer column that is unique within a group. Added rows are null in all value
    columns. Each row is exploded to fill the gap after it, which avoids joining to a full grid and keeps
    the result partitioned by ``keys`` for downstream windows. Rows outside ``steps`` are dropped.
    """
    first_step, last_step = steps[0], steps[-1]
    current_step = F.col(step_col)
    series_window = Window.partitionBy(*keys).orderBy(step_col)
    ranges_df = spread(
        df.filter(current_step.between(first_step, last_step)), *keys
    ).withColumns(
        {
            "_from": F.when(
                F.lag(step_col).over(series_window).isNull(), first_step
            ).otherwise(current_step),
            "_to": F.coalesce(
                F.lead(step_col).over(series_window) - 1, F.lit(last_step)
            ),
        }
    )
    value_cols = [name for name in df.columns if name not in (*keys, step_col)]
    return ranges_df.withColumn("_step", F.explode(F.sequence("_from", "_to"))).select(
        *keys,
        F.col("_step").alias(step_col),
        *(
            F.when(F.col("_step") == current_step, F.col(name)).alias(name)
            for name in value_cols
        ),
    )
