"""Calibration checks for predicted probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_calibration_curve(
    predictions: DataFrame, label_col: str, bins: int = 10, z: float = 1.96
) -> DataFrame:
    """Compare the mean ``probability`` in each bin with the observed rate of the boolean ``label_col``.

    ``observed_low`` and ``observed_high`` give the Wilson score interval for that rate (95% by default).
    A bin is ``calibrated`` if its mean probability falls within the interval.
    """
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1))
    bin_stats = predictions.groupBy((bin_index / bins).alias("probability_from")).agg(
        F.count("*").alias("row_count"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(label_col).cast("int")).alias("observed_share"),
    )
    n = F.col("row_count")
    observed_rate = F.col("observed_share")
    centre = (n * observed_rate + z * z / 2) / (n + z * z)
    margin = (
        z * F.sqrt(n * observed_rate * (1 - observed_rate) + z * z / 4) / (n + z * z)
    )
    return bin_stats.withColumns(
        {
            "observed_low": centre - margin,
            "observed_high": centre + margin,
            "calibrated": F.abs(F.col("mean_probability") - centre) <= margin,
        }
    )
