"""Evaluation metrics and significance tests for comparing fare formulas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics
from cabstand.functions.trips import first_matching_label
from cabstand.models.dataset import TARGET
from cabstand.models.formula import (
    CURRENT_WEIGHTS,
    ORIGINAL_WEIGHTS,
    Weights,
    predict,
    prediction_sql,
)
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.running import running_totals
from cabstand.runtime.scratch import materialize

# Values below these tolerances are floating-point noise, not differences between the formulas.
_NEGLIGIBLE_GAIN = 1e-6
_NEGLIGIBLE_STD_ERROR = 1e-9


def evaluate(
    df: DataFrame,
    weights: Weights = CURRENT_WEIGHTS,
    model_type: str = "simple_linear_model",
) -> DataFrame:
    """Return one row with RMSE, MAE, correlation and the run timestamp. Empty input gives null metrics."""
    return df.select(predict(weights).alias("predicted"), TARGET).agg(
        F.lit(model_type).alias("model_type"),
        *error_metrics("predicted", TARGET, "rmse", "mae", "correlation"),
        F.current_timestamp().alias("training_timestamp"),
    )


def compare_formulas(
    df: DataFrame,
    key_col: str,
    formulas: Mapping[object, Weights],
    metrics: Sequence[str],
) -> DataFrame:
    """Return one row of metrics per formula, with the formula's key in ``key_col``.

    All formulas share one scan and one aggregation. This also sums their errors in the same order,
    so identical formulas get exactly equal metrics.
    """
    # Inline the predictions: with many formulas, a separate projection would generate a method too
    # large for the JIT to compile.
    metric_structs = (
        F.struct(
            F.lit(key).alias(key_col),
            *error_metrics(prediction_sql(weights), TARGET, *metrics),
        )
        for key, weights in formulas.items()
    )
    return df.agg(F.array(*metric_structs).alias("results")).select(F.inline("results"))


def _with_absolute_errors(
    df: DataFrame, original: Weights, improved: Weights
) -> DataFrame:
    return df.withColumns(
        {
            "original_miss": F.abs(predict(original) - F.col(TARGET)),
            "improved_miss": F.abs(predict(improved) - F.col(TARGET)),
        }
    )


def run_paired_t_test(
    df: DataFrame,
    original: Weights = ORIGINAL_WEIGHTS,
    improved: Weights = CURRENT_WEIGHTS,
    critical_t: float = 1.96,
) -> DataFrame:
    """Run a paired t-test on absolute errors, overall (segment ``all``) and per trip category.

    A trip's gain is the reduction in absolute error under the improved formula. Pairing removes the
    large between-trip variance, which would mask a small but consistent gain.
    """
    gain = F.col("gain")
    std_error = F.col("std_error")
    segment_stats_df = (
        _with_absolute_errors(df, original, improved)
        .select(
            F.explode(F.array(F.lit("all"), "trip_category")).alias("segment"),
            (F.col("original_miss") - F.col("improved_miss")).alias("gain"),
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(gain > _NEGLIGIBLE_GAIN).alias("improved_wins"),
            F.count_if(gain < -_NEGLIGIBLE_GAIN).alias("original_wins"),
            F.avg(gain).alias("mean_gain"),
            (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
    t = F.when(std_error >= _NEGLIGIBLE_STD_ERROR, F.col("mean_gain") / std_error)
    verdict = first_matching_label(
        {"improved": t > critical_t, "original": t < -critical_t}, "undecided"
    )
    return segment_stats_df.withColumns({"t_statistic": t, "verdict": verdict})


def bootstrap_gain(
    df: DataFrame,
    original: Weights = ORIGINAL_WEIGHTS,
    improved: Weights = CURRENT_WEIGHTS,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the improved formula's reduction in RMSE and MAE, with 95% confidence intervals.

    Uses a block bootstrap by day, because same-day trips share weather and traffic. Trips are
    scanned once to compute five sums per day, and every resample is built from those sums. Each
    draw is a hash of the seed and its indices, so sampling is deterministic across runs and retries.
    """
    agg_exprs = {"rows": F.count("*")}
    for formula in ("original", "improved"):
        abs_error = F.col(f"{formula}_miss")
        agg_exprs |= {
            f"{formula}_absolute": F.sum(abs_error),
            f"{formula}_squared": F.sum(abs_error * abs_error),
        }
    daily = _with_absolute_errors(df, original, improved).groupBy("pickup_date")
    daily = daily.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    days_df = materialize(running_totals(daily, [], ["pickup_date"], {"day": F.lit(1)}))
    day_count = days_df.count()

    def mean_per_trip(column: str) -> Column:
        return F.sum(column) / F.sum("rows")

    draws_df = (
        df.sparkSession.range(num_resamples)
        .select(
            F.col("id").alias("resample"),
            F.explode(F.sequence(F.lit(1), F.lit(day_count))),
        )
        .select(
            "resample",
            (
                F.pmod(F.xxhash64(F.lit(seed), "resample", "col"), max(day_count, 1))
                + 1
            ).alias("day"),
        )
    )
    # Append the observed sample with a null resample ID to get the point estimate.
    samples_df = draws_df.join(broadcast_if_small(days_df), "day").unionByName(
        days_df, allowMissingColumns=True
    )
    gains_df = samples_df.groupBy("resample").agg(
        (
            F.sqrt(mean_per_trip("original_squared"))
            - F.sqrt(mean_per_trip("improved_squared"))
        ).alias("rmse"),
        (mean_per_trip("original_absolute") - mean_per_trip("improved_absolute")).alias(
            "mae"
        ),
    )
    is_resample = F.col("resample").isNotNull()
    return (
        gains_df.unpivot("resample", ["rmse", "mae"], "metric", "value")
        .groupBy("metric")
        .agg(
            F.lit(day_count).cast("long").alias("day_count"),
            F.max(F.when(~is_resample, F.col("value"))).alias("gain"),
            F.percentile(F.when(is_resample, F.col("value")), 0.025).alias("gain_low"),
            F.percentile(F.when(is_resample, F.col("value")), 0.975).alias("gain_high"),
        )
    )
