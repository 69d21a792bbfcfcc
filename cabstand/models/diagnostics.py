"""Prediction error analysis by segment, date and magnitude. All functions expect scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics, percent
from cabstand.functions.encoding import is_finite
from cabstand.models.scoring import ACTUAL, PREDICTED
from cabstand.operators.frames import explode_variants
from cabstand.operators.quantiles import counts_near_quantiles, interpolated

SEGMENT_DIMENSIONS = (
    "trip_category",
    "time_of_day",
    "peak_hour_flag",
    "is_airport_pickup",
    "payment_type",
    "ratecodeid",
    "pulocationid",
)
# These charges are not model inputs, so they often explain large errors.
UNMODELLED_CHARGES = ("fare_amount", "tip_amount", "tolls_amount")
MAX_RMSE = 20


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Summarize absolute errors in one row: count, mean, min, max, and exact median and 95th percentile."""
    return counts_near_quantiles(
        scored, [], F.col("absolute_error"), [0, 0.5, 0.95, 1]
    ).agg(
        F.coalesce(F.max("group_rows"), F.lit(0)).alias("row_count"),
        F.max("group_mean").alias("avg_error"),
        F.max("value").alias("max_error"),
        F.min("value").alias("min_error"),
        interpolated(0.5).alias("median_error"),
        interpolated(0.95).alias("p95_error"),
    )


def estimate_error_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p95 and p99 absolute error per time of day and overall (``all``) in a single pass.

    The relative rank error of each estimate is at most ``1 / accuracy``. Tasks shuffle only their
    quantile sketches, whose size depends on ``accuracy``.
    """
    estimates = F.percentile_approx("absolute_error", [0.5, 0.95, 0.99], accuracy)
    return (
        scored.filter(is_finite(F.col(ACTUAL)))
        .select(
            F.explode(F.array(F.lit("all"), "time_of_day")).alias("segment"),
            "absolute_error",
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("row_count"),
            *(
                estimates[i].alias(f"p{percentile}_error")
                for i, percentile in enumerate((50, 95, 99))
            ),
            F.max("absolute_error").alias("max_error"),
        )
    )


def compute_segment_errors(
    scored: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute error metrics and the share of total squared error for each value of each dimension."""
    error = F.col("prediction_error")
    measures = {
        "rows": F.lit(1),
        "signed": error,
        "absolute": F.abs(error),
        "squared": error * error,
        "high": F.col("high_error_flag"),
        "under": F.col("under_prediction_flag"),
    }
    # Pre-aggregate by all dimensions to avoid exploding every trip once per dimension.
    partial_sums = scored.groupBy(*dimensions).agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    segments = {
        name: [
            F.coalesce(F.col(name).cast("string"), F.lit("missing")).alias("segment")
        ]
        for name in dimensions
    }
    segment_sums = (
        partial_sums.select(*measures, explode_variants("dimension", segments))
        .groupBy("dimension", "segment")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    row_count = F.col("rows")
    total_squared_error = F.sum("squared").over(Window.partitionBy("dimension"))
    return segment_sums.select(
        "dimension",
        "segment",
        row_count.alias("row_count"),
        F.sqrt(F.col("squared") / row_count).alias("rmse"),
        (F.col("absolute") / row_count).alias("mae"),
        (F.col("signed") / row_count).alias("bias"),
        percent("high", row_count).alias("high_error_pct"),
        percent("under", row_count).alias("under_pct"),
        percent("squared", total_squared_error).alias("squared_error_pct"),
    )


def get_worst_predictions_by_category(scored: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` distinct trips by absolute error in each category, with a breakdown of charges."""
    output_cols = (
        "trip_id",
        "trip_distance",
        "ratecodeid",
        *UNMODELLED_CHARGES,
        ACTUAL,
        PREDICTED,
    )
    rank_window = Window.partitionBy("trip_category").orderBy(
        F.abs("prediction_error").desc(), "trip_id"
    )
    # Distinct and top-N both reduce on the map side, so large categories and duplicates don't cause skew.
    return (
        scored.select("trip_category", *output_cols, "prediction_error")
        .distinct()
        .withColumn("error_rank", F.row_number().over(rank_window))
        .filter(F.col("error_rank") <= top_n)
        .select("trip_category", "error_rank", *output_cols, "prediction_error")
    )


def compute_daily_errors(scored: DataFrame, max_rmse: float = MAX_RMSE) -> DataFrame:
    """Compute daily metrics, the pooled trailing 7-day RMSE, and an alert for daily RMSE above ``max_rmse``."""
    metrics = ("row_count", "rmse", "mae", "bias", "r2")
    daily_metrics = scored.groupBy("pickup_date").agg(
        *error_metrics(PREDICTED, ACTUAL, *metrics),
        F.sum(F.col("prediction_error") * F.col("prediction_error")).alias("squared"),
    )

    def get_same_day_metric(metric: str) -> Column:
        return F.max(F.when(F.col("days_later") == 0, F.col(metric))).alias(metric)

    return (
        daily_metrics.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("pickup_date", "days_later").alias("pickup_date"))
        .agg(
            *map(get_same_day_metric, metrics),
            F.sqrt(F.sum("squared") / F.sum("row_count")).alias("rmse_7d"),
        )
        .filter(F.col("row_count").isNotNull())
        .withColumn("alert", F.col("rmse") > max_rmse)
    )
