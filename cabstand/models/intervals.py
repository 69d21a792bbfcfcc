"""Prediction intervals for fare quotes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent, sum_if
from cabstand.functions.trips import round_to_cents
from cabstand.operators.quantiles import reaches_quantile, cumulative_counts

QUOTE_SEGMENTS = ("trip_category", "time_of_day")


def compute_quote_intervals(
    scored_df: DataFrame,
    segment_cols: Sequence[str] = QUOTE_SEGMENTS,
    coverage: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Compute per-segment offsets to add to a prediction for a quote's lower and upper bounds.

    The offsets are exact quantiles of the training residuals (actual minus predicted), chosen so that
    the fraction ``coverage`` lies between them. ``covered_pct`` is the empirical coverage on the test
    set. Both come from one scan that counts rows per residual in cents, which has bounded cardinality.
    """
    is_training = F.col("is_training")
    residual = F.col("value")
    occurrences = F.col("occurrences")

    def training_quantile(q: Fraction) -> Column:
        return F.min(F.when(is_training & reaches_quantile(q), residual)).over(
            Window.partitionBy(*segment_cols)
        )

    tail_prob = (1 - coverage) / 2
    residual_cents = round_to_cents(-F.col("prediction_error"))
    covered_count = sum_if(
        ~is_training & residual.between(F.col("low"), F.col("high")), occurrences
    )
    return (
        cumulative_counts(
            scored_df, [*segment_cols, "is_training"], residual_cents, few_values=True
        )
        .withColumns(
            {
                "low": training_quantile(tail_prob),
                "high": training_quantile(1 - tail_prob),
            }
        )
        .filter(F.col("low").isNotNull())
        .groupBy(*segment_cols)
        .agg(
            sum_if(is_training, occurrences).alias("train_rows"),
            (F.min("low") / 100).alias("low_offset"),
            (F.min("high") / 100).alias("high_offset"),
            sum_if(~is_training, occurrences).alias("test_rows"),
            percent(covered_count, sum_if(~is_training, occurrences)).alias(
                "covered_pct"
            ),
        )
    )
