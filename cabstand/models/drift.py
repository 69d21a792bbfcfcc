"""Feature drift and prediction error drift detection against a baseline period."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import Period, week_start
from cabstand.models.dataset import TARGET
from cabstand.operators.frames import explode_variants, create_small_dataframe
from cabstand.operators.quantiles import (
    counts_near_quantiles,
    reaches_quantile,
    nearest_rank,
)
from cabstand.operators.running import running_totals
from cabstand.runtime.scratch import materialize

MONITORED_FEATURES = ("trip_distance", "trip_duration_minutes", "speed_mph", TARGET)


def _stability_index(now: Column, baseline: Column, bins: int) -> Column:
    """Compute the PSI from two arrays of cumulative bin counts, each ending with its total row count."""

    def bin_proportion(cum_counts: Column, index: Column) -> Column:
        # Additive smoothing (0.5 per bin) keeps an empty bin's proportion above 0.
        bin_count = F.get(cum_counts, index) - F.coalesce(
            F.get(cum_counts, index - 1), F.lit(0)
        )
        return (bin_count + 0.5) / (cum_counts[bins - 1] + bins / 2)

    def add_bin_psi(acc: Column, index: Column) -> Column:
        actual = bin_proportion(now, index)
        expected = bin_proportion(baseline, index)
        return acc + (actual - expected) * F.ln(actual / expected)

    return F.aggregate(F.lit(list(range(bins))), F.lit(0.0), add_bin_psi)


def compute_psi(
    df: DataFrame,
    baseline: Period,
    features: Sequence[str] = MONITORED_FEATURES,
    bins: int = 10,
    max_psi: float = 0.2,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and week. Features must be non-null.

    Bin edges are the baseline's exact quantiles. There are only a few per feature, so they are
    collected to the driver and used as literals in a single weekly aggregation. Returns an empty
    DataFrame if the baseline is empty.
    """
    quantiles = [Fraction(k, bins) for k in range(1, bins)]
    feature_cols = {
        i: [F.col(name).cast("double").alias("observed")]
        for i, name in enumerate(features)
    }
    baseline_df = df.filter(baseline.contains(F.col("pickup_date"))).select(
        explode_variants("place", feature_cols)
    )
    cum_count_exprs = [
        *(F.min(F.when(reaches_quantile(q), F.col("rows_up_to"))) for q in quantiles),
        F.max("group_rows"),
    ]
    baseline_bins = (
        counts_near_quantiles(baseline_df, ["place"], F.col("observed"), quantiles)
        .groupBy("place")
        .agg(F.array(*map(nearest_rank, quantiles)), F.array(*cum_count_exprs))
        .collect()
    )
    if not baseline_bins:
        schema = "feature string, week_start date, row_count bigint, psi double, drifted boolean"
        return create_small_dataframe(df.sparkSession, [], schema)

    count_exprs, psi_exprs = [], {}
    for feature_index, edges, baseline_counts in baseline_bins:
        name = features[feature_index]
        value = F.col(name)
        count_exprs.append(
            F.array(*(F.count_if(value <= edge) for edge in edges), F.count("*")).alias(
                name
            )
        )
        psi_exprs[name] = [
            _stability_index(value, F.lit(baseline_counts), bins).alias("psi")
        ]
    return (
        df.groupBy(week_start(F.col("pickup_date")).alias("week_start"))
        .agg(F.count("*").alias("row_count"), *count_exprs)
        .select("week_start", "row_count", explode_variants("feature", psi_exprs))
        .select(
            "feature",
            "week_start",
            "row_count",
            "psi",
            (F.col("psi") > max_psi).alias("drifted"),
        )
    )


def detect_error_drift(
    scored_df: DataFrame, baseline: Period, critical_value: float = 1.36
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test of each week's errors against the baseline's.

    The default critical value corresponds to a 5% significance level. Returns an empty DataFrame if
    the baseline is empty.

    The distance between the two empirical CDFs peaks at, or just before, one of the week's values.
    A single sorted pass gives the baseline's cumulative count at each value, which avoids joining
    the baseline to every week.
    """
    week = F.when(
        ~baseline.contains(F.col("pickup_date")), week_start(F.col("pickup_date"))
    )
    counts_df = materialize(
        scored_df.groupBy(
            week.alias("week_start"), F.col("prediction_error").alias("error")
        ).agg(F.count("*").alias("occurrences"))
    )
    occurrences = F.col("occurrences")
    is_baseline = F.col("week_start").isNull()
    mean_error = F.sum(F.col("error") * occurrences) / F.sum(occurrences)
    baseline_count, baseline_bias = (
        counts_df.filter(is_baseline).agg(F.sum(occurrences), mean_error).first()
    )
    n = F.lit(baseline_count).cast("double")

    # Emit each baseline value twice, sorted before and after tied weekly values, to get both
    # inclusive and exclusive cumulative counts.
    tiebreakers = F.when(is_baseline, F.array(F.lit(0), F.lit(2))).otherwise(
        F.array(F.lit(1))
    )
    with_baseline_df = running_totals(
        counts_df.withColumn("turn", F.explode(tiebreakers)),
        [],
        ["error", "turn"],
        {
            "baseline_up_to": F.when(F.col("turn") == 0, occurrences).otherwise(0),
            "baseline_below": F.when(F.col("turn") == 2, occurrences).otherwise(0),
        },
    )
    cumulative_df = running_totals(
        with_baseline_df.filter(~is_baseline & n.isNotNull()),
        ["week_start"],
        ["error"],
        {"week_up_to": occurrences},
        {"week_rows": occurrences},
    )
    cum_count = F.col("week_up_to")
    m = F.col("week_rows")
    cdf_diff_at = F.abs(cum_count / m - F.col("baseline_up_to") / n)
    cdf_diff_before = F.abs((cum_count - occurrences) / m - F.col("baseline_below") / n)
    weekly_df = cumulative_df.groupBy("week_start").agg(
        F.sum(occurrences).alias("row_count"),
        (mean_error - F.lit(baseline_bias).cast("double")).alias("bias_shift"),
        F.max(F.greatest(cdf_diff_at, cdf_diff_before)).alias("ks_statistic"),
    )
    threshold = critical_value * F.sqrt(
        (n + F.col("row_count")) / (n * F.col("row_count"))
    )
    return weekly_df.withColumn("drifted", F.col("ks_statistic") > threshold)
