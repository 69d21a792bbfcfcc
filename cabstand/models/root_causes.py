"""Root cause analysis: find the trip segments behind large errors and suggest correction terms.

A *segment* is a combination of up to three attribute values. The search has three stages:

1. One scan finds the *candidates*: values that account for a minimum share of the large errors. A
   segment containing any other value cannot reach that share, so those values are pruned.
2. A second scan aggregates the errors per combination of candidates. The number of these *cells* is
   bounded regardless of the number of trips, zones or dates, and the trips are not read again.
3. Forward selection picks the segment and flat or per-mile surcharge that reduce squared error the
   most. It then repeats on the residuals, which keeps near-duplicate findings out of the report.

Terms are selected on the training split and evaluated on the test split.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabstand.operators.frames import explode_variants, create_small_dataframe, spread
from cabstand.runtime.scratch import materialize

ATTRIBUTES = (
    "trip_category",
    "time_of_day",
    "peak_hour_flag",
    "is_airport_pickup",
    "is_airport_dropoff",
    "payment_type",
    "ratecodeid",
    "vendorid",
    "pulocationid",
    "dolocationid",
    "pickup_date",
)

# Expressions summed per cell. Only the last three sums are updated as terms are added.
_SUM_EXPRESSIONS = {
    "rows": "1",
    "high_rows": "high_error_flag",
    "high_squared": "high_error_flag * prediction_error * prediction_error",
    "first_error": "prediction_error",
    "miles": "trip_distance",
    "miles_squared": "trip_distance * trip_distance",
    "error": "prediction_error",
    "error_miles": "prediction_error * trip_distance",
    "squared": "prediction_error * prediction_error",
}
_REPORT_SCHEMA = """
    cause_rank int, segment string, suggested_term string, suggested_weight double,
    row_count bigint, bias double, high_error_pct double, high_error_lift double,
    squared_error_removed_pct double, test_rmse_before double, test_rmse_after double
"""


@dataclass(frozen=True)
class SegmentThresholds:
    """Minimums a segment must meet on the training split to qualify as a root cause."""

    rows: int = 30
    # The segment's share of the total squared error of high-error trips.
    error_share: float = 0.05
    # The ratio of the segment's high-error rate to the overall rate.
    lift: float = 1.5


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_EXPRESSIONS]


def _attribute_condition(attribute: str) -> Column:
    """Build a SQL predicate matching each row's attribute value, using ``IS NULL`` for nulls."""
    equality_sql = F.concat(
        F.lit(f"{attribute} = '"), F.col(attribute).cast("string"), F.lit("'")
    )
    return F.coalesce(equality_sql, F.lit(f"{attribute} IS NULL"))


def _candidate_conditions(
    scored_df: DataFrame, attributes: Sequence[str], error_share: float
) -> list[Column]:
    """Return each attribute's predicate, null except for its candidates (at most ``1 / error_share``)."""
    value_cols = {
        name: [F.col(name).cast("string").alias("value")] for name in attributes
    }
    errors_by_value = materialize(
        scored_df.filter("is_training AND high_error_flag = 1")
        .select("prediction_error", explode_variants("attribute", value_cols))
        .groupBy("attribute", "value")
        .agg(F.sum(F.expr(_SUM_EXPRESSIONS["squared"])).alias("squared"))
    )
    min_squared_error = errors_by_value.agg(
        F.sum("squared") / len(attributes) * error_share
    ).scalar()
    candidates = errors_by_value.filter(F.col("squared") >= min_squared_error).collect()

    def build_condition(name: str) -> Column:
        values = [
            F.lit(row.value).cast(scored_df.schema[name].dataType)
            for row in candidates
            if row.attribute == name
        ]
        is_candidate = reduce(
            operator.or_, map(F.col(name).eqNullSafe, values), F.lit(False)
        )
        return F.when(is_candidate, _attribute_condition(name)).alias(name)

    return list(map(build_condition, attributes))


def _aggregate_cells(
    scored_df: DataFrame, attributes: Sequence[str], error_share: float
) -> DataFrame:
    """Aggregate by split and combination of candidates, listed as SQL predicates in ``conditions``."""
    sums = (
        F.sum(F.expr(expression)).alias(name)
        for name, expression in _SUM_EXPRESSIONS.items()
    )
    cells = scored_df.groupBy(
        "is_training", *_candidate_conditions(scored_df, attributes, error_share)
    ).agg(*sums)
    return cells.select(
        "is_training",
        F.array_compact(F.array(*attributes)).alias("conditions"),
        *_SUM_EXPRESSIONS,
    )


def _aggregate_segments(cells: DataFrame) -> DataFrame:
    """Roll up the cell sums to every ``segment`` of one, two or three conditions."""
    # Enumerate index triples i < j < k. The two leading nulls are placeholders for "no condition".
    padded_conditions = F.concat(F.array(F.lit(None), F.lit(None)), "conditions")
    i, j, k = map(F.col, "ijk")
    return (
        cells.withColumn("options", padded_conditions)
        .select("*", F.posexplode("options").alias("i", "first"))
        .select("*", F.posexplode("options").alias("j", "second"))
        .filter((i < j) & (i != 1))
        .select("*", F.posexplode("options").alias("k", "third"))
        .filter(j < k)
        .groupBy("first", "second", "third")
        .agg(
            F.array_compact(F.array("first", "second", "third")).alias("segment"),
            *_sum_aggregates(),
        )
    )


def _find_best_term(
    cells: DataFrame, totals: Row, thresholds: SegmentThresholds
) -> Row | None:
    def fit_term(sum_xy_col: str, sum_xx_col: str) -> list[Column]:
        weight = -F.try_divide(sum_xy_col, sum_xx_col)
        return [weight.alias("weight"), (-weight * F.col(sum_xy_col)).alias("removed")]

    terms = {
        "flat": fit_term("error", "rows"),
        "per_mile": fit_term("error_miles", "miles_squared"),
    }
    return (
        _aggregate_segments(cells.filter("is_training"))
        .filter(F.col("rows") >= thresholds.rows)
        .filter(F.col("high_squared") >= thresholds.error_share * totals.high_squared)
        .withColumn(
            "lift",
            F.col("high_rows") / F.col("rows") / (totals.high_rows / totals.rows),
        )
        .filter(F.col("lift") >= thresholds.lift)
        .select("*", explode_variants("term", terms))
        # Segments with the same trips differ only by rounding error. Cast to float so the simplest wins.
        .orderBy(
            F.col("removed").cast("float").desc(), F.size("segment"), "segment", "term"
        )
        .first()
    )


def _apply_term(cells: DataFrame, correction: Row) -> DataFrame:
    """Update the cells' error sums as if the correction term had been added to the formula."""
    in_segment = F.size(F.array_except(F.lit(correction.segment), "conditions")) == 0
    weight = F.when(in_segment, correction.weight).otherwise(0.0)
    sum_x, sum_x_miles, sum_xx, sum_x_error = map(
        F.col,
        (
            ("rows", "miles", "rows", "error")
            if correction.term == "flat"
            else ("miles", "miles_squared", "miles_squared", "error_miles")
        ),
    )
    return cells.withColumns(
        {
            "error": F.col("error") + weight * sum_x,
            "error_miles": F.col("error_miles") + weight * sum_x_miles,
            "squared": F.col("squared") + weight * (2 * sum_x_error + weight * sum_xx),
        }
    )


def _test_rmse(cells: DataFrame) -> float | None:
    (mse,) = (
        cells.filter("NOT is_training").agg(F.sum("squared") / F.sum("rows")).first()
    )
    return None if mse is None else math.sqrt(max(mse, 0))


def explain_errors(
    scored_df: DataFrame,
    causes: int = 5,
    attributes: Sequence[str] = ATTRIBUTES,
    thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Return the top correction terms in rank order, given scored training and test rows.

    ``segment`` is a SQL predicate on trips. ``suggested_weight`` is the amount to add to the prediction
    for matching trips, once (``flat``) or per mile (``per_mile``). A segment that includes a date usually
    indicates an incident to investigate rather than a term to keep. Row count, bias, high-error rate and
    lift describe the segment's training rows under the original formula. Test RMSE is reported before
    and after adding the term, with all earlier terms applied.
    """
    cells = materialize(
        spread(
            _aggregate_cells(scored_df, attributes, thresholds.error_share),
            "conditions",
        )
    )
    totals = cells.filter("is_training").agg(*_sum_aggregates()).first()
    report_rows, rmse = [], _test_rmse(cells)
    while totals.high_rows and len(report_rows) < causes:
        correction = _find_best_term(cells, totals, thresholds)
        if correction is None or math.isclose(
            totals.squared - correction.removed, totals.squared
        ):
            break
        cells = _apply_term(cells, correction)
        rmse_before, rmse = rmse, _test_rmse(cells)
        report_rows.append(
            (
                len(report_rows) + 1,
                " AND ".join(correction.segment),
                correction.term,
                correction.weight,
                correction.rows,
                correction.first_error / correction.rows,
                correction.high_rows / correction.rows * 100,
                correction.lift,
                correction.removed / totals.squared * 100,
                rmse_before,
                rmse,
            )
        )
    return create_small_dataframe(scored_df.sparkSession, report_rows, _REPORT_SCHEMA)
