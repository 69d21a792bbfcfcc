"""Tests for fare formula error analysis: approximate quantiles, bootstrap intervals and root causes."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabstand.models import queries
from cabstand.models.dataset import model_rows, read_model_rows
from cabstand.models.formula import predict
from cabstand.models.root_causes import ATTRIBUTES, explain_errors
from cabstand.models.scoring import score
from cabstand.trips.validation import valid_trips
from tests.comparing import (
    to_pandas,
    assert_quantile_within_rank_error,
    assert_same_rows,
    run_sql_definition_as_pandas,
)
from tests.made_up import make_df, trip


def test_error_quantiles_are_within_rank_error(spark, filled_dir):
    trips = run_sql_definition_as_pandas("scored_trips", filled_dir)
    trips = trips[np.isfinite(trips.total_amount)]
    segments = {"all": trips, **dict(iter(trips.groupby("time_of_day")))}
    for row in queries.error_quantiles_approx(spark, filled_dir).collect():
        abs_errors = segments.pop(row.segment).absolute_error
        assert (row.row_count, row.max_error) == (len(abs_errors), abs_errors.max())
        for percentile in (50, 95, 99):
            assert_quantile_within_rank_error(
                row[f"p{percentile}_error"], abs_errors, percentile / 100, 0.001
            )
    assert not segments


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, filled_dir):
    pdf = run_sql_definition_as_pandas("scored_test_rows", filled_dir)
    original_errors = (pdf.original_total_amount - pdf.total_amount).abs()
    improved_errors = pdf.absolute_error
    daily_counts = pdf.groupby("pickup_date").size()
    resamples = np.random.default_rng(0).multinomial(
        len(daily_counts), np.full(len(daily_counts), 1 / len(daily_counts)), 50_000
    )

    def compute_gain(day_weights, power):
        def compute_metric(abs_errors):
            daily_sums = (abs_errors**power).groupby(pdf.pickup_date).sum()
            return (
                day_weights
                @ daily_sums.to_numpy()
                / (day_weights @ daily_counts.to_numpy())
            ) ** (1 / power)

        return compute_metric(original_errors) - compute_metric(improved_errors)

    actual = {
        row.metric: row
        for row in queries.model_gain_bootstrap(spark, filled_dir).collect()
    }
    for name, power in {"rmse": 2, "mae": 1}.items():
        row, bounds = actual[name], np.percentile(
            compute_gain(resamples, power), [1, 5, 95, 99]
        )
        assert (row.day_count, row.gain) == (
            len(daily_counts),
            pytest.approx(compute_gain(np.ones(len(daily_counts)), power)),
        )
        assert bounds[0] <= row.gain_low <= bounds[1]
        assert bounds[2] <= row.gain_high <= bounds[3]


def test_bootstrap_intervals_do_not_depend_on_partitioning(
    spark, configure, awkward_dir
):
    expected = queries.model_gain_bootstrap(spark, awkward_dir).toArrow()
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(queries.model_gain_bootstrap(spark, awkward_dir), expected)


def test_root_cause_search_finds_surcharges_missing_from_formula(spark):
    cases = product(range(1, 29), (1.0, 5.0, 12.0), (1, 1, 2), (1, 2), (161, 7, 8))
    records = [
        trip(
            f"2024-01-{day:02}",
            trip_distance=miles,
            ratecodeid=rate_code,
            payment_type=payment_type,
            pulocationid=zone,
        )
        for day, miles, rate_code, payment_type, zone in cases
    ]
    surcharge_sql = """
        IF(payment_type = 1 AND ratecodeid = 2, 30, 0)
        + IF(payment_type = 2 AND ratecodeid = 1 AND pulocationid = 7, 3 * trip_distance, 0)
    """
    df = model_rows(valid_trips(make_df(spark, records)), carry=["vendorid"])
    causes = explain_errors(
        score(df.withColumn("paid", predict() + F.expr(surcharge_sql)), "paid")
    ).collect()
    assert [
        (row.segment, row.suggested_term, row.suggested_weight) for row in causes
    ] == [
        ("payment_type = '1' AND ratecodeid = '2'", "flat", pytest.approx(30)),
        (
            "payment_type = '2' AND ratecodeid = '1' AND pulocationid = '7'",
            "per_mile",
            pytest.approx(3),
        ),
    ]
    assert causes[0].high_error_pct == 100
    assert (
        causes[1].row_count == df.where("is_training").where(causes[1].segment).count()
    )
    assert sum(row.squared_error_removed_pct for row in causes) == pytest.approx(100)
    assert causes[-1].test_rmse_after == pytest.approx(0, abs=1e-5)


def test_root_cause_search_finds_surcharge_on_null_segment(spark):
    cases = product(range(1, 29), (1.0, 5.0, 12.0), (1, 2, None))
    records = [
        trip(f"2024-01-{day:02}", trip_distance=miles, ratecodeid=rate_code)
        for day, miles, rate_code in cases
    ]
    df = model_rows(valid_trips(make_df(spark, records)), carry=["vendorid"])
    paid = predict() + F.expr("IF(ratecodeid IS NULL, 30, 0)")
    (cause,) = explain_errors(score(df.withColumn("paid", paid), "paid")).collect()
    assert (cause.segment, cause.suggested_weight) == (
        "ratecodeid IS NULL",
        pytest.approx(30),
    )


def test_pruned_search_matches_exhaustive_search(spark, awkward_dir):
    scored = score(read_model_rows(spark, awkward_dir, carry=["vendorid"]))
    train_pdf = to_pandas(scored.where("is_training"))
    error = train_pdf.prediction_error
    miles = train_pdf.trip_distance
    is_high_error = train_pdf.high_error_flag
    row_stats = pd.DataFrame(
        {
            "n": 1,
            "high": is_high_error,
            "large": is_high_error * error**2,
            "e": error,
            "em": error * miles,
            "mm": miles**2,
        }
    )
    subsets = (
        subset for size in (1, 2, 3) for subset in combinations(ATTRIBUTES, size)
    )
    groupings = (
        row_stats.groupby([train_pdf[name] for name in subset], dropna=False)
        for subset in subsets
    )
    sums = pd.concat(groups.sum() for groups in groupings)
    sums = sums[(sums.n >= 30) & (sums.large >= 0.05 * row_stats.large.sum())]
    sums = sums[sums.high / sums.n >= 1.5 * is_high_error.mean()]
    max_sse_reduction = np.maximum(sums.e**2 / sums.n, sums.em**2 / sums.mm).max()
    (cause,) = explain_errors(scored, causes=1).collect()
    assert cause.squared_error_removed_pct == pytest.approx(
        max_sse_reduction / (error**2).sum() * 100
    )


def test_suggested_terms_reduce_test_rmse(spark, sample_dir):
    causes = queries.error_root_causes(spark, sample_dir).collect()
    assert causes[0].segment == "vendorid = '1' AND pickup_date = '2023-12-20'"
    assert causes[0].test_rmse_before == pytest.approx(
        run_sql_definition_as_pandas("formula_metrics", sample_dir).rmse[0]
    )
    assert all(row.test_rmse_after < row.test_rmse_before for row in causes)


@pytest.mark.parametrize(
    "query",
    [
        queries.error_quantiles_approx,
        queries.model_gain_bootstrap,
        queries.error_root_causes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
