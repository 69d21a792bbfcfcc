"""Tests for the data quality reports, using hand-computed cases."""

from datetime import datetime

from cabstand.quality import audits, reports
from cabstand.trips.validation import valid_trips
from tests.made_up import make_df, trip


def test_alerting_requires_more_than_double_failure_rate_and_is_idempotent(
    spark, warehouse
):
    def make_batch(day, num_invalid_fares, num_negative_tips):
        return [
            trip(
                arrived_at=datetime(2024, 1, day),
                fare_amount=0.0 if i < num_invalid_fares else 10.0,
                tip_amount=-1.0 if i < num_negative_tips else 0.0,
            )
            for i in range(30)
        ]

    rates_df = reports.daily_failure_rates(
        make_df(spark, make_batch(11, 10, 10) + make_batch(18, 20, 21))
    )
    for _ in range(2):
        alerts = reports.raise_alerts(warehouse, rates_df).collect()
    assert [(row.arrival_date.day, row.rule_name, row.fail_pct) for row in alerts] == [
        (18, "reasonable_tip", 70)
    ]


def test_audit_classifies_dropped_rows_as_duplicates_resends_or_distinct_trips(spark):
    original = trip()
    resent = trip(fare_amount=11.0)
    other_trip = trip(dolocationid=7, fare_amount=25.0)
    (summary,) = audits.audit_duplicates(
        make_df(spark, [other_trip, original, resent, original, other_trip])
    ).collect()
    assert (summary.input_rows, summary.kept_rows, summary.repeated_rows) == (5, 1, 2)
    assert (summary.resent_trips, summary.merged_trips, summary.merged_fare) == (
        1,
        1,
        25,
    )


def test_job_reconciliation_counts_each_duplicate_in_one_category(spark):
    records = [trip()] * 2 + [trip(pulocationid=7, vendorid=None)] * 3
    (summary,) = audits.reconcile_jobs(make_df(spark, records)).collect()
    assert (
        summary.kept_by_both,
        summary.fare_only,
        summary.demand_only,
        summary.kept_by_neither,
    ) == (1, 1, 1, 2)


def test_fare_exactly_at_threshold_is_not_an_outlier(spark):
    fares = [6.99, 7.0, *[10.0] * 6, *[11.0] * 6, 14.0, 14.01]
    outliers_df = audits.find_fare_outliers(
        valid_trips(make_df(spark, [trip(fare_amount=fare) for fare in fares]))
    )
    assert {row.fare_cents: row.direction for row in outliers_df.collect()} == {
        699: "low",
        1401: "high",
    }
