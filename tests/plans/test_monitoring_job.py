"""Tests for the monitoring job across promotions, rollbacks, failures and reruns."""

from datetime import date, datetime, timedelta

from cabstand.defaults import BASELINE_PERIOD
from cabstand.models import registry
from cabstand.plans import fare_job, monitoring_job
from cabstand.runlog.alerts import OPERATIONS_ALERTS
from cabstand.runlog.recorder import RUN_EVENTS
from tests.made_up import write_trip_file, trip
from tests.stopping import stopped


def test_checks_use_active_model_version(warehouse, tmp_path):
    totals = {
        "2023-12-30 10:00": 15.0,
        "2024-01-02 10:00": 16.0,
        "2024-01-06 10:00": 17.0,
    }
    write_trip_file(
        tmp_path,
        [
            trip(pickup, pulocationid=1, total_amount=total)
            for pickup, total in totals.items()
        ],
    )
    fare_job.run(warehouse, str(tmp_path))
    registry.register_version(
        warehouse, "near", {"intercept": 14.0}, date(2024, 1, 1), "Made up"
    )
    registry.register_version(
        warehouse, "far", {"intercept": 66.0}, date(2024, 1, 5), "Made up"
    )
    registry.register_version(
        warehouse, "unused", {}, date(2024, 1, 6), "Made up", activates=False
    )

    alerts = (
        monitoring_job.run(warehouse, BASELINE_PERIOD)
        .filter("measure = 'rmse'")
        .collect()
    )
    assert {
        (row.check, row.subject, row.date.day, row.value, row.low_support)
        for row in alerts
    } == {
        ("daily_errors", "fare formula", 2, 50, True),
        ("deployed_model", "near #0", 2, 2, True),
        ("deployed_model", "far #0", 6, 49, True),
    }


def test_failure_and_staleness_alerts_resolve_after_recovery(warehouse, tmp_path):
    def evaluate_alerts(alert_type, hours_later=0):
        events_df = warehouse.read(RUN_EVENTS)
        (latest_event_time,) = events_df.selectExpr("max(event_time)").first()
        monitoring_job.check_operations(
            warehouse, events_df, latest_event_time + timedelta(hours=hours_later)
        )
        return (
            warehouse.read(OPERATIONS_ALERTS)
            .filter(f"alert_type = '{alert_type}'")
            .sort("raised_at")
            .collect()
        )

    write_trip_file(
        tmp_path,
        [trip("2024-01-10 00:00"), trip("2024-01-11 12:00"), trip("2024-01-14 00:00")],
    )
    with stopped("before", "replace", fare_job.PREDICTIONS):
        fare_job.run(warehouse, str(tmp_path))
    (open_alert,) = evaluate_alerts("run_failed")
    assert open_alert.resolved_at is None

    fare_job.run(warehouse, str(tmp_path))
    (resolved_alert,) = evaluate_alerts("run_failed")
    assert resolved_alert[:-1] == open_alert[:-1]
    assert resolved_alert.resolved_at > open_alert.raised_at
    assert {row.flow_name for row in evaluate_alerts("stale_dataset", 37)} == {
        table.name for table in fare_job.TABLES
    }
    assert [row[-2:] for row in evaluate_alerts("stale_trips")] == [
        (datetime(2024, 1, 14), datetime(2024, 1, 15)),
        (datetime(2024, 1, 16, 12), None),
    ]
