"""Tests for the run log reports, using synthetic events and hand-computed results."""

import json
from datetime import datetime, timedelta

from cabstand.runlog import reports
from tests.made_up import make_df


def make_run_log(spark, *events):
    """Build a run log DataFrame with every event duplicated, as can happen in the real log."""
    return make_df(
        spark,
        [{"event_id": n, **event} for n, event in enumerate(events)] * 2,
        "run_events",
    )


def make_event(event_type, offset_minutes, *, job=1, run=None, flow=None, **details):
    return {
        "job_id": job,
        "update_id": run,
        "event_time": datetime(2024, 1, 1) + timedelta(minutes=offset_minutes),
        "event_type": event_type,
        "flow_name": flow,
        "details": json.dumps(details),
    }


def test_failure_streak_resets_on_any_other_outcome(spark):
    states = ["FAILED", "FAILED", "RUNNING", "FAILED", "CANCELED", "COMPLETED"]
    start_events = [
        make_event("create_update", 100 * run, run=run) for run in range(len(states))
    ]
    end_events = [
        make_event("update_progress", 101 * run + 57, run=run, state=s)
        for run, s in enumerate(states)
    ]
    runs = (
        reports.run_outcomes(make_run_log(spark, *start_events, *end_events))
        .orderBy("update_id")
        .collect()
    )
    assert [run.failure_streak for run in runs] == [1, 2, 0, 1, 0, 0]
    assert (runs[2].outcome, runs[3].duration_seconds) == ("UNFINISHED", 3600)
    assert [run.overlong for run in runs] == [False, False, False, False, True, True]


def test_lineage_uses_latest_flow_definitions_per_job(spark):
    events_df = make_run_log(
        spark,
        make_event("flow_definition", 0, flow="mart", input_datasets=["retired"]),
        make_event("flow_definition", 1, flow="mart", input_datasets=["clean"]),
        make_event(
            "flow_definition", 1, flow="clean", input_datasets=["raw", "mart", None]
        ),
        make_event("flow_definition", 2, flow="clean"),
        make_event("flow_definition", 1, job=2, flow="raw", input_datasets=["files"]),
    )
    assert sorted(map(tuple, reports.build_lineage(events_df).collect())) == [
        (1, "clean", "mart", 1, False),
        (1, "clean", "raw", 1, True),
        (1, "mart", "clean", 1, False),
        (1, "mart", "raw", 2, True),
        (2, "raw", "files", 1, True),
    ]


def test_layer_row_counts_include_unfinished_flows(spark):
    events_df = make_run_log(
        spark,
        make_event("flow_progress", 0, run=1, flow="gold_a", status="STARTING"),
        make_event(
            "flow_progress",
            2,
            run=1,
            flow="gold_a",
            status="COMPLETED",
            num_output_rows=5,
        ),
        make_event(
            "flow_progress",
            0,
            run=1,
            flow="gold_b",
            num_output_rows=7,
            dropped_records=1,
        ),
    )
    assert [tuple(row) for row in reports.layer_metrics(events_df).collect()] == [
        (1, "gold", 2, 1, 120, 120, 12, 1)
    ]
