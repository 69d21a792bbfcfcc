"""Operational alerts for failed and long-running jobs, stale tables, and ingestion gaps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.clock import timestamp_ntz_literal
from cabstand.operators.frames import explode_variants, union_by_name
from cabstand.operators.joins import join_null_safe
from cabstand.operators.running import with_next_event
from cabstand.runlog.reports import MAX_RUN_SECONDS, get_refresh_times, summarize_runs
from cabstand.runtime.scratch import materialize
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

OPERATIONS_ALERTS = Table(
    "monitor_operations", "Failed and overlong runs and stale data, open or resolved"
)
ALERT_KEY = ("alert_type", "job_id", "update_id", "flow_name", "raised_at")
STALE_AFTER = timedelta(hours=36)


def find_alerts(
    events: DataFrame,
    trips: DataFrame,
    now: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the alerts raised up to ``now``. ``resolved_at`` is null for open alerts.

    ``run_failed`` and ``run_timeout`` are resolved by the job's next completed run. ``stale_dataset`` and
    ``stale_trips`` are raised when ``stale_after`` has elapsed since a table refresh or an arrival of
    valid trips, and resolved by the next one. Trips without ``arrived_at`` are ignored.
    """
    past_events = events.filter(F.col("event_time") <= timestamp_ntz_literal(now))
    refreshes = [
        get_refresh_times(past_events).select(
            F.lit("stale_dataset").alias("alert_type"), "*"
        )
    ]
    if "arrived_at" in trips.columns:
        arrivals = trips.select(F.lit("stale_trips"), "arrived_at").toDF(
            "alert_type", "event_time"
        )
        refreshes.append(
            arrivals.filter(
                F.col("event_time") <= timestamp_ntz_literal(now)
            ).distinct()
        )
    alerts = union_by_name(
        [
            _find_run_alerts(past_events),
            _find_staleness_alerts(union_by_name(refreshes), stale_after),
        ]
    )
    return alerts.filter(F.col("raised_at") <= timestamp_ntz_literal(now)).select(
        *ALERT_KEY, "resolved_at"
    )


def store_alerts(warehouse: Warehouse, alerts: DataFrame) -> DataFrame:
    """Upsert alerts by ``ALERT_KEY``, adding new ones and closing resolved ones. Reruns are idempotent."""
    if warehouse.exists(OPERATIONS_ALERTS):
        unmatched_alerts = join_null_safe(
            warehouse.read(OPERATIONS_ALERTS), alerts, ALERT_KEY, "left_anti"
        )
        alerts = alerts.unionByName(unmatched_alerts)
    return warehouse.replace(OPERATIONS_ALERTS, alerts)


def _find_run_alerts(events: DataFrame) -> DataFrame:
    runs = materialize(summarize_runs(events))
    outcome = F.col("outcome")
    deadline = F.col("started_at") + F.lit(timedelta(seconds=MAX_RUN_SECONDS))
    raised_at_by_type = {
        "run_failed": [
            F.when(outcome == "FAILED", F.col("ended_at")).alias("raised_at")
        ],
        "run_timeout": [
            F.when(F.col("overlong") | (outcome == "UNFINISHED"), deadline).alias(
                "raised_at"
            )
        ],
    }
    alerts = runs.select(
        "job_id", "update_id", explode_variants("alert_type", raised_at_by_type)
    )
    recoveries = runs.filter(outcome == "COMPLETED").select(
        "job_id", F.col("ended_at").alias("raised_at")
    )
    is_recovery = F.col("alert_type").isNull()
    timeline = union_by_name([alerts.dropna(subset="raised_at"), recoveries.distinct()])
    return with_next_event(
        timeline, ["job_id"], "raised_at", is_recovery, "resolved_at"
    ).filter(~is_recovery)


def _find_staleness_alerts(refreshes: DataFrame, stale_after: timedelta) -> DataFrame:
    group_keys = ["alert_type", "job_id", "flow_name"]
    intervals = with_next_event(
        materialize(refreshes), group_keys, "event_time", F.lit(True), "resolved_at"
    )
    candidates = intervals.withColumn(
        "raised_at", F.col("event_time") + F.lit(stale_after)
    )
    return candidates.filter(
        F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("raised_at"))
    )
