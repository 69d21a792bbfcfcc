"""Monitoring job: run checks on the other jobs' tables and consolidate the resulting alerts.

    RAW_TRIPS               -> QUARANTINE, QUALITY_ALERTS
    VALID_TRIPS             -> VENDOR_PRICES
    VALID_TRIPS, REQUESTS   -> DEPLOYED_ERRORS                           -> ALERTS
    MODEL_ROWS              -> DAILY_ERRORS, FEATURE_DRIFT, ERROR_DRIFT
    RUN_EVENTS, VALID_TRIPS -> OPERATIONS_ALERTS

Runs after the fare job, in the same warehouse, without modifying that job's tables. The quarantine
is loaded incrementally. Reports are fully overwritten because late-arriving trips can affect any date.
Error metrics use the registry's active version, falling back to the hand-tuned formula if there is none.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.billing.meters import vendor_markups
from cabstand.functions.clock import Period
from cabstand.models import deployment, diagnostics, drift, registry
from cabstand.models.dataset import held_out
from cabstand.models.formula import CURRENT_WEIGHTS
from cabstand.models.registry import REQUESTS
from cabstand.models.scoring import score
from cabstand.operators.frames import union_by_name
from cabstand.plans.fare_job import MODEL_ROWS, RAW_TRIPS, VALID_TRIPS
from cabstand.quality import reports
from cabstand.quality.reports import QUALITY_ALERTS, QUARANTINE
from cabstand.runlog.alerts import (
    OPERATIONS_ALERTS,
    STALE_AFTER,
    find_alerts,
    store_alerts,
)
from cabstand.runlog.recorder import RUN_EVENTS, RunRecorder
from cabstand.runtime.session import run_concurrently
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

VENDOR_PRICES = Table(
    "monitor_vendor_prices", "Each vendor's daily price level, next to the cheapest"
)
DAILY_ERRORS = Table(
    "monitor_daily_errors", "The active fare formula's test metrics per pickup date"
)
DEPLOYED_ERRORS = Table(
    "monitor_deployed_errors",
    "Daily metrics of the version that was in use at the time",
)
FEATURE_DRIFT = Table(
    "monitor_feature_drift", "Weekly stability of the fare model's inputs and target"
)
ERROR_DRIFT = Table(
    "monitor_error_drift", "Weekly stability of the active fare formula's errors"
)
ALERTS = Table(
    "monitor_alerts",
    "Everything that a check has flagged",
    key=("check", "subject", "date"),
)

# Smaller samples, such as a week of only a few misdated trips, can trigger an alert by chance.
MIN_SUPPORT = 200


@dataclass(frozen=True)
class _Check:
    """SQL expressions that filter a report and map its rows to alerts. Weeks are keyed by their Monday."""

    report: Table
    flagged: str
    subject: str
    date: str
    measure: str
    rows: str = "row_count"


_FORMULA, _REQUEST = "'fare formula'", "concat(model_version, ' #', registration_id)"
_CHECKS = {
    "rule_failures": _Check(
        QUALITY_ALERTS,
        "true",
        "rule_name",
        "arrival_date",
        "fail_pct",
        rows="checked_records",
    ),
    "vendor_prices": _Check(
        VENDOR_PRICES, "alert", "vendorid", "pickup_date", "markup_pct", "trip_count"
    ),
    "daily_errors": _Check(DAILY_ERRORS, "alert", _FORMULA, "pickup_date", "rmse"),
    "feature_drift": _Check(FEATURE_DRIFT, "drifted", "feature", "week_start", "psi"),
    "error_drift": _Check(
        ERROR_DRIFT, "drifted", _FORMULA, "week_start", "ks_statistic"
    ),
    "deployed_model": _Check(
        DEPLOYED_ERRORS, "high_error OR drifted", _REQUEST, "pickup_date", "rmse"
    ),
}


def run(
    warehouse: Warehouse,
    baseline: Period,
    *,
    now: datetime | None = None,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Run all checks, measuring drift against ``baseline``, and return the stored data alerts."""
    active = registry.get_active_request(warehouse)
    weights = registry.get_request_weights(active) if active else CURRENT_WEIGHTS

    def compute_daily_errors(dataset: DataFrame) -> DataFrame:
        return diagnostics.compute_daily_errors(
            score(held_out(dataset), weights=weights)
        )

    def compute_feature_drift(dataset: DataFrame) -> DataFrame:
        return drift.compute_psi(dataset, baseline)

    def compute_error_drift(dataset: DataFrame) -> DataFrame:
        return drift.detect_error_drift(
            score(held_out(dataset), weights=weights), baseline
        )

    with RunRecorder(warehouse, "monitoring", full_refresh=False) as recorder:

        def update_quarantine() -> None:
            with recorder.flow(QUARANTINE, inputs=[RAW_TRIPS]):
                recorder.wrote(
                    QUARANTINE,
                    warehouse.follow(QUARANTINE, RAW_TRIPS, reports.rejected),
                )

        operations_check = partial(
            check_operations, events=warehouse.read(RUN_EVENTS), now=now
        )
        steps = [
            update_quarantine,
            partial(recorder.rebuild, QUALITY_ALERTS, _store_quality_alerts, RAW_TRIPS),
            partial(recorder.derive, VENDOR_PRICES, vendor_markups, VALID_TRIPS),
            partial(recorder.derive, DAILY_ERRORS, compute_daily_errors, MODEL_ROWS),
            partial(recorder.derive, FEATURE_DRIFT, compute_feature_drift, MODEL_ROWS),
            partial(recorder.derive, ERROR_DRIFT, compute_error_drift, MODEL_ROWS),
            partial(
                recorder.rebuild,
                OPERATIONS_ALERTS,
                operations_check,
                RUN_EVENTS,
                VALID_TRIPS,
            ),
        ]
        if active:
            steps.append(
                partial(
                    recorder.rebuild,
                    DEPLOYED_ERRORS,
                    check_deployment,
                    VALID_TRIPS,
                    REQUESTS,
                )
            )
        run_concurrently(warehouse.spark, steps)
        inputs = [check.report for check in _CHECKS.values()]
        recorder.rebuild(
            ALERTS,
            partial(list_alerts, min_support=min_support),
            *filter(warehouse.exists, inputs),
        )
    return warehouse.read(ALERTS)


def check_deployment(
    warehouse: Warehouse, drift_factor: float = deployment.DRIFT_FACTOR
) -> DataFrame:
    """Store daily error metrics for the deployed versions, across all registry promotions and rollbacks."""
    trips = warehouse.read(VALID_TRIPS)
    activations = registry.read_activations(warehouse)
    return warehouse.replace(
        DEPLOYED_ERRORS,
        deployment.compute_deployment_metrics(trips, activations, drift_factor),
    )


def check_operations(
    warehouse: Warehouse,
    events: DataFrame,
    now: datetime | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Open and resolve stored alerts for job runs and stale data. ``now`` is in UTC, like the run log."""
    now = now or datetime.now(UTC).replace(tzinfo=None)
    return store_alerts(
        warehouse, find_alerts(events, warehouse.read(VALID_TRIPS), now, stale_after)
    )


def list_alerts(warehouse: Warehouse, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Store the alerts from all existing reports, setting ``low_support`` below ``min_support`` rows."""

    def extract_alerts(name: str, check: _Check) -> DataFrame:
        flagged_rows = warehouse.read(check.report).filter(check.flagged)
        return flagged_rows.select(
            F.lit(name).alias("check"),
            F.expr(check.subject).cast("string").alias("subject"),
            F.col(check.date).alias("date"),
            F.lit(check.measure).alias("measure"),
            F.col(check.measure).alias("value"),
            F.col(check.rows).alias("row_count"),
            (F.col(check.rows) < min_support).alias("low_support"),
        )

    alert_dfs = (
        extract_alerts(name, check)
        for name, check in _CHECKS.items()
        if warehouse.exists(check.report)
    )
    return warehouse.replace(ALERTS, union_by_name(alert_dfs))


def _store_quality_alerts(warehouse: Warehouse) -> DataFrame:
    return reports.raise_alerts(
        warehouse, reports.daily_failure_rates(warehouse.read(RAW_TRIPS))
    )
