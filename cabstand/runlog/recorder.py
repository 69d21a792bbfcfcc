"""Record job runs in the event log, in the format read by :mod:`cabstand.runlog.reports`."""

from __future__ import annotations

import json
import logging
import threading
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cabstand.operators.frames import create_small_dataframe
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_EVENTS = Table(
    "run_events",
    "What each run of each job did, when (in UTC), and how it ended",
    ("update_id",),
)
EVENT_SCHEMA = """
    event_id bigint, job_id bigint, update_id bigint, event_time timestamp_ntz, event_type string,
    severity string, flow_name string, message string, details string
"""


def job_names(events: DataFrame) -> DataFrame:
    """Map each recorded ``job_id`` to its job name, in the ``job`` column."""
    start_events = events.filter("event_type = 'create_update'")
    return start_events.selectExpr("job_id", "message AS job").distinct()


class RunRecorder:
    """Context manager that records one run. Exceptions are logged and propagated.

    Events are flushed at the start and end of the run, so a killed run is reported as
    unfinished.
    """

    def __init__(self, warehouse: Warehouse, job_name: str, full_refresh: bool) -> None:
        self.update_id = time.time_ns()
        self._warehouse = warehouse
        self._job_name = job_name
        self._full_refresh = full_refresh
        self._events: list[tuple] = []
        self._lock = threading.Lock()

    def __enter__(self) -> RunRecorder:
        self._note("create_update", {"full_refresh": self._full_refresh})
        self._note("update_progress", {"state": "RUNNING"})
        self._store()
        return self

    def __exit__(self, _exc_type, error: BaseException | None, _traceback) -> None:
        if error is None:
            state = "COMPLETED"
        else:
            state = "FAILED" if isinstance(error, Exception) else "CANCELED"
        self._note("update_progress", {"state": state}, error=error)
        self._store()

    @contextmanager
    def flow(self, *outputs: Table, inputs: Sequence[Table] = ()) -> Iterator[None]:
        """Record the ``with`` block as a step that builds ``outputs`` from ``inputs``."""

        def record_for_outputs(
            event_type: str, details: dict, error: Exception | None = None
        ) -> None:
            for table in outputs:
                self._note(event_type, details, table.name, error)

        record_for_outputs(
            "flow_definition", {"input_datasets": [table.name for table in inputs]}
        )
        record_for_outputs("flow_progress", {"status": "STARTING"})
        try:
            yield
        except Exception as error:
            record_for_outputs("flow_progress", {"status": "FAILED"}, error)
            raise
        record_for_outputs("flow_progress", {"status": "COMPLETED"})

    def rebuild(
        self,
        output: Table,
        write_table: Callable[[Warehouse], DataFrame],
        *inputs: Table,
    ) -> None:
        """Run and record ``write_table``, which must overwrite one table and return its stored rows."""
        with self.flow(output, inputs=inputs):
            self.wrote(output, write_table(self._warehouse).count())

    def derive(
        self, output: Table, transform: Callable[..., DataFrame], *inputs: Table
    ) -> None:
        """Apply ``transform`` to the input tables, overwrite ``output`` with the result, and record the step."""

        def write_table(warehouse: Warehouse) -> DataFrame:
            return warehouse.replace(output, transform(*map(warehouse.read, inputs)))

        self.rebuild(output, write_table, *inputs)

    def wrote(self, table: Table, row_count: int) -> None:
        """Record how many rows a step wrote."""
        self._note(
            "flow_progress",
            {"status": "RUNNING", "num_output_rows": row_count},
            table.name,
        )

    def checked(self, table: Table, rule_report: DataFrame) -> None:
        """Record a load's output, dropped and per-rule counts from a report with one row per rule."""
        results = rule_report.collect()
        dropped_count = results[0].dropped_records
        details = {
            "status": "RUNNING",
            "num_output_rows": results[0].passed_records
            + results[0].failed_records
            - dropped_count,
            "dropped_records": dropped_count,
            "expectations": [
                {
                    "name": r.rule_name,
                    "passed_records": r.passed_records,
                    "failed_records": r.failed_records,
                }
                for r in results
            ],
        }
        self._note("flow_progress", details, table.name)

    def _note(
        self,
        event_type: str,
        details: dict,
        flow_name: str | None = None,
        error: BaseException | None = None,
    ) -> None:
        logger.info("%s job: %s %s", self._job_name, flow_name or event_type, details)
        with self._lock:
            self._events.append(
                (
                    self.update_id + len(self._events),
                    zlib.crc32(self._job_name.encode()),
                    self.update_id,
                    datetime.now(UTC).replace(tzinfo=None),
                    event_type,
                    "INFO" if error is None else "ERROR",
                    flow_name,
                    (
                        self._job_name
                        if error is None
                        else f"{type(error).__name__}: {error}"
                    ),
                    json.dumps(details),
                )
            )

    def _store(self) -> None:
        events = create_small_dataframe(
            self._warehouse.spark, self._events, EVENT_SCHEMA
        )
        self._warehouse.replace_partitions(RUN_EVENTS, events)
