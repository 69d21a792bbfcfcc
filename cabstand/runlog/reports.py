"""Reports on the job run event log.

Events may be duplicated, and their ``details`` may be missing or truncated. Every report counts
duplicates once, and events with malformed details are kept with null fields. In the log, an "update"
is a job run and a "flow" is the step that builds one table within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import percent, total
from cabstand.functions.clock import seconds_between, week_start
from cabstand.functions.text import json_object
from cabstand.functions.trips import flag
from cabstand.operators.paths import shortest_paths
from cabstand.operators.running import running_totals
from cabstand.runtime.scratch import materialize

FINAL_STATES = ("COMPLETED", "FAILED", "CANCELED")
MAX_RUN_SECONDS = 3600


def _parse_details(schema_ddl: str) -> Column:
    return json_object(F.col("details"), schema_ddl)


def _filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(F.col("event_type") == event_type)


def _parse_progress_events(events: DataFrame) -> DataFrame:
    """Parse and deduplicate progress events. Parsing first shuffles three fields instead of the full JSON."""
    details = _parse_details(
        "status string, num_output_rows bigint, dropped_records bigint"
    )
    columns = ("event_id", "job_id", "update_id", "event_time", "flow_name")
    parsed = _filter_by_event_type(events, "flow_progress").select(
        *columns, details.alias("reported")
    )
    return parsed.select(*columns, "reported.*").distinct()


def rank_progress_events(events: DataFrame) -> DataFrame:
    """Return all progress events with their reported row counts, ranked newest first."""
    newest_first = [F.desc("event_time"), F.desc("event_id")]
    progress = _parse_progress_events(events)
    ranked = running_totals(progress, [], newest_first, {"recency_rank": F.lit(1)})
    return ranked.select("event_id", "recency_rank", *progress.columns[1:])


def weekly_rule_rates(events: DataFrame) -> DataFrame:
    """Return pass/fail counts, failure rate and number of failing jobs per week, flow and rule."""
    # Explode entries as strings before parsing, so a malformed entry cannot invalidate the whole array.
    exploded = _filter_by_event_type(events, "flow_progress").select(
        "event_id",
        "job_id",
        week_start(F.to_date("event_time")).alias("week_start"),
        "flow_name",
        F.posexplode(
            _parse_details("expectations array<string>")["expectations"]
        ).alias("place", "text"),
    )
    entry = F.from_json(
        "text", "name string, passed_records bigint, failed_records bigint"
    )
    entries = exploded.distinct().select(
        "job_id", "week_start", "flow_name", F.inline(F.array(entry))
    )
    group_keys = ("week_start", "flow_name", "rule_name")
    counts = [total(name).alias(name) for name in ("passed_records", "failed_records")]
    per_job = (
        entries.withColumnRenamed("name", "rule_name")
        .filter(F.col("rule_name").isNotNull())
        .groupBy(*group_keys, "job_id")
        .agg(*counts, F.bool_or(F.col("failed_records") > 0).alias("has_failures"))
    )
    failed_count = total("failed_records")
    return per_job.groupBy(*group_keys).agg(
        *counts,
        percent(failed_count, total("passed_records") + failed_count).alias("fail_pct"),
        F.count("*").alias("job_count"),
        F.count_if("has_failures").alias("failing_jobs"),
    )


def layer_metrics(events: DataFrame) -> DataFrame:
    """Return processing time and row volume per job and layer (the flow name before the first ``_``)."""

    def get_status_time(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("event_time"))

    start = F.min(get_status_time("STARTING"))
    end = F.max(get_status_time("COMPLETED"))
    flow_runs = (
        _parse_progress_events(
            events.filter(
                F.col("update_id").isNotNull() & F.col("flow_name").isNotNull()
            )
        )
        .groupBy("job_id", "update_id", "flow_name")
        .agg(
            F.when(start <= end, seconds_between(start, end)).alias("seconds"),
            total("num_output_rows").alias("output_rows"),
            total("dropped_records").alias("dropped_rows"),
        )
    )
    return flow_runs.groupBy(
        "job_id", F.substring_index("flow_name", "_", 1).alias("layer")
    ).agg(
        F.count("*").alias("flow_runs"),
        F.count("seconds").alias("finished_runs"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum("output_rows").alias("output_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
    )


def get_refresh_times(events: DataFrame) -> DataFrame:
    """Return the distinct completion times, as ``event_time``, of each job's named flows."""
    is_completed = (_parse_details("status string")["status"] == "COMPLETED") & F.col(
        "flow_name"
    ).isNotNull()
    progress = _filter_by_event_type(events, "flow_progress")
    return (
        progress.filter(is_completed)
        .select("job_id", "flow_name", "event_time")
        .distinct()
    )


def summarize_runs(
    events: DataFrame, max_seconds: float = MAX_RUN_SECONDS
) -> DataFrame:
    """Return each run's start time, end time, outcome, duration and whether it exceeded ``max_seconds``."""
    state = F.when(
        F.col("event_type") == "update_progress",
        _parse_details("state string")["state"],
    )
    terminal_event = F.when(
        F.col("state").isin(*FINAL_STATES), F.struct("event_time", "event_id", "state")
    )
    runs = (
        events.filter(F.col("update_id").isNotNull())
        .withColumn("state", state)
        .groupBy("job_id", "update_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max(terminal_event)["event_time"].alias("ended_at"),
            F.coalesce(F.max(terminal_event)["state"], F.lit("UNFINISHED")).alias(
                "outcome"
            ),
        )
    )
    duration = seconds_between(F.col("started_at"), F.col("ended_at"))
    return runs.withColumns(
        {
            "duration_seconds": duration,
            "overlong": F.coalesce(duration > max_seconds, F.lit(False)),
        }
    )


def run_outcomes(events: DataFrame, max_seconds: float = MAX_RUN_SECONDS) -> DataFrame:
    """Return each run's outcome and duration, with the job's consecutive failure count as of that run."""
    runs = summarize_runs(events, max_seconds)
    # Gaps and islands: each non-failed run starts a new group, and the streak counts failures within it.
    is_failed = F.col("outcome") == "FAILED"
    order_by = ["started_at", "update_id"]
    streak_groups = running_totals(
        runs, ["job_id"], order_by, {"stretch": flag(~is_failed)}
    )
    return running_totals(
        streak_groups,
        ["job_id", "stretch"],
        order_by,
        {"failure_streak": flag(is_failed)},
    ).drop("stretch")


def build_lineage(events: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependencies, using each job's latest valid flow definitions."""
    inputs = _parse_details("input_datasets array<string>")["input_datasets"]
    recency_key = F.when(
        F.col("inputs").isNotNull(), F.struct("event_time", "event_id")
    )
    latest_definitions = (
        _filter_by_event_type(events, "flow_definition")
        .filter(F.col("flow_name").isNotNull())
        .withColumn("inputs", inputs)
        .groupBy("job_id", F.col("flow_name").alias("source"))
        .agg(
            F.array_distinct(F.array_compact(F.max_by("inputs", recency_key))).alias(
                "inputs"
            )
        )
    )
    derived_tables = materialize(latest_definitions.filter(F.size("inputs") > 0))
    edges = derived_tables.select(
        "job_id", "source", F.explode("inputs").alias("target"), F.lit(1).alias("cost")
    )
    derived_lookup = derived_tables.select(
        "job_id", F.col("source").alias("target"), F.lit(True).alias("found")
    )
    return (
        shortest_paths(edges, ["job_id"])
        .join(derived_lookup, ["job_id", "target"], "left")
        .select(
            "job_id",
            F.col("source").alias("dataset"),
            F.col("target").alias("upstream"),
            "hops",
            F.col("found").isNull().alias("is_source"),
        )
    )
