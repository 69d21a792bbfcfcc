"""Run jobs, live tables and built-in queries. A failed run exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cabstand import defaults
from cabstand.functions.clock import Period
from cabstand.models import registry
from cabstand.plans import (
    demand_job,
    dry_run,
    fare_job,
    history_job,
    model_loop,
    monitoring_job,
    planning_job,
    scoring_job,
)
from cabstand.queries import TOPICS, get_all_queries, get_topic_queries
from cabstand.runlog.alerts import OPERATIONS_ALERTS
from cabstand.runlog.recorder import RUN_EVENTS, job_names
from cabstand.runlog.reports import run_outcomes
from cabstand.runtime.session import build_session
from cabstand.sources import inventory, layouts
from cabstand.sources.dated_loads import TARGET_FILE_BYTES
from cabstand.sources.files import stream_files
from cabstand.sources.warehouse import Warehouse
from cabstand.streaming import frequent, live
from cabstand.trips.validation import override_trip_rules

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
LIVE_TABLES = {
    "clean-trips": live.keep_clean_trips,
    "hourly-demand": live.keep_hourly_demand,
    "route-metrics": live.keep_route_metrics,
    "sliding-demand": live.keep_sliding_demand,
    "fare-alerts": live.keep_fare_alerts,
    "file-counts": live.keep_file_counts,
    "route-counters": frequent.keep_route_counters,
}


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.namespace, options.root)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _run_fare(options: Namespace) -> None:
    """Refresh the fare job's nine tables from the landed files."""
    warehouse = _warehouse(options)
    rules = override_trip_rules(dict(options.rule))
    fare_job.run(
        warehouse, options.source, full_refresh=options.full_refresh, rules=rules
    )
    _show(fare_job.table_report(warehouse))


def _run_demand(options: Namespace) -> None:
    """Rebuild the demand job's four tables from the files matching a pattern."""
    warehouse = _warehouse(options)
    demand_job.run(
        warehouse,
        options.source,
        options.pattern,
        as_of=options.as_of,
        since=options.since,
    )
    _show(demand_job.table_report(warehouse))


def _run_monitor(options: Namespace) -> None:
    """Check for failing rules, overcharging, drift, failed runs and stale data."""
    warehouse = _warehouse(options)
    alerts = monitoring_job.run(warehouse, Period(*options.baseline))
    _show(alerts.orderBy("date", ascending=False))
    _show(
        warehouse.read(OPERATIONS_ALERTS)
        .filter("resolved_at IS NULL")
        .orderBy("raised_at")
    )


def _dry_run(options: Namespace) -> None:
    """Preview how rule overrides would affect the fare job's tables, without modifying them."""
    production = _warehouse(options)
    trial = Warehouse(production.spark, options.trial_namespace, options.trial_root)
    _show(
        dry_run.run(production, trial, override_trip_rules(dict(options.rule)))
        .groupBy("dataset")
        .sum()
    )


def _run_cycle(options: Namespace) -> None:
    """Score, retrain and promote the fare model for each week not yet processed."""
    _show(
        model_loop.run(_warehouse(options), options.weeks).orderBy(
            "week_start", ascending=False
        )
    )


def _register(options: Namespace) -> None:
    """Merge fare formula registration requests into the model registry."""
    warehouse = _warehouse(options)
    versions = registry.merge_requests(
        warehouse, warehouse.spark.read.parquet(options.requests)
    )
    _show(versions.select(*registry.VERSION_KEY, "model_status", "registered_at"))


def _run_retrain(options: Namespace) -> None:
    """Retrain the fare model on the stored features, and promote it if it performs better."""
    warehouse = _warehouse(options)
    _show(
        registry.retrain(
            warehouse, warehouse.read(fare_job.MODEL_ROWS), Period(*options.period)
        )
    )


def _run_score(options: Namespace) -> None:
    """Score new valid trips with the registered model that was active at pickup time."""
    scoring_job.run(_warehouse(options), options.model)


def _run_plan(options: Namespace) -> None:
    """Write next week's prices, the travel times and the repositioning plan for empty cabs."""
    planning_job.run(_warehouse(options), Period(*options.history))


def _run_archive(options: Namespace) -> None:
    """Load a directory of files with mixed legacy and current schemas into one table."""
    warehouse = _warehouse(options)
    trips = layouts.read_mixed_layouts(warehouse.spark, options.source)
    _show(
        warehouse.replace(layouts.ALL_LAYOUTS, trips)
        .groupBy(layouts.INCOMPATIBLE_COLUMNS)
        .count()
    )


def _run_history(options: Namespace) -> None:
    """Append valid trips from the landed files to the history, and compact small files per date."""
    history = history_job.open_history(_warehouse(options))
    history_job.load(history, options.source)
    _show(
        history_job.compact_history(history, options.file_bytes, options.release)
        .groupBy()
        .sum()
    )
    for folder in history.superseded():
        logger.info("no longer needed: %s", folder)


def _live(options: Namespace) -> None:
    """Run a streaming query that updates a live table as files arrive."""
    warehouse = _warehouse(options)
    stream_kwargs = {"every": options.every}
    if "pattern" in options:
        stream_kwargs["pattern"] = options.pattern
    if "zones" in options:
        stream_kwargs["zones"] = warehouse.spark.read.parquet(options.zones)
    options.keep(
        warehouse, stream_files(warehouse.spark, options.source), **stream_kwargs
    ).awaitTermination()


def _show_status(options: Namespace) -> None:
    """Show the latest run outcomes and the storage usage of the jobs' tables."""
    warehouse = _warehouse(options)
    events = warehouse.read(RUN_EVENTS)
    runs = job_names(events).join(run_outcomes(events), "job_id").drop("job_id")
    _show(runs.orderBy("started_at", ascending=False))
    if existing_tables := list(
        filter(
            warehouse.exists, fare_job.TABLES + demand_job.TABLES + planning_job.TABLES
        )
    ):
        _show(inventory.storage_usage(warehouse, existing_tables))


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a data directory, and write its result or show the first rows."""
    result = get_all_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_queries(_options: Namespace) -> None:
    """List the built-in queries."""
    for topic in TOPICS:
        print(f"{topic}:")
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:28}{_get_doc_summary(query)}")


def _add_pattern_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pattern",
        default=defaults.YEAR_FILE_PATTERN,
        help="file names that count (%(default)s)",
    )


def _add_live_table_subparsers(
    parser: ArgumentParser, *parents: ArgumentParser
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="TABLE")
    for name, start_stream in LIVE_TABLES.items():
        table_parser = subparsers.add_parser(
            name, help=_get_doc_summary(start_stream), parents=parents
        )
        table_parser.add_argument(
            "--every",
            help="an interval such as '15 minutes'; without it, catch up and stop",
        )
        table_parser.set_defaults(keep=start_stream)
    _add_pattern_argument(subparsers.choices["clean-trips"])
    _add_pattern_argument(subparsers.choices["hourly-demand"])
    subparsers.choices["fare-alerts"].add_argument(
        "--zones", required=True, help="Parquet file of zone names"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cabstand", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    target = ArgumentParser(add_help=False)
    target.add_argument(
        "--namespace", required=True, help="schema, or catalog.schema, of the tables"
    )
    target.add_argument(
        "--root",
        required=True,
        help="folder that holds the tables and their checkpoints",
    )
    source = ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="folder in which the trip files land"
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    period_kwargs = {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    }
    rule_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "CONDITION"),
    }

    fare = add_command("fare", _run_fare, source, target)
    fare.add_argument(
        "--full-refresh", action="store_true", help="read all files again and rebuild"
    )
    fare.add_argument(
        "--rule", **rule_kwargs, help="another SQL condition for a quality rule"
    )

    trial = add_command("dry-run", _dry_run, target)
    trial.add_argument(
        "--rule",
        **rule_kwargs,
        required=True,
        help="a SQL condition to try for a quality rule",
    )
    trial.add_argument(
        "--trial-namespace", required=True, help="schema of the trial's tables"
    )
    trial.add_argument(
        "--trial-root", required=True, help="folder that holds the trial's tables"
    )

    demand = add_command("demand", _run_demand, source, target)
    _add_pattern_argument(demand)
    demand.add_argument(
        "--as-of",
        **date_kwargs,
        help="date from which recent demand is counted back (today)",
    )
    demand.add_argument(
        "--since",
        **date_kwargs,
        default=defaults.REPORTING_PERIOD.first,
        help="first date to count (%(default)s)",
    )

    monitor = add_command("monitor", _run_monitor, target)
    monitor.add_argument(
        "--baseline",
        **period_kwargs,
        required=True,
        help="dates to measure drift against",
    )

    register = add_command("register", _register, target)
    register.add_argument("requests", help="Parquet file or folder of requests")

    retrain = add_command("retrain", _run_retrain, target)
    retrain.add_argument(
        "--period",
        **period_kwargs,
        required=True,
        help="dates to fit on; later ones test",
    )

    cycle = add_command("cycle", _run_cycle, target)
    cycle.add_argument(
        "--weeks",
        **date_kwargs,
        nargs="+",
        required=True,
        help="the first date of each week",
    )

    score = add_command("score", _run_score, target)
    score.add_argument(
        "--model",
        default=registry.FARE_MODEL,
        help="name in the registry (%(default)s)",
    )

    plan = add_command("plan", _run_plan, target)
    plan.add_argument(
        "--history", **period_kwargs, required=True, help="whole weeks to forecast from"
    )

    history = add_command("history", _run_history, source, target)
    history.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size of merged files"
    )
    history.add_argument(
        "--release",
        action="store_true",
        help="remove replaced files that this run wrote",
    )

    add_command("archive", _run_archive, source, target)
    _add_live_table_subparsers(add_command("live", _live), source, target)
    add_command("status", _show_status, target)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="folder that holds taxi_trips.parquet and the other inputs"
    )
    query.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    try:
        options.action(options)
    except Exception:
        logger.exception("the run failed")
        return 1
    return 0
