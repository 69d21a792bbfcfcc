"""The fare job: builds marts, model metrics, a registry entry and predictions from landed trip files.

    files -> RAW_TRIPS -> VALID_TRIPS -> the three marts
                                      -> MODEL_ROWS -> MODEL_METRICS -> MODEL_ENTRY
                                                    -> PREDICTIONS

The steps up to the marts and the model rows are incremental streams that process the data landed since
the last run and then stop. Each has its own checkpoint, and the three small downstream tables are fully
overwritten. The job can therefore be interrupted at any point and safely restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.functions.aggregates import total
from cabstand.functions.trips import PICKUP
from cabstand.models import dataset, evaluation, registry, scoring
from cabstand.models.formula import CURRENT_VERSION, CURRENT_WEIGHTS, Weights
from cabstand.operators.frames import union_by_name
from cabstand.operators.rules import Rule, build_rule_report
from cabstand.plans.marts import CORE_MARTS, ROUTES, TIME_PATTERNS, ZONE_HOURS, Mart
from cabstand.runlog import quality_log
from cabstand.runlog.recorder import RunRecorder
from cabstand.runtime.filesystem import glob_escape
from cabstand.runtime.session import run_concurrently
from cabstand.runtime.sizing import balanced_tasks
from cabstand.sources.catalog import Table
from cabstand.sources.files import TRIP_SCHEMA, stream_paths
from cabstand.sources.layouts import read_conformed
from cabstand.sources.warehouse import Warehouse, stream_writer
from cabstand.streaming.sinks import collect_partition_dates
from cabstand.trips.validation import (
    TRIP_RULES,
    prepare_trips_for_validation,
    partition_valid_trips_by_date,
)

RAW_TRIPS = Table(
    "bronze_taxi_trips", "Trip records as they landed, each file once", in_loads=True
)
VALID_TRIPS = Table(
    "silver_taxi_features",
    "Trips that pass the drop rules, with derived time, speed and zone columns",
    partition_by=("pickup_date",),
)
MODEL_ROWS = Table(
    "ml_training_data",
    "Target and features of the fare model, split by date and zone",
    partition_by=("is_training",),
)
MODEL_METRICS = Table(
    "ml_model_training", "Error metrics of the fare formula on the test side"
)
MODEL_ENTRY = Table("ml_model_registry", "The fare model in use, with its metrics")
PREDICTIONS = Table(
    "ml_predictions", "A repeatable sample of scored test trips with diagnostics"
)
_MART_TABLES = tuple(mart.table for mart in CORE_MARTS)
TABLES = (
    RAW_TRIPS,
    VALID_TRIPS,
    *_MART_TABLES,
    MODEL_ROWS,
    MODEL_METRICS,
    MODEL_ENTRY,
    PREDICTIONS,
)


def run(
    warehouse: Warehouse,
    source_dir: str,
    *,
    full_refresh: bool = False,
    rules: Sequence[Rule] = TRIP_RULES,
    weights: Weights = CURRENT_WEIGHTS,
    model_version: str = CURRENT_VERSION,
) -> None:
    """Update all nine tables from the files in ``source_dir``, and log the run.

    Changed ``rules`` only apply to new files, unless the run is a full refresh. Changed ``weights`` apply
    to the metrics and the predictions immediately, and are registered as ``model_version``.
    """
    spark = warehouse.spark
    with RunRecorder(warehouse, "fare", full_refresh) as recorder:
        if full_refresh:
            reset_trip_tables(warehouse)
        with recorder.flow(RAW_TRIPS):
            recorder.wrote(RAW_TRIPS, ingest(warehouse, source_dir))
        with recorder.flow(VALID_TRIPS, inputs=[RAW_TRIPS]), balanced_tasks(
            spark, warehouse.folder(RAW_TRIPS)
        ):
            for load_id in validate(warehouse, rules):
                recorder.checked(
                    VALID_TRIPS, quality_log.read_rule_report(warehouse, load_id)
                )

        def run_mart_steps() -> None:
            with recorder.flow(*_MART_TABLES, inputs=[VALID_TRIPS]):
                is_refreshed = F.col("pickup_date").isin(refresh_marts(warehouse))
                for table in _MART_TABLES:
                    recorder.wrote(
                        table, warehouse.read(table).filter(is_refreshed).count()
                    )

        def run_model_steps() -> None:
            with recorder.flow(MODEL_ROWS, inputs=[VALID_TRIPS]):
                recorder.wrote(MODEL_ROWS, append_model_rows(warehouse))
            recorder.rebuild(
                MODEL_METRICS, partial(store_metrics, weights=weights), MODEL_ROWS
            )
            recorder.rebuild(
                MODEL_ENTRY, partial(store_entry, version=model_version), MODEL_METRICS
            )
            recorder.rebuild(
                PREDICTIONS, partial(store_predictions, weights=weights), MODEL_ROWS
            )

        with balanced_tasks(spark, warehouse.folder(VALID_TRIPS)):
            run_concurrently(spark, [run_mart_steps, run_model_steps])


def update_marts(
    warehouse: Warehouse,
    source_dir: str,
    *,
    full_refresh: bool = False,
    rules: Sequence[Rule] = TRIP_RULES,
) -> list[str]:
    """Run the job without its model steps, and return the dates that were refreshed in the marts."""
    if full_refresh:
        reset_trip_tables(warehouse)
    ingest(warehouse, source_dir)
    validate(warehouse, rules)
    return refresh_marts(warehouse)


def reset_trip_tables(warehouse: Warehouse) -> None:
    """Clear both trip tables and their checkpoints, for example after a rule change.

    The valid trips are reset first, so that an interruption in between cannot cause all raw rows to be
    appended to them again. Downstream tables stay readable until their own step detects the rebuilt source.
    """
    warehouse.reset(VALID_TRIPS)
    warehouse.reset(RAW_TRIPS)


def ingest(warehouse: Warehouse, source_dir: str) -> int:
    """Append the files that have landed since the last run to the raw table, and return their row count.

    The stream contains only the paths of new files, in bounded micro-batches. Each batch detects its
    files' schemas and casts them to the table's types, so an ingested file is never reopened.
    """
    spark, row_counts = warehouse.spark, []

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := sorted(glob_escape(path) for (path,) in batch_df.collect()):
            existing_schema = (
                warehouse.read(RAW_TRIPS).schema if warehouse.exists(RAW_TRIPS) else ()
            )
            raw_df = read_conformed(spark, paths, existing_schema)
            with balanced_tasks(spark, *paths):
                row_counts.append(warehouse.append_load(RAW_TRIPS, raw_df, batch_id))

    paths_df = stream_paths(spark, source_dir)
    if not warehouse.exists(RAW_TRIPS):
        warehouse.reset(RAW_TRIPS)
    writer = stream_writer(paths_df, warehouse.checkpoint(RAW_TRIPS.name, RAW_TRIPS))
    writer.foreachBatch(load_batch).start().awaitTermination()
    if not warehouse.exists(RAW_TRIPS):
        warehouse.ensure(RAW_TRIPS, StructType.fromDDL(TRIP_SCHEMA))
    return sum(row_counts)


def validate(warehouse: Warehouse, rules: Sequence[Rule] = TRIP_RULES) -> list[str]:
    """Append the new raw rows that pass the rules, and return their load IDs in the quality log.

    Rule counts are computed in a separate stream. Metrics observed on the append stream would be lost
    if the job stopped between that stream's commit and the quality log's.
    """
    raw_df = warehouse.read_stream(RAW_TRIPS, unsorted=True)
    prepared_df = prepare_trips_for_validation(raw_df)
    warehouse.ensure(VALID_TRIPS, prepared_df.schema)
    # The counting stream needs only one boolean per rule, which allows column pruning in its scan.
    rule_flags_df = prepared_df.select(
        *((~rule.failed).alias(f"rule_{i}") for i, rule in enumerate(rules))
    )
    flag_rules = [
        Rule(rule.name, f"rule_{i}", rule.action) for i, rule in enumerate(rules)
    ]
    load_ids = []

    def log_counts(batch_df: DataFrame, batch_id: int) -> None:
        load_ids.append(quality_log.build_load_id(warehouse, VALID_TRIPS, batch_id))
        quality_log.record_rule_report(
            warehouse,
            VALID_TRIPS.name,
            build_rule_report(batch_df, flag_rules),
            load_ids[-1],
        )

    def run_count_stream() -> None:
        writer = stream_writer(
            rule_flags_df, warehouse.checkpoint("rule_counts", VALID_TRIPS)
        )
        writer.foreachBatch(log_counts).start().awaitTermination()

    def run_append_stream() -> None:
        warehouse.catch_up(
            VALID_TRIPS, partition_valid_trips_by_date(raw_df, rules), shuffle=False
        )

    run_concurrently(warehouse.spark, [run_append_stream, run_count_stream])
    return load_ids


def refresh_marts(
    warehouse: Warehouse, marts: Sequence[Mart] = CORE_MARTS
) -> list[str]:
    """Overwrite the dates affected by new valid trips, including late arrivals, and return those dates.

    A batch is only committed once every mart has been written. After an interruption the same dates
    are reprocessed, and overwriting a date is idempotent. If the valid trips have been rebuilt, so is
    each mart, and it keeps its old rows until the new ones are ready.
    """
    refreshed_dates: set[str] = set()
    stream_name = "+".join(mart.name for mart in marts)

    def write_marts(dates: list[str], full_refresh: bool) -> None:
        trips_df = warehouse.read(VALID_TRIPS)

        def update_mart(mart: Mart) -> None:
            if full_refresh or not warehouse.exists(mart.table):
                mart.rebuild(warehouse, trips_df)
            else:
                mart.refresh(warehouse, trips_df, dates)

        run_concurrently(
            warehouse.spark, [partial(update_mart, mart) for mart in marts]
        )
        refreshed_dates.update(dates)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_marts(
            collect_partition_dates(batch_df, "pickup_date"), full_refresh=batch_id == 0
        )

    new_trips_df = warehouse.read_stream(VALID_TRIPS, in_one_batch=True)
    writer = stream_writer(
        new_trips_df.select("pickup_date"),
        warehouse.checkpoint(stream_name, VALID_TRIPS),
    )
    writer.foreachBatch(write_batch).start().awaitTermination()
    if not warehouse.has_started(stream_name, VALID_TRIPS):
        write_marts([], full_refresh=True)
    return sorted(refreshed_dates)


def append_model_rows(warehouse: Warehouse) -> int:
    """Append the new valid trips to the model dataset, and return the number of rows appended.

    A row's train/test assignment depends only on its own date and zone, so existing rows never change.
    """
    return warehouse.follow(MODEL_ROWS, VALID_TRIPS, dataset.model_rows)


def store_model_rows(warehouse: Warehouse) -> DataFrame:
    """Build the model dataset in one batch, from a snapshot of the valid trips."""
    return warehouse.replace(
        MODEL_ROWS, dataset.model_rows(warehouse.read(VALID_TRIPS))
    )


def store_metrics(
    warehouse: Warehouse, weights: Weights = CURRENT_WEIGHTS
) -> DataFrame:
    """Evaluate the fare formula on the full stored test set."""
    test_df = dataset.held_out(warehouse.read(MODEL_ROWS))
    return warehouse.replace(MODEL_METRICS, evaluation.evaluate(test_df, weights))


def store_entry(warehouse: Warehouse, version: str = CURRENT_VERSION) -> DataFrame:
    """Register the formula with its stored metrics."""
    metrics_df = warehouse.read(MODEL_METRICS)
    entry_df = registry.build_registry_entry(
        metrics_df, warehouse.catalog, warehouse.schema, version=version
    )
    return warehouse.replace(MODEL_ENTRY, entry_df)


def store_predictions(
    warehouse: Warehouse, sample_size: int = 1000, weights: Weights = CURRENT_WEIGHTS
) -> DataFrame:
    """Score a deterministic sample of the stored test set for manual review."""
    test_df = dataset.held_out(warehouse.read(MODEL_ROWS))
    return warehouse.replace(
        PREDICTIONS, scoring.prediction_sample(test_df, sample_size, weights)
    )


def table_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each table and the trips covered by each mart, to sanity-check a run."""
    trip_count_cols = {
        ZONE_HOURS.table: "trip_count",
        TIME_PATTERNS.table: "trip_count",
        ROUTES.table: "route_trip_count",
    }

    def summarize_table(table: Table) -> DataFrame:
        trips_covered = (
            total(trip_count_cols[table]) if table in trip_count_cols else F.lit(None)
        )
        return warehouse.read(table).agg(
            F.lit(table.name).alias("dataset"),
            F.count("*").alias("row_count"),
            trips_covered.cast("long").alias("trips_covered"),
        )

    return union_by_name(map(summarize_table, TABLES))


def date_report(warehouse: Warehouse) -> DataFrame:
    """Report revenue and the trip and mart tables' row counts per pickup date, to verify a rebuild."""
    layers = {
        "raw_rows": warehouse.read(RAW_TRIPS).select(
            F.to_date(PICKUP).alias("pickup_date")
        ),
        "valid_rows": warehouse.read(VALID_TRIPS).select("pickup_date"),
        "hourly_rows": warehouse.read(ZONE_HOURS.table).select(
            "pickup_date", "total_revenue"
        ),
        "pattern_rows": warehouse.read(TIME_PATTERNS.table).select("pickup_date"),
        "route_rows": warehouse.read(ROUTES.table).select("pickup_date"),
    }
    combined_df = union_by_name(
        df.withColumn("layer", F.lit(layer)) for layer, df in layers.items()
    )
    return combined_df.groupBy("pickup_date").agg(
        *(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers),
        F.sum("total_revenue").alias("total_revenue"),
    )
