"""Weekly fare model cycle: score, evaluate, retrain, and promote the challenger if its RMSE is lower.

    VALID_TRIPS, REQUESTS -> WEEKLY_PREDICTIONS -> REQUESTS, REGISTRY -> CYCLES

Each week is scored with the version active at its start. The challenger is trained on the preceding weeks,
evaluated on that week and registered as of its end, so no week depends on a later one. The week's row in
``CYCLES`` is written last as a completion marker. An interrupted week is rerun and overwrites its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics
from cabstand.functions.clock import Period, timestamp_ntz_literal
from cabstand.functions.trips import get_record_number_columns
from cabstand.models import registry
from cabstand.models.dataset import TARGET, model_rows
from cabstand.models.fitting import fit_weights
from cabstand.models.formula import CURRENT_VERSION, CURRENT_WEIGHTS, predict
from cabstand.models.scoring import ACTUAL, PREDICTED
from cabstand.operators.frames import create_small_dataframe
from cabstand.plans.fare_job import VALID_TRIPS
from cabstand.runlog.recorder import RunRecorder
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

WEEKLY_PREDICTIONS = Table(
    "model_weekly_predictions",
    "Each week's trips, priced by the active version and its challenger",
    partition_by=("week_start",),
)
CYCLES = Table(
    "model_cycles",
    "Each week's errors, and whether its challenger took over",
    ("week_start",),
)
TRAINING_DAYS = 28
_CHALLENGER = "challenger_total_amount"
_CYCLE_SCHEMA = """
    week_start date, row_count bigint, active_version string, active_rmse double,
    challenger_version string, challenger_rmse double, promoted boolean
"""


def run(
    warehouse: Warehouse, weeks: Sequence[date], training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Run the cycle for each week start date in ``weeks``, skipping completed weeks. Return all cycles.

    If no version is active by the first week, the hand-tuned formula is registered as the initial version.
    """
    warehouse.ensure(
        CYCLES, create_small_dataframe(warehouse.spark, [], _CYCLE_SCHEMA).schema
    )
    completed_weeks = {
        week for (week,) in warehouse.read(CYCLES).select("week_start").collect()
    }
    dataset = model_rows(warehouse.read(VALID_TRIPS))
    with RunRecorder(warehouse, "model loop", full_refresh=False) as recorder:
        for week in sorted(set(weeks) - completed_weeks):
            with recorder.flow(
                WEEKLY_PREDICTIONS, CYCLES, inputs=[VALID_TRIPS, registry.REQUESTS]
            ):
                recorder.wrote(
                    WEEKLY_PREDICTIONS,
                    _run_week(warehouse, dataset, week, training_days),
                )
    return warehouse.read(CYCLES)


def _run_week(
    warehouse: Warehouse, dataset: DataFrame, week: date, training_days: int
) -> int:
    if active := registry.get_active_request(
        warehouse, among=F.col("registered_at") <= timestamp_ntz_literal(week)
    ):
        version = active["model_version"]
        weights = registry.get_request_weights(active)
    else:
        version = CURRENT_VERSION
        weights = CURRENT_WEIGHTS
        registry.register_version(
            warehouse, version, weights, week, "The hand-set fare formula"
        )
    training_period = Period(
        week - timedelta(days=training_days), week - timedelta(days=1)
    )
    fitted_weights = fit_weights(
        dataset.filter(training_period.contains(F.col("pickup_date")))
    )

    evaluation_period = Period(week, week + timedelta(days=6))
    predictions = dataset.filter(
        evaluation_period.contains(F.col("pickup_date"))
    ).select(
        *get_record_number_columns(dataset),
        F.col(TARGET).alias(ACTUAL),
        F.lit(version).alias("model_version"),
        predict(weights).alias(PREDICTED),
        (
            predict(fitted_weights) if fitted_weights else F.lit(None).cast("double")
        ).alias(_CHALLENGER),
        F.lit(week).alias("week_start"),
    )
    warehouse.replace_partitions(WEEKLY_PREDICTIONS, predictions)
    stored_predictions = warehouse.read(WEEKLY_PREDICTIONS).filter(
        F.col("week_start") == F.lit(week)
    )
    metrics = (
        error_metrics(column, ACTUAL, "row_count", "rmse", "mae")
        for column in (PREDICTED, _CHALLENGER)
    )
    champion, challenger = stored_predictions.agg(*map(F.struct, metrics)).first()

    new_version = f"retrained_{week:%Y_%m_%d}" if fitted_weights else None
    promoted = challenger.rmse is not None and challenger.rmse < champion.rmse
    if fitted_weights:
        description = f"Least-squares fit to {training_period.first} through {training_period.last}"
        result = {"rmse": challenger.rmse, "mae": challenger.mae, "activates": promoted}
        registry.register_version(
            warehouse,
            new_version,
            fitted_weights,
            week + timedelta(days=7),
            description,
            **result,
        )
    cycle_row = (
        week,
        champion.row_count,
        version,
        champion.rmse,
        new_version,
        challenger.rmse,
        promoted,
    )
    warehouse.replace_partitions(
        CYCLES, create_small_dataframe(warehouse.spark, [cycle_row], _CYCLE_SCHEMA)
    )
    return champion.row_count
