"""Scoring job: score valid trips with the registered model version active at pickup time.

    VALID_TRIPS, REQUESTS -> SCORED_TRIPS

Runs after the fare job, in the same warehouse, and appends only new trips. Stored predictions are
not updated when another version is registered. After a full refresh of the fare job, all trips
are rescored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.trips import PICKUP, ROUTE, get_record_number_columns
from cabstand.models.registry import (
    FARE_MODEL,
    REQUESTS,
    read_activations,
    score_as_deployed,
)
from cabstand.models.scoring import ACTUAL, PREDICTED
from cabstand.plans.fare_job import VALID_TRIPS
from cabstand.runlog.recorder import RunRecorder
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

SCORED_TRIPS = Table(
    "scored_trips",
    "Each valid trip as the model that was active at its pickup prices it",
)


def run(warehouse: Warehouse, model: str = FARE_MODEL) -> None:
    """Score the valid trips added since the last run, and log the run."""

    def score_trips(trips: DataFrame) -> DataFrame:
        scored = score_as_deployed(trips, read_activations(warehouse), model)
        actual = F.col("total_amount").alias(ACTUAL)
        return scored.select(
            *get_record_number_columns(trips),
            PICKUP,
            *ROUTE,
            "model_version",
            PREDICTED,
            actual,
        )

    with RunRecorder(warehouse, "scoring", full_refresh=False) as recorder:
        with recorder.flow(SCORED_TRIPS, inputs=[VALID_TRIPS, REQUESTS]):
            recorder.wrote(
                SCORED_TRIPS, warehouse.follow(SCORED_TRIPS, VALID_TRIPS, score_trips)
            )
