"""Monitoring for the deployed fare model. Each trip is scored by the version active at its pickup time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.aggregates import error_metrics
from cabstand.functions.trips import PICKUP
from cabstand.models.dataset import TARGET, model_rows
from cabstand.models.diagnostics import MAX_RMSE
from cabstand.models.formula import predict_with_weights_column
from cabstand.models.registry import FARE_MODEL, score_as_deployed
from cabstand.models.scoring import PREDICTED
from cabstand.operators.joins import broadcast_if_small

BASELINE_WINDOW = timedelta(hours=168)
DRIFT_FACTOR = 1.25
# Versions registered by jobs all share one registration id, so the key also includes the version.
_REQUEST_KEY = ["registration_id", "model_version"]


def compute_deployment_metrics(
    trips: DataFrame,
    registrations: DataFrame,
    drift_factor: float = DRIFT_FACTOR,
    model_name: str = FARE_MODEL,
) -> DataFrame:
    """Compute error metrics per pickup date and active registration for valid trips, excluding outliers.

    ``baseline_rmse`` is the RMSE of a registration's weights over the week before it, so a rollback gets
    its own baseline. A row is flagged as ``drifted`` if its RMSE exceeds ``drift_factor`` times the
    baseline. Trips before the first registration are not monitored, but do contribute to baselines.
    """
    dataset = model_rows(trips, carry=[PICKUP])
    daily_metrics = (
        score_as_deployed(dataset, registrations, model_name)
        .filter(F.col("registration_id").isNotNull())
        .groupBy("pickup_date", *_REQUEST_KEY)
        .agg(
            *error_metrics(PREDICTED, TARGET, "row_count", "rmse", "mae", "bias", "r2")
        )
    )
    baselines = _compute_baselines(
        dataset, registrations.filter(F.col("model_name") == model_name)
    )
    return daily_metrics.join(baselines, _REQUEST_KEY, "left").select(
        *daily_metrics.columns,
        "baseline_rmse",
        (F.col("rmse") > MAX_RMSE).alias("high_error"),
        F.coalesce(
            F.col("rmse") > F.col("baseline_rmse") * drift_factor, F.lit(False)
        ).alias("drifted"),
    )


def _compute_baselines(dataset: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute each registration's baseline RMSE, exploding its baseline dates to allow an equi-join to trips."""
    end = F.col("registered_at")
    start = end - F.lit(BASELINE_WINDOW)
    dates = F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("pickup_date")
    return (
        dataset.join(
            broadcast_if_small(
                registrations.select(*_REQUEST_KEY, end, "weights", dates)
            ),
            "pickup_date",
        )
        .filter((start <= F.col(PICKUP)) & (F.col(PICKUP) < end))
        .withColumn(PREDICTED, predict_with_weights_column("weights"))
        .groupBy(*_REQUEST_KEY)
        .agg(*error_metrics(PREDICTED, TARGET, "rmse"))
        .withColumnRenamed("rmse", "baseline_rmse")
    )
