"""Model registry that tracks the versions of each fare formula and which one is active.

The registry is derived from a log of registration requests. This makes merges idempotent: replaying
a request, or batching the same requests differently, produces the same registry. Requests are
ordered by timestamp and then id, never by the version string.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cabstand.functions.clock import Period, timestamp_ntz_literal
from cabstand.functions.trips import PICKUP
from cabstand.models.evaluation import compare_formulas
from cabstand.models.fitting import fit_weights
from cabstand.models.formula import (
    CURRENT_VERSION,
    Weights,
    predict_with_weights_column,
    weights_struct,
)
from cabstand.models.scoring import PREDICTED
from cabstand.operators.asof import join_as_of
from cabstand.operators.frames import create_small_dataframe, union_by_name
from cabstand.operators.keys import first_per_key
from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse

FARE_MODEL = "taxi_fare_prediction_model"
VERSION_KEY = ("model_name", "model_version")
# Reserved for jobs. User-submitted request ids start at 1.
JOB_REQUEST_ID = 0

REQUESTS = Table(
    "model_requests",
    "Every request to register a model version",
    key=(*VERSION_KEY, "registration_id"),
)
REGISTRY = Table(
    "model_registry", "All model versions, with one active per model", key=VERSION_KEY
)


def _latest_first_order() -> list[Column]:
    return [F.desc("registered_at"), F.desc("registration_id")]


def get_request_weights(request: Row) -> Weights:
    return request["weights"].asDict() if request["weights"] else {}


def build_registry_entry(
    metrics_df: DataFrame,
    catalog: str,
    schema: str,
    name: str = FARE_MODEL,
    version: str = CURRENT_VERSION,
    description: str = "Predicts a trip's total from its distance, time, zones and passengers",
) -> DataFrame:
    """Build the registry row for a newly evaluated model, copying its metrics unchanged."""
    return metrics_df.select(
        F.lit(name).alias("model_name"),
        F.lit(version).alias("model_version"),
        "model_type",
        F.lit("active").alias("model_status"),
        F.lit(catalog).alias("catalog"),
        F.lit(schema).alias("schema"),
        "rmse",
        "mae",
        "correlation",
        F.lit(description).alias("description"),
        "training_timestamp",
        # Guard against clock skew: the evaluation may have run on a machine whose clock is ahead.
        F.greatest(F.current_timestamp(), "training_timestamp").alias("registered_at"),
    )


def merge_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Upsert requests into the log, update the affected models, and return the stored registry.

    Each version takes its weights and description from its latest request. The version in a model's
    latest request is active, so re-registering an old version rolls back to it. Requests may include
    ``rmse`` and ``mae``. Setting ``activates`` to false registers a version without activating it.
    """
    null_metric = F.lit(None).cast("double")
    defaults = {"rmse": null_metric, "mae": null_metric, "activates": F.lit(True)}
    requests = requests.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in requests.columns
        }
    )
    request_log = warehouse.upsert(REQUESTS, requests.distinct())

    sort_key = F.struct("registered_at", "registration_id")
    request_cols = (
        "registration_id",
        "registered_at",
        "description",
        "weights",
        "rmse",
        "mae",
    )
    versions = (
        request_log.join(requests, "model_name", "left_semi")
        .groupBy(*VERSION_KEY)
        .agg(
            F.max_by(F.struct(*request_cols), sort_key).alias("last"),
            F.min("registered_at").alias("first_registered_at"),
            F.count("*").alias("request_count"),
            F.max(F.when(F.col("activates"), sort_key)).alias("activated"),
        )
    )
    activation_window = Window.partitionBy("model_name").orderBy(
        F.desc("activated"), "model_version"
    )
    status = F.when(F.row_number().over(activation_window) == 1, "active").otherwise(
        "archived"
    )
    return warehouse.upsert(
        REGISTRY,
        versions.select(
            *VERSION_KEY,
            status.alias("model_status"),
            "last.*",
            "first_registered_at",
            "request_count",
        ),
    )


def rank_versions(
    df: DataFrame, requests: DataFrame, versions_per_scan: int = 24
) -> DataFrame:
    """Evaluate every registered version on the same rows and rank by RMSE within each model.

    Distinct weight sets are fetched in batches and inlined into the scan as literals, which avoids
    joining the trips or replicating them per version. Ties are broken by the highest registration id
    and then, for retrained versions, by the latest registration time.
    """
    metrics = ("row_count", "rmse", "mae", "bias")
    formula_key = F.coalesce(F.to_json("weights"), F.lit("{}"))
    latest_df = first_per_key(requests, VERSION_KEY, _latest_first_order()).withColumn(
        "formula", formula_key
    )
    formulas_df = (
        latest_df.select("formula", "weights")
        .dropDuplicates(["formula"])
        .orderBy("formula")
    )
    batches = [
        {request["formula"]: get_request_weights(request) for request in batch}
        for batch in batched(formulas_df.toLocalIterator(), versions_per_scan)
    ]
    batch_results = (
        compare_formulas(df, "formula", batch, metrics)
        for batch in batches or [{"{}": {}}]
    )
    tie_breakers = F.desc("registration_id"), F.desc("registered_at")
    rank_window = Window.partitionBy("model_name").orderBy("rmse", *tie_breakers)
    return (
        union_by_name(batch_results)
        .filter(F.col("row_count") > 0)
        .join(
            latest_df.select(
                *VERSION_KEY, "formula", "registration_id", "registered_at"
            ),
            "formula",
        )
        .select(
            *VERSION_KEY, *metrics, F.row_number().over(rank_window).alias("rmse_rank")
        )
    )


def read_activations(warehouse: Warehouse) -> DataFrame:
    """Read the logged requests that activate a version."""
    return warehouse.read(REQUESTS).filter("activates")


def get_active_request(
    warehouse: Warehouse, model: str = FARE_MODEL, among: Column | None = None
) -> Row | None:
    """Return the model's latest activation request, optionally among those matching a condition."""
    if not warehouse.exists(REQUESTS):
        return None
    activations = read_activations(warehouse).filter(F.col("model_name") == model)
    return (
        (activations if among is None else activations.filter(among))
        .orderBy(*_latest_first_order())
        .first()
    )


def register_version(
    warehouse: Warehouse,
    version: str,
    weights: Weights,
    since: date,
    description: str,
    *,
    rmse: float | None = None,
    mae: float | None = None,
    activates: bool = True,
    model: str = FARE_MODEL,
) -> None:
    """Register a version produced by a job. Re-registering the same version overwrites its request."""
    request_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(JOB_REQUEST_ID).cast("long").alias("registration_id"),
        F.lit(model).alias("model_name"),
        F.lit(version).alias("model_version"),
        timestamp_ntz_literal(since).alias("registered_at"),
        weights_struct(weights).alias("weights"),
        F.lit(description).alias("description"),
        F.lit(rmse).cast("double").alias("rmse"),
        F.lit(mae).cast("double").alias("mae"),
        F.lit(activates).alias("activates"),
    )
    merge_requests(warehouse, request_df)


def score_as_deployed(
    trips: DataFrame, requests: DataFrame, model: str = FARE_MODEL
) -> DataFrame:
    """Score each trip with the version active at pickup time. Trips before the first version get null."""
    timeline = requests.filter(F.col("model_name") == model).select(
        "registration_id", "model_version", "registered_at", "weights"
    )
    joined_df = join_as_of(
        trips,
        timeline,
        fact_time=PICKUP,
        entry_time="registered_at",
        tie_break="registration_id",
    )
    prediction = F.when(
        F.col("registration_id").isNotNull(), predict_with_weights_column("weights")
    )
    return joined_df.withColumn(PREDICTED, prediction).drop("weights")


def retrain(
    warehouse: Warehouse, df: DataFrame, period: Period, model: str = FARE_MODEL
) -> DataFrame:
    """Fit a challenger on a period, evaluate it against the champion on all later rows, and register it.

    The champion is the version that was active when the period ended. The challenger is promoted
    only if its RMSE is strictly lower, or if there is no champion. Its version and registration date
    are derived from the period, so a rerun overwrites it. Returns one row per available contender.
    """
    cutoff = period.last + timedelta(days=1)
    versions, formulas = {}, {}
    if champion := get_active_request(
        warehouse, model, F.col("registered_at") < timestamp_ntz_literal(cutoff)
    ):
        versions["champion"] = champion["model_version"]
        formulas["champion"] = get_request_weights(champion)
    if challenger_weights := fit_weights(
        df.filter(period.contains(F.col("pickup_date")))
    ):
        versions["challenger"] = f"retrained_{cutoff:%Y_%m_%d}"
        formulas["challenger"] = challenger_weights

    ranked_scores = []
    if formulas:
        holdout_df = df.filter(F.col("pickup_date") >= F.lit(cutoff))
        scores = compare_formulas(
            holdout_df, "contender", formulas, ("row_count", "rmse", "mae")
        )
        ranked_scores = scores.orderBy("rmse", F.col("contender") != "champion").take(
            len(formulas)
        )
    result_df = create_small_dataframe(
        warehouse.spark,
        [
            (name, versions[name], *metrics, "archived" if rank else "active")
            for rank, (name, *metrics) in enumerate(ranked_scores)
        ],
        "contender string, model_version string, holdout_rows bigint, rmse double, mae double, "
        "model_status string",
    )
    if challenger_weights:
        (challenger_rank,) = (
            rank
            for rank, row in enumerate(ranked_scores)
            if row.contender == "challenger"
        )
        register_version(
            warehouse,
            versions["challenger"],
            challenger_weights,
            cutoff,
            f"Least-squares fit to {period.first} through {period.last}",
            rmse=ranked_scores[challenger_rank].rmse,
            mae=ranked_scores[challenger_rank].mae,
            activates=challenger_rank == 0,
            model=model,
        )
    return result_df
