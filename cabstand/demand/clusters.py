"""Cluster zones by their daily demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.aggregates import sum_if
from cabstand.functions.clock import HOURS_PER_DAY
from cabstand.runtime.scratch import materialize
from cabstand.runtime.session import run_concurrently

_HOURS = range(HOURS_PER_DAY)


def build_daily_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Compute the share of pickups in each hour of the day for zones with at least ``min_trips`` trips."""
    counts = F.col("counts")
    total = F.col("trip_count")
    return (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", "pickup_hour")
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"),
            F.array(
                *(sum_if(F.col("pickup_hour") == h, F.col("count")) for h in _HOURS)
            ).alias("counts"),
        )
        .filter(total >= min_trips)
        .select(
            "pulocationid",
            total,
            (F.array_position(counts, F.array_max(counts)) - 1)
            .cast("int")
            .alias("busiest_hour"),
            F.transform(counts, lambda count: count / total).alias("profile"),
        )
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    """Add each zone's cluster as ``group``, using the best of ``restarts`` k-means runs to convergence."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("group", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0,
            maxIter=300,
            initSteps=3,
            predictionCol="group",
        )
        return kmeans.fit(features)

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - non_empty_clusters, model.summary.trainingCost

    fit_tasks = [lambda seed=seed: fit(seed) for seed in range(restarts)]
    return min(
        run_concurrently(profiles.sparkSession, fit_tasks), key=get_ranking_key
    ).transform(features)


def cluster_zones(
    profiles: DataFrame, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster the output of :func:`build_daily_profiles` and add each zone's distance to its centroid.

    Clusters are numbered in order of their lowest zone ID, so the numbering does not depend on
    k-means initialization.
    """
    clustered = _assign_clusters(
        materialize(profiles.sortWithinPartitions("pulocationid")),
        num_clusters,
        restarts,
    )
    centroids = (
        clustered.groupBy("group")
        .agg(
            F.min("pulocationid").alias("lowest_zone"),
            F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
                "centre"
            ),
        )
        .withColumn(
            "cluster_id", F.row_number().over(Window.orderBy("lowest_zone")) - 1
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "group").select(
        "pulocationid",
        "trip_count",
        "busiest_hour",
        "cluster_id",
        distance.alias("distance"),
    )
