import numpy as np
import pandas as pd
import pytest

from cabstand.demand import clusters, queries
from cabstand.trips.validation import valid_trips
from tests.comparing import to_pandas, run_sql_definition_as_pandas
from tests.made_up import make_df, trip


def cluster_results(spark, data_dir):
    """Return the cluster assignments and hourly trip counts, both ordered by zone."""
    trips = run_sql_definition_as_pandas("trip_features", data_dir)
    counts = pd.crosstab(trips.pulocationid, trips.pickup_hour)
    actual = to_pandas(
        queries.zone_demand_clusters(spark, data_dir).orderBy("pulocationid")
    )
    return actual, counts[counts.sum(axis=1) >= 50]


def test_assigns_each_zone_to_nearest_centroid(spark, filled_dir):
    actual, counts = cluster_results(spark, filled_dir)
    assert list(actual.pulocationid) == list(counts.index)
    assert list(actual.trip_count) == list(counts.sum(axis=1))
    assert list(actual.busiest_hour) == list(counts.idxmax(axis=1))
    assert list(actual.cluster_id.unique()) == [0, 1, 2, 3]

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [profiles[actual.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster_id]
    )
    assert list(actual.distance) == pytest.approx(distances.min(axis=1))


def test_clusters_explain_at_least_half_of_variance(spark, sample_dir):
    actual, counts = cluster_results(spark, sample_dir)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    assert (actual.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    ("hours", "expected"),
    [([], []), ([8, 8], [0, 0]), ([20, 8, 20, 8, 8, 3], [0, 1, 0, 1, 1, 2])],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, expected):
    records = [
        trip(f"2024-01-10 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    profiles = clusters.build_daily_profiles(
        valid_trips(make_df(spark, records)), min_trips=1
    )
    actual = clusters.cluster_zones(profiles).orderBy("pulocationid").collect()
    assert [row.cluster_id for row in actual] == expected
