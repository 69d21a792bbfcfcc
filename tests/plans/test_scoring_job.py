from datetime import datetime

from pyspark.sql import functions as F

from cabstand.models import registry
from cabstand.plans import fare_job, scoring_job
from tests.made_up import make_df, write_trip_file, trip


def test_trips_are_rescored_only_after_full_refresh(spark, warehouse, tmp_path):
    def register_model(version, intercept, activates=True):
        request = {
            "registration_id": version,
            "model_name": registry.FARE_MODEL,
            "model_version": f"v{version}",
            "registered_at": datetime(2024, 1, version),
            "weights": {"intercept": intercept},
        }
        requests_df = make_df(spark, [request], "model_versions").withColumn(
            "activates", F.lit(activates)
        )
        registry.merge_requests(warehouse, requests_df)

    def run_and_collect_predictions():
        fare_job.ingest(warehouse, str(tmp_path))
        fare_job.validate(warehouse)
        scoring_job.run(warehouse)
        scored_rows = (
            warehouse.read(scoring_job.SCORED_TRIPS).orderBy("trip_id").collect()
        )
        return [row.predicted_total_amount for row in scored_rows]

    register_model(1, 10.0)
    write_trip_file(tmp_path, [trip("2023-12-31"), trip("2024-01-10")])
    assert run_and_collect_predictions() == [None, 10]

    register_model(2, 20.0)
    register_model(3, 30.0, activates=False)
    write_trip_file(tmp_path, [trip("2024-01-11")])
    assert run_and_collect_predictions() == [None, 10, 20]

    fare_job.reset_trip_tables(warehouse)
    assert run_and_collect_predictions() == [None, 20, 20]
