"""Test the demand job's reruns, failure recovery and feature table."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from cabstand.plans import demand_job, queries
from cabstand.plans.demand_job import HOURLY_DEMAND, ZONE_FEATURES
from cabstand.runlog import quality_log
from cabstand.runtime.sizing import TASK_LIMIT_SETTING
from cabstand.trips.cleaning import clean, aggregate_hourly_demand
from tests.comparing import assert_same_rows, run_sql_definition
from tests.made_up import to_arrow_table, make_df, write_trip_file, trip
from tests.stopping import stopped

AS_OF = date(2024, 1, 20)


def test_rerun_after_failure_leaves_no_partial_or_duplicate_rows(warehouse, tmp_path):
    def get_row_counts():
        counts = {
            row.dataset: row.row_count
            for row in demand_job.table_report(warehouse).collect()
        }
        return [counts[table.name] for table in demand_job.TABLES]

    january_trips = [trip(), trip(), trip(pulocationid=7, passenger_count=9)]
    write_trip_file(tmp_path, january_trips, "yellow_tripdata_2024-01.parquet")
    write_trip_file(tmp_path, [trip(pulocationid=8)], "yellow_tripdata_2023-12.parquet")
    demand_job.run(warehouse, str(tmp_path), as_of=AS_OF)
    assert get_row_counts() == [3, 2, 2, 2]
    failed_rules = (
        quality_log.summarize_rule_results(warehouse)
        .filter("failed_records > 0")
        .collect()
    )
    assert [(row.rule_name, row.failed_records) for row in failed_rules] == [
        ("valid_passengers", 1)
    ]

    write_trip_file(
        tmp_path, [trip("2024-02-01 10:00")], "yellow_tripdata_2024-02.parquet"
    )
    with stopped("before", "replace", HOURLY_DEMAND):
        demand_job.run(warehouse, str(tmp_path), as_of=AS_OF)
    assert get_row_counts() == [4, 3, 2, 2]
    demand_job.run(warehouse, str(tmp_path), as_of=AS_OF)
    assert get_row_counts() == [4, 3, 3, 2]
    assert {
        row.passed_records + row.failed_records
        for row in quality_log.summarize_rule_results(warehouse).collect()
    } == {3}


def test_deduplication_without_trip_id_is_order_independent(spark, tmp_path):
    records = [trip(fare_amount=12.0), trip(fare_amount=11.0), trip(fare_amount=13.0)]
    for name, ordered_records in {
        "forward": records,
        "backward": records[::-1],
    }.items():
        write_trip_file(
            tmp_path / name, to_arrow_table(ordered_records).drop_columns("trip_id")
        )
        assert (
            clean(spark.read.parquet(str(tmp_path / name))).first().fare_amount == 11.0
        )


def test_published_features_match_sql_definition(spark, data_dir):
    features_df = queries.demand_features(spark, data_dir)
    assert_same_rows(
        features_df.drop("created_at"),
        run_sql_definition("zone_demand_statistics", data_dir),
    )
    timestamps = {row.created_at for row in features_df.collect()}
    assert len(timestamps) <= 1
    assert None not in timestamps


def test_recent_demand_has_seven_day_lookback_and_no_upper_bound(spark, warehouse):
    date_by_zone = {1: "2024-01-12", 2: "2024-01-13", 3: "2031-01-01"}
    hourly_df = aggregate_hourly_demand(
        make_df(
            spark, [trip(day, pulocationid=zone) for zone, day in date_by_zone.items()]
        )
    )

    def get_recent_zones(as_of):
        features_df = demand_job.publish_features(warehouse, hourly_df, as_of)
        return {
            row.pickup_zone for row in features_df.collect() if row.demand_last_7d_max
        }

    assert get_recent_zones(AS_OF) == {2, 3}
    assert get_recent_zones(None) <= {3}
    assert (
        warehouse.read(ZONE_FEATURES)
        .filter(F.col("as_of") >= F.date_sub(F.current_date(), 1))
        .count()
        == 3
    )


def test_repeated_upsert_leaves_feature_values_unchanged(spark, warehouse):
    initial_trips = [trip("2024-01-10 10:00", pulocationid=zone) for zone in (1, 2)]
    new_trips = [
        trip(f"2024-01-19 10:0{minute}", pulocationid=zone)
        for zone in (2, 3)
        for minute in range(3)
    ]
    demand_job.publish_features(
        warehouse,
        aggregate_hourly_demand(make_df(spark, initial_trips)),
        date(2024, 1, 11),
    )

    def upsert_features():
        trips_df = clean(make_df(spark, initial_trips + new_trips))
        stored_df = demand_job.update_features(
            warehouse, trips_df, date(2024, 1, 15), as_of=AS_OF
        )
        zones = stored_df.orderBy("pickup_zone").collect()
        return [(zone.demand_mean, zone.as_of.day, zone.last_action) for zone in zones]

    assert upsert_features() == [
        (1.0, 11, "kept"),
        (2.0, 20, "updated"),
        (3.0, 20, "inserted"),
    ]
    assert upsert_features() == [
        (1.0, 11, "kept"),
        (2.0, 20, "updated"),
        (3.0, 20, "updated"),
    ]


def test_cleaning_scales_task_count_with_input_size(spark, configure, warehouse):
    configure(TASK_LIMIT_SETTING, 16_000)
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    records = [
        trip(datetime(2024, 1, 1) + timedelta(seconds=n * n % 999_983))
        for n in range(10_000)
    ]
    warehouse.replace(demand_job.RAW_YEAR_TRIPS, make_df(spark, records).coalesce(1))
    original_conf = spark.conf.getAll
    original_read = warehouse.read

    def read_with_partition_id(table):
        df = original_read(table)
        return (
            df.withColumn("read_by", F.spark_partition_id())
            if table == demand_job.RAW_YEAR_TRIPS
            else df
        )

    warehouse.read = read_with_partition_id
    stored_df = demand_job.store_clean_trips(warehouse)
    for task_col in (F.col("read_by"), F.input_file_name()):
        rows_per_task = [
            row_count for _, row_count in stored_df.groupBy(task_col).count().collect()
        ]
        assert sum(rows_per_task) == len(records)
        assert max(rows_per_task) < len(records) / 2
    assert spark.conf.getAll == original_conf
