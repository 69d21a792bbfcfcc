"""Test that the fare and demand jobs avoid unnecessary per-trip overhead."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from cabstand.functions.encoding import exact_cast
from cabstand.functions.trips import PICKUP
from cabstand.models.dataset import model_rows
from cabstand.models.scoring import prediction_sample
from cabstand.operators.frames import create_small_dataframe
from cabstand.plans import demand_job, fare_job
from cabstand.runtime.sizing import TASK_LIMIT_SETTING
from cabstand.sources.layouts import read_matching
from cabstand.trips.validation import valid_trips
from tests.comparing import get_physical_plan
from tests.made_up import to_arrow_table, make_df, write_trip_file, trip
from tests.stopping import get_warehouse_path


def trips(count):
    return [
        trip(datetime(2024, 1, 1) + timedelta(hours=n), pulocationid=n)
        for n in range(count)
    ]


def read_parquet_column_metadata(warehouse, table):
    row_group = pq.read_metadata(
        next((get_warehouse_path(warehouse) / table.name).rglob("*.parquet"))
    ).row_group(0)
    return {
        column.path_in_schema: column
        for column in map(row_group.column, range(row_group.num_columns))
    }


def test_ids_and_timestamps_use_delta_encoding_with_min_max_stats(warehouse, tmp_path):
    write_trip_file(tmp_path, trips(3))
    fare_job.ingest(warehouse, str(tmp_path))
    fare_job.validate(warehouse)
    for table in (fare_job.RAW_TRIPS, fare_job.VALID_TRIPS):
        columns = read_parquet_column_metadata(warehouse, table)
        for name in ("trip_id", PICKUP):
            assert "DELTA_BINARY_PACKED" in columns[name].encodings
            assert columns[name].statistics.has_min_max
        assert not columns["source_file"].is_stats_set
        assert (
            warehouse.read(table).filter("fare_amount > 0 AND source_file > ''").count()
            == 3
        )


def test_session_config_overrides_default_parquet_encoding(
    configure, warehouse, tmp_path
):
    configure("parquet.writer.version", "v1")
    configure("parquet.column.statistics.enabled", "true")
    write_trip_file(tmp_path, trips(3))
    fare_job.ingest(warehouse, str(tmp_path))
    columns = read_parquet_column_metadata(warehouse, fare_job.RAW_TRIPS)
    assert "DELTA_BINARY_PACKED" not in columns["trip_id"].encodings
    assert columns["source_file"].statistics.has_min_max


def test_train_test_split_does_not_buffer_rows_in_memory(spark, warehouse, tmp_path):
    write_trip_file(tmp_path, trips(50))
    fare_job.ingest(warehouse, str(tmp_path))
    fare_job.validate(warehouse)
    original_conf = spark.conf.getAll
    original_append_stream = warehouse.append_stream
    streaming_queries = []

    def capture_query(*args, **kwargs):
        assert spark.conf.getAll == original_conf
        streaming_queries.append(original_append_stream(*args, **kwargs))
        return streaming_queries[-1]

    warehouse.append_stream = capture_query
    assert fare_job.append_model_rows(warehouse) == 50
    assert {
        row.is_training for row in warehouse.read(fare_job.MODEL_ROWS).collect()
    } == {False, True}

    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(streaming_queries[0].runId)
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert {stage.peakExecutionMemory() for stage in stages} == {0}


@pytest.mark.parametrize(
    ("limit", "tasks_per_core"), [(1000, 4), (10**9, 1)], ids=["large", "small"]
)
def test_only_large_loads_use_multiple_tasks_per_core(
    spark, configure, warehouse, tmp_path, limit, tasks_per_core
):
    configure(TASK_LIMIT_SETTING, limit)
    cores = spark.sparkContext.defaultParallelism
    records = trips(1)
    original_conf = spark.conf.getAll
    for file_index in range(4 * cores):
        write_trip_file(tmp_path, records, f"{file_index}.parquet")
    assert fare_job.ingest(warehouse, str(tmp_path)) == 4 * cores
    assert (
        demand_job.load_files(warehouse, str(tmp_path), "*.parquet").count()
        == 4 * cores
    )
    for table in (fare_job.RAW_TRIPS, demand_job.RAW_YEAR_TRIPS):
        assert len(warehouse.read(table).inputFiles()) == tasks_per_core * cores
    assert spark.conf.getAll == original_conf


def test_prediction_sample_avoids_global_sort(spark, warehouse):
    records = trips(20)
    stored_df = warehouse.replace(
        fare_job.MODEL_ROWS, model_rows(valid_trips(make_df(spark, records)))
    )
    sample_df = prediction_sample(stored_df, 5)
    assert "rangepartitioning" not in get_physical_plan(sample_df)
    assert (
        sorted(row.trip_id for row in sample_df.collect())
        == sorted(row["trip_id"] for row in records)[:5]
    )


@pytest.mark.parametrize(
    ("source", "target", "fit", "unfit"),
    [
        (
            LongType(),
            IntegerType(),
            [-(2**31), 2**31 - 1],
            [-(2**63), -(2**31) - 1, 2**31, None],
        ),
        (
            DoubleType(),
            LongType(),
            [-(2.0**63), 2.0**63 - 1024],
            [2.0**63, 0.5, math.nan, -math.inf],
        ),
    ],
)
def test_exact_cast_keeps_boundary_values_and_nulls_lossy_casts(
    spark, source, target, fit, unfit
):
    df = create_small_dataframe(
        spark, [[value] for value in fit + unfit], f"value {source.simpleString()}"
    )
    converted = df.select(exact_cast(F.col("value"), source, target)).collect()
    assert [value for (value,) in converted] == fit + [None] * len(unfit)


def test_first_file_determines_new_column_type_when_schemas_alternate(spark, tmp_path):
    for file_index in range(20):
        seats = pa.array([file_index], pa.float64() if file_index % 2 else pa.int32())
        write_trip_file(
            tmp_path,
            to_arrow_table(trips(1)).append_column("seats", seats),
            f"{file_index:02d}.parquet",
        )
    df = read_matching(spark, str(tmp_path), "*.parquet")
    assert df.schema["seats"].dataType == IntegerType()
    assert sorted(row.seats for row in df.collect()) == list(range(20))
