"""Small synthetic tables for tests. No row describes a real trip, job or model."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.models.formula import TERMS

NAN, INF = float("nan"), float("inf")
_TIME = pa.timestamp("us")
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE, _TEXT = pa.float64(), pa.string()

_TRIP_FIELDS = {
    "trip_id": _LONG,
    "vendorid": _INT,
    "tpep_pickup_datetime": _TIME,
    "tpep_dropoff_datetime": _TIME,
    "passenger_count": _LONG,
    "trip_distance": _DOUBLE,
    "ratecodeid": _LONG,
    "store_and_fwd_flag": _TEXT,
    "pulocationid": _INT,
    "dolocationid": _INT,
    "payment_type": _LONG,
    "fare_amount": _DOUBLE,
    "extra": _DOUBLE,
    "tip_amount": _DOUBLE,
    "tolls_amount": _DOUBLE,
    "congestion_surcharge": _DOUBLE,
    "airport_fee": _DOUBLE,
    "total_amount": _DOUBLE,
    "source_file": _TEXT,
    "arrived_at": _TIME,
}
_LEGACY_TRIP_FIELDS = {
    **{
        name: dtype
        for name, dtype in _TRIP_FIELDS.items()
        if name not in ("congestion_surcharge", "airport_fee")
    },
    **dict.fromkeys(("vendorid", "pulocationid", "dolocationid"), _LONG),
    **dict.fromkeys(("passenger_count", "ratecodeid", "surcharge"), _DOUBLE),
    "payment_type": _INT,
}
SCHEMAS = {
    "taxi_trips": pa.schema(_TRIP_FIELDS),
    "legacy_trips": pa.schema(_LEGACY_TRIP_FIELDS),
    "run_events": pa.schema(
        {
            **dict.fromkeys(("event_id", "job_id", "update_id"), _LONG),
            "event_time": _TIME,
            **dict.fromkeys(
                ("event_type", "severity", "flow_name", "message", "details"), _TEXT
            ),
        }
    ),
    "taxi_zones": pa.schema(
        {"locationid": _LONG, "borough": _TEXT, "zone_name": _TEXT}
    ),
    "weather_readings": pa.schema(
        {
            "reading_id": _LONG,
            "observed_at": _TIME,
            "temperature_c": _DOUBLE,
            "precipitation_mm": _DOUBLE,
        }
    ),
    "model_versions": pa.schema(
        {
            "registration_id": _LONG,
            "model_name": _TEXT,
            "model_version": _TEXT,
            "registered_at": _TIME,
            "weights": pa.struct(dict.fromkeys(TERMS, _DOUBLE)),
            "description": _TEXT,
        }
    ),
}

_ids = count(1)


def trip(
    pickup: str | datetime = "2024-01-10 10:00", minutes: float = 10, **changes
) -> dict:
    """Build a trip record with an auto-incrementing ``trip_id``, overriding defaults with ``changes``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "trip_id": next(_ids),
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 3.0,
        "ratecodeid": 1,
        "pulocationid": 161,
        "dolocationid": 236,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 15.0,
        "source_file": "yellow_tripdata_2024-01.parquet",
        "arrived_at": start + timedelta(days=1),
        **changes,
    }


def to_arrow_table(rows: list[dict], table_name: str = "taxi_trips") -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[table_name])


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "taxi_trips"
) -> DataFrame:
    schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(to_arrow_table(rows, table_name), schema)


def write_trip_file(
    folder: Path, rows: list[dict] | pa.Table, file_name: str | None = None
) -> None:
    """Atomically write a Parquet file of trips to ``folder``."""
    folder.mkdir(exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow_table(rows)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(table, folder / ".landing")
    (folder / ".landing").rename(folder / (file_name or f"load-{next(_ids)}.parquet"))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_edge_case_trips(rng: random.Random, num_trips: int) -> list[dict]:
    """Generate trips with few zones and rounded times to force key collisions and boundary values."""
    edge_case_times = [
        datetime(1969, 12, 31, 23, 50, 0, 500_000),
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 17, 23, 59, 59, 999_999),
        datetime(2031, 5, 4),
        datetime(1, 2, 3, 4, 5, 6, 7),
        datetime(1582, 10, 10),
        datetime(9999, 10, 1),
    ]
    edge_case_values = {
        "vendorid": [None, -1],
        "tpep_pickup_datetime": [None],
        "tpep_dropoff_datetime": [None],
        "passenger_count": [None, -1, 0, 6, 7, 8, 9, 2**62, 2**62 + 1],
        "trip_distance": [
            None,
            NAN,
            INF,
            -1.0,
            -0.0,
            0.0,
            0.1,
            2.0,
            10.0,
            99.99,
            100.0,
        ],
        "ratecodeid": [None, 2, 5, 99, -(2**63)],
        "pulocationid": [None, 0, 999, -(2**31), 2**31 - 1],
        "dolocationid": [None, 0, -1, 2**31 - 1],
        "payment_type": [None, 0, 3, 6, 2**63 - 1],
        "fare_amount": [None, NAN, INF, 0.0, -5.0, 0.005, 10.125, 499.99, 500.0, 1e18],
        "tip_amount": [None, NAN, -0.01, 5.0, 100.0],
        "total_amount": [None, NAN, -INF, 0.0, -7.0, 500.0, 1000.0],
        "source_file": [
            "",
            "_hidden/../file: é.parquet",
            "Yellow_tripdata_2024-01.parquet",
            "yellowXtripdata_2024-01.parquet",
            "yellow_tripdata_2024-01.parquet ",
            "yellow_tripdata_2024-01.parquet\n",
            "yellow_tripdata_2024-.parquet",
            "yellow_tripdata_2024-[a]/{b}:é\n%.parquet",
            f"yellow_tripdata_2024-{'x' * 300}.parquet",
        ],
    }
    days = [datetime(2023, 12, 28) + timedelta(days=day) for day in range(0, 84, 7)]
    days += [
        datetime(2024, 1, 1),
        datetime(2024, 1, 31),
        datetime(2024, 3, 1),
        datetime(2024, 3, 11),
    ]
    zones = [161, 161, 161, 161, 236, 236, 132, 138, 7, 8]
    trips = []
    for _ in range(num_trips):
        pickup = rng.choice(days) + timedelta(
            minutes=rng.choice([rng.randrange(0, 1440, 15), rng.randrange(1080, 1140)]),
            microseconds=rng.choice([0, 0, 0, 0, 1, 999_999]),
        )
        pickup = rng.choice(edge_case_times) if rng.random() < 0.03 else pickup
        minutes = rng.choice([-5, 0, 1e-4, 180, 5000, *range(5, 180, 5), *[15] * 20])
        miles = rng.randrange(1, 60) / 4
        record = trip(
            pickup,
            minutes,
            vendorid=rng.choice([1, 2]),
            passenger_count=rng.randint(1, 4),
            trip_distance=miles,
            pulocationid=rng.choice(zones),
            dolocationid=rng.choice(zones),
            payment_type=rng.choice([1, 1, 2]),
            fare_amount=3 + 2.5 * miles,
            tip_amount=miles * rng.random(),
            total_amount=3 + 2.5 * miles + abs(minutes) / 2 + rng.randrange(0, 30) / 2,
            arrived_at=max(pickup, days[0])
            + timedelta(days=rng.choice([-1, 0, 1, 1, 1, 2, 3, 30])),
        )
        for name, values in edge_case_values.items():
            if rng.random() < 0.04:
                record[name] = rng.choice(values)
        trips += [record] * rng.choice([1] * 20 + [2, 3])
    return rng.sample(trips, len(trips))


def _make_edge_case_legacy_trips(rng: random.Random) -> list[dict]:
    counts = [None, 1.0, -0.0, 1.5, NAN, INF, -INF, 2.0**63, -(2.0**63), 2.0**62, 1e300]
    ids = [None, 161, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
    return [
        trip(
            surcharge=0.5,
            **{name: rng.choice(counts) for name in ("passenger_count", "ratecodeid")},
            **{
                name: rng.choice(ids)
                for name in ("vendorid", "pulocationid", "dolocationid")
            },
        )
        for _ in range(200)
    ]


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    """Events with tied times and cyclic definitions. Some details are corrupted on purpose."""
    flows = [
        None,
        "",
        "_x",
        "gold",
        "Gold_a",
        *(f"silver_{letter}" for letter in "abcdefghijkl"),
    ]
    counts = [0, 0, 3, 40, -2, None, "7", 1.0, 2.5, True, [1], {"n": 1}, 10**20]
    malformed_expectations = [None, 5, {}, {"name": None}, {"name": "fare"}]

    def make_details(event_type: str) -> str | None:
        fields = {
            "state": rng.choice(
                ["RUNNING", "COMPLETED", "FAILED", "FAILED", "CANCELED", "failed"]
            ),
            "num_output_rows": rng.choice(counts),
            "status": rng.choice(["STARTING", "COMPLETED", "RUNNING", None]),
            "dropped_records": rng.choice(counts),
            "nested": {"status": "STARTING", "state": "FAILED"},
            "input_datasets": rng.choice(
                [None, "gold", [], *[rng.choices(flows, k=2)] * 6]
            ),
            "expectations": [
                rng.choice(malformed_expectations),
                {
                    "name": rng.choice(["fare", "Fare"]),
                    "passed_records": rng.choice(counts),
                    "failed_records": rng.choice(counts),
                },
            ]
            * rng.randint(0, 2),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )
        malformed = [
            None,
            "",
            text[:-1],
            text[:40],
            text + "x",
            text * 2,
            f"[{text}]",
            text.replace('"', "'"),
        ]
        malformed.append(text + ',"x":1')
        return rng.choice(malformed) if rng.random() < 0.15 else text

    event_types = ["flow_progress"] * 4 + [
        "update_progress",
        "flow_definition",
        "Flow_progress ",
        "user_action",
    ]
    events = []
    for event_id in rng.sample(range(10_000), 1500):
        event_type = rng.choice(event_types)
        since_midnight = timedelta(
            minutes=30 * rng.randrange(60), microseconds=rng.choice([0, 0, 7])
        )
        event = {
            "event_id": event_id,
            "job_id": rng.choice([1, 1, 1, 2, 3]),
            "update_id": rng.choice([None, *range(25)]),
            "event_time": datetime(2024, 3, 10) + since_midnight,
            "event_type": event_type,
            "flow_name": rng.choice(flows),
            "details": make_details(event_type),
        }
        events += [event] * rng.choice([1] * 9 + [2])
    return events


def make_edge_case_tables(
    seed: int = 0, num_trips: int = 4000
) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, NaNs, extreme values, ties and duplicates."""
    rng = random.Random(seed)
    trips = _make_edge_case_trips(rng, num_trips)
    pickup_times = [
        row["tpep_pickup_datetime"] for row in trips if row["tpep_pickup_datetime"]
    ]
    request_times = rng.sample(pickup_times, 12)

    def make_weights() -> dict | None:
        return {term: rng.choice([None, 0.5, 2.0, rng.random()]) for term in TERMS}

    return {
        "taxi_trips": trips,
        "legacy_trips": _make_edge_case_legacy_trips(rng),
        "run_events": _make_edge_case_events(rng),
        "taxi_zones": [
            {"locationid": zone, "borough": borough, "zone_name": name}
            for zone, borough, name in [
                (161, "Centre", "Café Square"),
                (236, "centre", "Café Square"),
                (132, None, "Airfield"),
                (7, "Centre", None),
                (2**32 + 8, "Nowhere", "Too wide for a trip"),
            ]
        ],
        "weather_readings": [
            {
                "reading_id": reading_id,
                "observed_at": rng.choice(pickup_times),
                "precipitation_mm": rng.choice([None, NAN, -1.0, 0.0, 0.0, 1.0, 2.5]),
            }
            for reading_id in range(200)
        ],
        "model_versions": [
            {
                "registration_id": registration_id,
                "model_name": rng.choice(
                    ["taxi_fare_prediction_model"] * 3 + ["Other", "other "]
                ),
                "model_version": f"v0.{rng.randrange(20)}",
                "registered_at": rng.choice(request_times),
                "weights": rng.choice(
                    [None, make_weights(), make_weights(), make_weights()]
                ),
                "description": rng.choice([None, "Made up"]),
            }
            for registration_id in range(50)
        ],
    }
