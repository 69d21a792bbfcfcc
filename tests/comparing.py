"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from cabstand.definitions import load_sql_definitions

INPUT_TABLES = (
    "taxi_trips",
    "legacy_trips",
    "run_events",
    "taxi_zones",
    "weather_readings",
    "model_versions",
    "documents",
    "pages",
)
SQL_DEFINITIONS = load_sql_definitions()


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            # Load the full table: Parquet statistics omit NaN, so filter pushdown would give wrong results.
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    return _get_connection(str(data_dir)).sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(SQL_DEFINITIONS[name], data_dir)


def run_sql_definition_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql_definition(name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def plans_run() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected within the block."""
    plans: list[str] = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("parquet", "insertInto"),
        ClassicDataFrame: ("checkpoint", "collect", "toArrow", "toLocalIterator"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the DataFrame's plan."""

    def iter_exchange_columns(node) -> Iterator[set[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(index))

    return list(iter_exchange_columns(df._jdf.queryExecution().executedPlan()))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        pc.cast(c, pa.float32()) for c in table.columns if pa.types.is_floating(c.type)
    ]
    keys = pa.table(
        {f"k{i}": column for i, column in enumerate(exact_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats use a small tolerance."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(
            ~equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        if len(mismatches):
            first_mismatch = [
                table.slice(mismatches[0], 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first:\ngot    {first_mismatch[0]}\nwanted {first_mismatch[1]}"
            )


def assert_quantile_within_rank_error(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    """Assert that a quantile estimate's rank is within ``rank_error``, a fraction of the number of values."""
    ordered = np.sort(values)
    rank_bounds = [
        math.floor((quantile - rank_error) * len(ordered)),
        math.ceil((quantile + rank_error) * len(ordered)) + 1,
    ]
    low, high = ordered[np.clip(rank_bounds, 1, len(ordered)) - 1]
    assert low <= estimate <= high
