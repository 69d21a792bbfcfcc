"""Tests that each query with a SQL definition exactly matches the result of running that SQL in DuckDB."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabstand.plans import marts
from cabstand.queries import get_all_queries, get_topic_queries
from tests.comparing import (
    SQL_DEFINITIONS,
    assert_same_rows,
    run_sql_definition,
    plans_run,
)

QUERIES = get_all_queries()
STEP_QUERIES = get_topic_queries("steps")
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_DEFINITIONS]
# Physical operators that scale poorly: Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, query_name, data_dir):
    with plans_run() as plans:
        assert_same_rows(
            QUERIES[query_name](spark, data_dir),
            run_sql_definition(query_name, data_dir),
        )
    assert not {
        node for plan in plans for node in UNSCALABLE_OPERATORS if node in plan
    }, "a plan does not scale"


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.crossJoin(df.sparkSession.range(1)),
        lambda df: df.withColumn(
            "fare_amount", F.udf(lambda fare: fare, "double")("fare_amount")
        ),
    ],
    ids=["cross join", "row-wise Python"],
)
def test_detects_unscalable_plan_upstream_of_materialized_table(
    spark, monkeypatch, awkward_dir, spoil
):
    unscalable_mart = replace(
        marts.ROUTES, aggregate=lambda df: marts.by_route(spoil(df))
    )
    monkeypatch.setattr(marts, "ROUTES", unscalable_mart)
    with pytest.raises(AssertionError, match="a plan does not scale"):
        check(spark, "location_pair_metrics", awkward_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in STEP_QUERIES]
)
def test_query_matches_sql_definition(spark, request, name, folder):
    check(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name in STEP_QUERIES]
)
def test_step_query_matches_sql_definition(spark, name, awkward_dir):
    check(spark, name, awkward_dir)


def test_docs_list_every_query_with_its_docstring():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ] == []
