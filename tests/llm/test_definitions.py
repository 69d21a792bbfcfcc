"""Check that corpus queries with a SQL definition exactly match the result of running that SQL in DuckDB."""

import pytest

from cabstand.llm import queries
from tests.comparing import assert_same_rows, run_sql_definition


@pytest.mark.parametrize("folder", ["sample_dir", "odd_texts_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.boilerplate_free_texts,
        queries.repeated_passages,
    ],
)
def test_query_matches_sql_definition(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        query(spark, data_dir), run_sql_definition(query.__name__, data_dir)
    )
