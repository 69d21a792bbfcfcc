import pytest

from tests.llm import corpus


@pytest.fixture
def odd_docs(spark):
    """Return all edge-case rows, with extra columns whose names conflict with the operators' own columns."""
    return corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def odd_texts_dir(spark, tmp_path_factory) -> str:
    """Return a data directory containing the edge-case texts, each with a unique doc_id."""
    output_dir = tmp_path_factory.mktemp("odd-texts")
    docs = corpus.documents(
        spark, corpus.make_edge_case_rows()[: len(corpus.EDGE_CASE_TEXTS)]
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)
