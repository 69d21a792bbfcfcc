from collections import Counter

import pytest

import corpus_pipeline
from cabstand.llm.boilerplate import strip_boilerplate
from cabstand.llm.queries import boilerplate_free_texts, read_documents
from cabstand.llm.urls import extract_host
from cabstand.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, run_sql_definition
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows


def reference_strip_boilerplate(rows, max_ratio, min_pages):
    def trim(line):
        return line.strip(" \t\x0b\x0c\r")

    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in set(map(trim, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if key[1] and n >= min_pages and n / pages_per_site[key[0]] > max_ratio
    }
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if (site, trim(line)) not in boilerplate
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_removes_line_only_from_sites_where_it_is_frequent(spark):
    shop_pages = [
        (n, f"Home\n\nitem {n}\n  Home\r" + "\nSale" * (n < 5), "shop")
        for n in range(10)
    ]
    news_pages = [
        (n, f"story {n}" + "\nHome" * (n < 110), "news") for n in range(100, 200)
    ]
    tiny_site_pages = [(n, "Home", "tiny") for n in (300, 301)]
    cleaned_df = strip_boilerplate(
        documents(spark, shop_pages + news_pages + tiny_site_pages), max_ratio=0.5
    )
    actual = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert (actual[0], actual[100], actual[300]) == (
        "\nitem 0\nSale",
        "story 100\nHome",
        "Home",
    )


def test_default_threshold_removes_lines_on_two_percent_of_pages_but_not_one_percent(
    spark, tmp_path
):
    bodies = {n: f"story {n}" + "\na quotation" * (n < 10) for n in range(1000)}
    pages = [
        (n, body + "\nContact us" * (n % 50 == 0), "news") for n, body in bodies.items()
    ]
    data_dir = str(tmp_path)
    documents(spark, pages).toPandas().to_parquet(tmp_path / "documents.parquet")

    query_df = boilerplate_free_texts(spark, data_dir)
    pipeline_df = corpus_pipeline.strip_boilerplate(
        spark, read_documents(spark, data_dir), data_dir
    )
    for actual in (query_df, pipeline_df):
        assert dict(actual.select("doc_id", "text").collect()) == bodies
    assert_same_rows(query_df, run_sql_definition("boilerplate_free_texts", data_dir))


def test_accepts_url_host_as_site_key(spark):
    pages = [
        (n, f"menu\npage {n}", f"https://{'Aa'[n % 2]}.example/{n}") for n in range(3)
    ]
    pages.append((3, "menu\npage 3", "https://b.example/"))
    actual = strip_boilerplate(
        documents(spark, pages), site=extract_host("source")
    ).orderBy("doc_id")
    assert [row.text for row in actual.collect()] == [
        "page 0",
        "page 1",
        "page 2",
        "menu\npage 3",
    ]


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_edge_case_rows_match_reference_and_preserve_other_columns(
    spark, configure, odd_docs, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    replicated_df = odd_docs.union(odd_docs).union(odd_docs.where("doc_id % 2 = 0"))
    actual = strip_boilerplate(replicated_df, max_ratio=0.1, count_as="kept")
    rows = make_edge_case_rows() * 2 + [
        row for row in make_edge_case_rows() if row[0] is not None and row[0] % 2 == 0
    ]
    assert to_multiset(actual.select("doc_id", "text", "kept")) == to_multiset(
        reference_strip_boilerplate(rows, 0.1, 3)
    )
    assert to_multiset(actual.drop("text", "kept")) == to_multiset(
        replicated_df.drop("text", "kept")
    )


def test_long_boilerplate_only_page_becomes_empty(spark):
    listing = "\n".join(f"entry {n}" for n in range(50_000))
    actual = strip_boilerplate(
        documents(spark, enumerate([listing, listing, f"own\n{listing}"]))
    )
    assert sorted(row.text for row in actual.collect()) == ["", "", "own"]


def test_empty_input_returns_no_rows(no_docs):
    assert strip_boilerplate(no_docs).collect() == []
