"""All URLs, rules and blocklists in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from cabstand.llm import urls
from cabstand.llm.bloom import BlockedBloomFilter
from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import to_multiset, with_conflicting_columns


def run_url_filter(spark, pages, rules=(), blocked=(), **options):
    return urls.apply_url_rules(
        with_conflicting_columns(
            create_small_dataframe(spark, pages, "page_id long, url string")
        ),
        create_small_dataframe(spark, rules, "rule string, verdict string"),
        create_small_dataframe(spark, zip(blocked), "url string"),
        **options,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloomFilter(spark.range(20_000))
    matched_df = spark.range(120_000).filter(
        F.size(bloom_filter.sift(F.array("id"))) == 1
    )
    counts = dict(matched_df.groupBy(F.col("id") < 20_000).count().collect())
    assert counts[True] == 20_000
    assert 0 < counts[False] < 200


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("org/", "allow"),
        ("Example.org/es/", "block"),
        ("example.org/es/ok", "allow"),
    ] * 2
    rules += [("tie.example", "allow"), ("tie.example", "block")]
    rules += [(None, "block"), ("", "block"), ("net/", None)]
    long_host = "a." * 5000 + "org"
    long_path = "/" + "x" * 100_000
    expected = {
        "https://WWW.Example.org/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/es/okay": (
            "example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=http://b.org/": ("example.org", "", None, "allow"),
        "https://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
        "https://ÉCOLE.org/\n": ("École.org", "/\n", "org/", "allow"),
        "ftp://tie.example#top": ("tie.example", "", "tie.example", "block"),
        "https://listed.org/page": ("listed.org", "/page", "org/", "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [
        *enumerate(expected),
        *enumerate(expected),
        *((None, url) for url in expected),
    ]
    result_df = run_url_filter(
        spark, pages, rules, blocked=["https://listed.org/page", None, ""]
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_blocklist_matches_on_normalized_url(spark):
    expected = {
        "http://spam.example/win?a=1&b=2": "block",
        "HTTPS://me@WWW.Spam.example.:443/win/?b=2&utm_source=feed&a=1#now": "block",
        "http://spam.example/win?a=1": "allow",
        "http://spam.example/Win?a=1&b=2": "allow",
        "http://spam.example:8080/win?a=1&b=2": "allow",
        "http://m.spam.example/win?a=1&b=2": "allow",
    }
    result_df = run_url_filter(
        spark, list(enumerate(expected)), blocked=["https://spam.example/win?b=2&a=1"]
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    pages = [(n, f"https://site.example/{n}") for n in range(3000)]
    result_df = run_url_filter(
        spark, pages, blocked=[url for _, url in pages[::3]], max_filter_bytes=64
    )
    assert sorted(
        row.page_id for row in result_df.collect() if row.verdict == "block"
    ) == list(range(0, 3000, 3))


def test_bloom_filter_negatives_are_not_shuffled(spark):
    result_df = run_url_filter(
        spark, [(1, "http://a.example/"), (2, "http://b.org/")], [("org/", "block")]
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Union") < plan.index("Exchange hashpartitioning")


def test_allows_by_default_and_handles_empty_input(spark):
    assert to_multiset(
        run_url_filter(spark, [(1, "http://a.example/")])
    ) == to_multiset([(1, "a.example", "/", None, "allow")])
    assert run_url_filter(spark, [], [("org/", "block")]).collect() == []
