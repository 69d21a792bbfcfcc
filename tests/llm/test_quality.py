import random
from collections import Counter

import pytest

from cabstand.llm import quality, queries
from cabstand.llm.quality import BASE_POLICY, RULE_BITS, CURRENT_POLICY, QualityPolicy
from cabstand.operators.frames import create_small_dataframe
from tests.comparing import to_pandas, get_physical_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_reference_per_row(odd_docs):
    actual = quality.compute_quality_metrics(odd_docs).select("doc_id", *METRIC_COLUMNS)
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(300)]
    actual = quality.compute_quality_metrics(documents(spark, enumerate(texts))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    )


def test_metric_equal_to_threshold_passes(spark):
    phrase = "first second third fourth fifth"
    expected = {
        prose(1, 10): True,
        prose(1, 9): False,
        f"{phrase} {prose(2, 40)} {phrase}": True,
        f"{phrase} {prose(2, 39)} {phrase}": False,
        prose(3, 20) + "##": True,
        prose(3, 20) + "###": False,
    }
    passing_texts = {
        row.text
        for row in quality.keep_good(documents(spark, enumerate(expected))).collect()
    }
    assert {text: text in passing_texts for text in expected} == expected


def test_filter_preserves_columns_without_python_udf_or_shuffle(odd_docs):
    filtered_df = quality.keep_good(odd_docs)
    expected_texts = {
        prose("twice", 60),
        prose("long", 30_000),
        prose("same id", 40),
        prose("nameless", 30),
    }
    assert filtered_df.schema == odd_docs.schema
    assert to_multiset(filtered_df) == to_multiset(
        row for row in odd_docs.collect() if row.text in expected_texts
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Exchange")
        if node in get_physical_plan(filtered_df)
    ]


def test_rule_ablations_and_policy_comparison_do_not_require_text(spark):
    few_words_bit = RULE_BITS["too_few_words"]
    symbols_bit = RULE_BITS["many_symbols"]
    short_lines_bit = RULE_BITS["short_lines"]
    few_letters_bit = RULE_BITS["few_letters"]
    rows = [
        (0, 100),
        (short_lines_bit, 50),
        (short_lines_bit | few_letters_bit, 40),
        (symbols_bit, 30),
        (symbols_bit | few_words_bit, 5),
        (few_words_bit, 2),
    ]
    metrics_df = create_small_dataframe(spark, rows, "failures long, n_words long")

    ablations = {
        row.rule: tuple(row[2:])
        for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations["many_symbols"] == (2, 1, 30, symbols_bit)
    assert ablations["short_lines"] == (2, 1, 40, short_lines_bit)
    assert ablations["few_letters"] == (1, 1, 40, short_lines_bit | few_letters_bit)
    assert ablations["repeated_lines"] == (0, 0, 0, None)
    assert to_multiset(
        quality.compare_policies(metrics_df, BASE_POLICY, CURRENT_POLICY).drop(
            "failures_seen"
        )
    ) == to_multiset([(True, True, 2, 150), (True, False, 2, 70), (False, False, 2, 7)])


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="mistyped"):
        QualityPolicy("v3", fatal=("mistyped",))


def test_current_policy_agrees_with_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_results = to_pandas(
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    )
    pass_rate = (
        labeled_results[~labeled_results.base_failed].groupby("quality").kept.mean()
    )
    assert pass_rate[1] > 0.99
    assert pass_rate[0] < 0.1


def test_empty_input_returns_no_rows(no_docs):
    assert (
        quality.keep_good(no_docs).collect()
        == quality.compute_rule_ablations(
            quality.compute_quality_metrics(no_docs)
        ).collect()
        == []
    )
