import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.ragged import Words
from cabstand.llm.rlz import IndexedBlock
from cabstand.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)


def find_duplicate_window_starts(rows, width):
    """Yield each row's words and the start positions of its windows that also occur under a smaller doc_id."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - width + 1):
            min_rank_by_window.setdefault(tuple(words[start : start + width]), rank)
    for rank, words in ranked_docs:
        starts = range(len(words) - width + 1)
        yield words, [
            start
            for start in starts
            if min_rank_by_window[tuple(words[start : start + width])] < rank
        ]


def assert_matches_brute_force(actual, rows, width):
    expected = []
    for row, (words, starts) in zip(
        rows, find_duplicate_window_starts(rows, width), strict=True
    ):
        removed_positions = frozenset(
            start + offset for start in starts for offset in range(width)
        )
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append(
            (
                row[0],
                len(words),
                len(removed_positions),
                removed_positions,
                cleaned_text,
            )
        )
    assert to_multiset(
        (
            *row[:3],
            frozenset(pos for span in row.spans for pos in range(*span)),
            row.text,
        )
        for row in actual.collect()
    ) == to_multiset(expected)


def make_block(rows, width):
    ranks, texts = zip(*rows, strict=True)
    return IndexedBlock(Words.of(pa.array(texts, pa.string())), np.array(ranks), width)


def test_rlz_factor_extends_to_longest_match():
    starts, ends = make_block([(2, "x a b c d e y"), (1, "a b c d e f")], 3).factors()
    assert (starts.tolist(), ends.tolist()) == ([1], [6])


def test_detects_repeated_window_across_factor_boundary():
    block = make_block([(3, "a b c d e"), (1, "a b c d"), (2, "c d e")], 3)
    assert [positions.tolist() for positions in block.factors()] == [[0], [4]]
    assert np.flatnonzero(block.repeated_windows()).tolist() == [0, 1, 2]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", max_size=40).map(" ".join)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 6),
)
def test_block_repeated_windows_match_brute_force(rows, width):
    block = make_block(rows, width)
    masks_per_doc = np.split(block.repeated_windows(), block.words.bounds[1:-1])
    expected = [starts for _, starts in find_duplicate_window_starts(rows, width)]
    assert [np.flatnonzero(mask).tolist() for mask in masks_per_doc] == expected


def test_removes_13_word_match_but_keeps_12_word_match(spark):
    passage = prose("passage", 13)
    twelve_word_prefix = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"{passage} and {passage}"),
        (2, f"before\t{passage}\n\nafter"),
        (3, f"{twelve_word_prefix} otherwise"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in actual] == [0, 13, 0]
    assert (actual[1].text, actual[1].spans) == ("before after", [(1, 14)])


@pytest.mark.parametrize(
    ("width", "anchor", "block_passages"), [(13, 5, 4096), (6, 2, 40)]
)
def test_overlapping_texts_with_frequent_passage_match_brute_force(
    spark, configure, width, anchor, block_passages
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    rng = random.Random(width)
    frequent_passage = prose("hot", 55)

    def make_filler():
        return " ".join(rng.choices("abc", weights=(6, 2, 1), k=rng.randrange(30)))

    texts = [
        f"{make_filler()} {frequent_passage if n % 3 == 0 else ''} {make_filler()}"
        for n in range(240)
    ]
    rows = list(
        zip(rng.sample(range(-500, 500), 300), texts + texts[:3] * 20, strict=True)
    )
    actual = remove_repeated_passages(
        documents(spark, rows), width, anchor, block_passages
    )
    assert_matches_brute_force(actual, rows, width)


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_matches_brute_force(
        remove_repeated_passages(odd_docs), make_edge_case_rows(), 13
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
