import hashlib
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabstand.llm import bpe, queries
from cabstand.llm.merges import MergeTable
from cabstand.llm.ragged import lengths_to_offsets
from cabstand.operators.frames import create_small_dataframe
from tests.comparing import get_physical_plan
from tests.llm.corpus import to_multiset, make_edge_case_rows, get_tokenizer_path

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|start",
    "oftext|>",
    "Σ",
    "́",
]


@cache
def ours_and_theirs(name):
    return bpe.Vocabulary(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def reference_encode_decode(text, name):
    reference_tokenizer = ours_and_theirs(name)[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def reference_bpe_merge(symbols, rules):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(rules)
    }
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        (_, merged), pos = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_merge_table_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    rules = [
        (rng.randrange(token), rng.randrange(token), token)
        for token in range(2, 14)
        for _ in range(3)
    ]
    rng.shuffle(rules)
    sequences = [
        rng.choices((0, 1), k=length)
        for length in [*range(70), 128, 129, 256, 257, 700]
    ]
    flat_symbols = np.array([symbol for sequence in sequences for symbol in sequence])
    tokens, offsets = MergeTable(np.array(rules)).apply(
        flat_symbols, lengths_to_offsets(list(map(len, sequences)))
    )
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_bpe_merge(sequence, rules) for sequence in sequences]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    vocabulary = ours_and_theirs(name)[0]
    ids = vocabulary.encode(pa.array(texts), {})
    decoded = vocabulary.decode(ids).cast(pa.string())
    assert list(zip(ids.to_pylist(), decoded.to_pylist())) == [
        reference_encode_decode(text, name) for text in texts
    ]


def test_byte_level_round_trip_preserves_edge_case_texts(odd_docs):
    vocabulary = ours_and_theirs(BYTE_LEVEL)[0]
    actual = bpe.decode(
        bpe.encode(odd_docs, vocabulary), vocabulary, keep=["doc_id", "token_ids"]
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_encode_decode(text, BYTE_LEVEL)[0], text or "")
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_round_trip_matches_encode_then_decode_with_single_map_in_arrow(odd_docs):
    vocabulary = ours_and_theirs(WORD_LEVEL)[0]
    encoded_df = bpe.encode(odd_docs, vocabulary)
    actual = bpe.round_trip(odd_docs, vocabulary)
    assert get_physical_plan(actual).count("+- MapInArrow") == 1
    assert to_multiset(actual) == to_multiset(
        bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_texts_dir"])
def test_token_digests_match_tokenizers_library(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for row in queries.read_documents(spark, data_dir).collect():
        ids, decoded = reference_encode_decode(row.text, WORD_LEVEL)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        expected.append((row.doc_id, len(ids) // 4, *digests))
    assert to_multiset(queries.token_digests(spark, data_dir)) == to_multiset(expected)


def test_encodes_very_long_word():
    word = "".join(random.Random(1).choices("aaabcdeéhinost", k=100_000))
    (ids,) = ours_and_theirs(WORD_LEVEL)[0].encode(pa.array([word]), {}).to_pylist()
    assert ids == reference_encode_decode(word, WORD_LEVEL)[0]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    word_cache = {}
    for text in ("one two three four five", "five six", "one six seven"):
        (ids,) = (
            ours_and_theirs(WORD_LEVEL)[0]
            .encode(pa.array([text]), word_cache)
            .to_pylist()
        )
        assert ids == reference_encode_decode(text, WORD_LEVEL)[0]
    assert len(word_cache) == 4


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary, reference_tokenizer = ours_and_theirs(BYTE_LEVEL)
    ids = np.array(
        [
            *reference_tokenizer.encode("ok").ids,
            2**31,
            reference_tokenizer.encode("🦆").ids[0],
        ],
        "<u4",
    )
    encoded_df = create_small_dataframe(
        spark, [(1, ids.tobytes()), (2, None)], "doc_id long, token_ids binary"
    )
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == {1: "ok�", 2: ""}


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(WORD_LEVEL)).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(tmp_path / "tokenizer.json")


def test_empty_input_returns_no_rows(no_docs):
    vocabulary = ours_and_theirs(WORD_LEVEL)[0]
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
    assert bpe.round_trip(no_docs, vocabulary).collect() == []


def test_long_words_are_encoded_but_not_cached():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "short " + "漢字" * 500
    word_cache = {}
    (packed_ids,) = (
        bpe.Vocabulary(path).encode(pa.array([text]), word_cache).to_pylist()
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packed_ids, "<u4").tolist() == expected
    assert list(word_cache) == ["short"]
