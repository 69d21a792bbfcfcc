import hashlib

import numpy as np
import pytest

from cabstand.llm.fingerprints import apply_edits, compare_versions, fingerprints
from cabstand.operators.frames import create_small_dataframe
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, prose


def reference_fingerprint(text):
    total = np.zeros(512, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(512 + 32)
        total[:256] += np.frombuffer(digest[:512], "<u2")
        total[256:] += [
            1 if bit == "1" else -1 for bit in f"{int.from_bytes(digest[512:]):0256b}"
        ]
    return (total % 2**16).astype("<u2").tobytes()


def test_edge_case_fingerprints_equal_sum_of_paragraph_hashes(odd_docs):
    assert to_multiset(fingerprints(odd_docs)) == to_multiset(
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    lines = [f"line {n}" for n in range(5000)]
    texts = [
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb\nc\nc",
        "a b\nc",
        "\n".join(lines),
        "\n".join(reversed(lines)),
    ]
    actual = [
        fingerprint
        for _, fingerprint in sorted(
            fingerprints(documents(spark, enumerate(texts))).collect()
        )
    ]
    assert [actual.index(fingerprint) for fingerprint in actual] == [0, 0, 2, 3, 4, 4]


def test_apply_edits_updates_fingerprint_without_original_text(spark):
    edits = [
        (1, reference_fingerprint("a\nb\nb\nc"), "b\nc", "d"),
        (2, reference_fingerprint("a"), "a", None),
        (3, None, None, "new"),
    ]
    edits_df = create_small_dataframe(
        spark, edits, "doc_id long, fingerprint binary, deleted string, inserted string"
    )
    assert dict(apply_edits(edits_df).collect()) == {
        1: reference_fingerprint("a\nb\nd"),
        2: reference_fingerprint(""),
        3: reference_fingerprint("new"),
    }


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    original, unrelated = (prose(seed, 2000).split("\n") for seed in (1, 2))
    rows = [
        (n, "\n".join(original), "\n".join(original[:n] + unrelated[n:]))
        for n in range(0, 101, 10)
    ]
    rows += [(100, None, ""), (0, "something", None)]
    versions_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, new string"
    )
    actual = compare_versions(versions_df, ["new"]).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (n, reference_fingerprint(text), reference_fingerprint(new_text))
        for n, text, new_text in rows
    )
    for row in actual:
        assert row.new_likeness == pytest.approx(row.doc_id / 100, abs=0.15)
        assert (row.new_likeness == 1) == (row.doc_id == 100)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        fingerprints(no_docs).collect()
        == compare_versions(no_docs, ["lang"]).collect()
        == []
    )
