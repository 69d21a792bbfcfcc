"""Document fingerprinting with a homomorphic multiset hash.

Each paragraph (non-empty line) is hashed to a wide vector of 16-bit lanes. A text's fingerprint is the
sum of its paragraph vectors modulo 2^16. Addition is commutative, so the fingerprint is independent of
paragraph order. A stored fingerprint can also be updated incrementally, without the rest of the text,
by subtracting deleted paragraphs and adding inserted ones.

The first lanes hold uniform values that distinguish different texts. The remaining lanes hold +1 or -1,
so their sums form a random projection of the paragraph counts, which is used to estimate similarity.

All three operators are narrow transformations. Null or empty text has no paragraphs and an all-zero
fingerprint. There is no limit on text length. Rows are processed independently, so duplicate rows and
null ids are preserved. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cabstand.functions.text import quoted
from cabstand.llm import ragged
from cabstand.llm.batches import derive

LANE_DTYPE = np.dtype("<u2")
_PARAGRAPH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultisetHash:
    """A multiset hash with configurable lane counts. Use 1,024 ``uniform_lanes`` to resist collision attacks."""

    uniform_lanes: int = 256
    sign_lanes: int = 256

    @property
    def lanes(self) -> int:
        return self.uniform_lanes + self.sign_lanes

    def sums(self, multisets: Sequence[Counter[bytes]]) -> np.ndarray:
        """Compute one fingerprint vector per multiset of paragraphs."""
        totals = np.zeros((len(multisets), self.lanes), LANE_DTYPE)
        sign_offset = self.uniform_lanes * LANE_DTYPE.itemsize
        n_bytes = sign_offset + (self.sign_lanes + 7) // 8
        for total, counts in zip(totals, multisets, strict=True):
            for paragraphs in batched(counts, _PARAGRAPH_BATCH_SIZE):
                digests = b"".join(
                    [
                        hashlib.shake_128(paragraph).digest(n_bytes)
                        for paragraph in paragraphs
                    ]
                )
                table = np.frombuffer(digests, np.uint8).reshape(-1, n_bytes)
                signs = (
                    2
                    * np.unpackbits(
                        table[:, sign_offset:], axis=1, count=self.sign_lanes
                    ).astype(LANE_DTYPE)
                    - 1
                )
                batch_counts = np.array(
                    [counts[paragraph] for paragraph in paragraphs]
                ).astype(LANE_DTYPE)
                total += np.einsum(
                    "p,pl->l",
                    batch_counts,
                    np.hstack([table[:, :sign_offset].view(LANE_DTYPE), signs]),
                )
        return totals

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the paragraph overlap (Dice coefficient) for each pair of vectors.

        The result is 1 if and only if the vectors are equal. The error is at most about ``1 / sqrt(sign_lanes)``.
        """
        a, b = (
            vectors[:, self.uniform_lanes :].astype(np.int16).astype(float)
            for vectors in (left, right)
        )
        similarity = (
            2 * (a * b).sum(axis=1) / np.maximum((a * a + b * b).sum(axis=1), 1)
        )
        return np.where(
            (left == right).all(axis=1), 1.0, np.clip(similarity, 0, np.nextafter(1, 0))
        )


DEFAULT_HASH = MultisetHash()


def fingerprints(docs: DataFrame, hasher: MultisetHash = DEFAULT_HASH) -> DataFrame:
    """Return each row's ``doc_id`` and the binary ``fingerprint`` of its text."""

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        return [_pack_vectors(hasher.sums(_count_paragraphs(texts)))]

    return derive(docs, ["doc_id"], ["text"], hash_texts, "fingerprint binary")


def apply_edits(edits: DataFrame, hasher: MultisetHash = DEFAULT_HASH) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, updated for ``deleted`` and ``inserted`` paragraphs.

    A null fingerprint is treated as the fingerprint of empty text.
    """

    def update_fingerprints(
        stored: pa.Array, deleted: pa.Array, inserted: pa.Array
    ) -> list[pa.Array]:
        data, _ = ragged.from_arrow(
            stored.fill_null(bytes(hasher.lanes * LANE_DTYPE.itemsize))
        )
        before = data.view(LANE_DTYPE).reshape(len(stored), hasher.lanes)
        return [
            _pack_vectors(
                before
                - hasher.sums(_count_paragraphs(deleted))
                + hasher.sums(_count_paragraphs(inserted))
            )
        ]

    return derive(
        edits,
        ["doc_id"],
        ["fingerprint", "deleted", "inserted"],
        update_fingerprints,
        "fingerprint binary",
    )


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    keep: Sequence[Column | str] = ("doc_id",),
    hasher: MultisetHash = DEFAULT_HASH,
) -> DataFrame:
    """Compare ``text`` with each column in ``version_cols``.

    Returns the ``keep`` columns, the ``fingerprint`` of ``text``, and ``NAME_fingerprint`` and
    ``NAME_likeness`` for each version. Version fingerprints are computed incrementally from that of
    ``text``, by hashing only the paragraphs that differ.
    """

    def compare_batch(texts: pa.Array, *versions: pa.Array) -> list:
        original_counts = _count_paragraphs(texts)
        before = hasher.sums(original_counts)
        columns = [_pack_vectors(before)]
        for version in versions:
            pairs = list(zip(original_counts, _count_paragraphs(version), strict=True))
            deleted = [old - new for old, new in pairs]
            inserted = [new - old for old, new in pairs]
            after = before - hasher.sums(deleted) + hasher.sums(inserted)
            columns += [_pack_vectors(after), hasher.likeness(before, after)]
        return columns

    suffix_types = {"_fingerprint": "binary", "_likeness": "double"}
    fields = (
        f"{quoted(name + suffix)} {dtype}"
        for name in version_cols
        for suffix, dtype in suffix_types.items()
    )
    schema = ", ".join(["fingerprint binary", *fields])
    return derive(
        docs, keep, ["text", *map(quoted, version_cols)], compare_batch, schema
    )


def _count_paragraphs(texts: pa.Array) -> list[Counter[bytes]]:
    return [
        Counter(filter(None, (text or b"").split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    return ragged.to_arrow(
        vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
    ).cast(pa.binary())
