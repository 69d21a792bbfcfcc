"""Golay code locality-sensitive hashing (LSH): 64-bit values within Hamming distance 4 always share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096
codewords, the *nearest* codeword. Decoding a word and its 23 neighbours gives its *nearby* codewords, of
which there are either one or six. For two words at

- distance 1, the nearest codeword of each is nearby for the other, since they are neighbours;
- distance 2, the nearest codeword of the intermediate word is nearby for both.

A fingerprint is split into three segments. There are only two cases for four bit errors:

- One segment has no errors. Another then has at most two, so the intact segment and a nearby
  codeword of that other segment form a shared key.
- Every segment has errors: one, one, and one or two. One nearby codeword per segment then forms a
  shared key, which can be chosen to include a nearest codeword of each fingerprint.

This yields about 100 keys of 33 to 36 bits. Two random fingerprints share a key with probability
about 5e-7, compared with 7e-4 for standard banding with five 13-bit bands.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_NEARBY_CODEWORDS = 6
_KIND_SHIFT = 3 * INDEX_BITS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Codewords have a syndrome of 0."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (GENERATOR << shift)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns (XOR masks) for its nearby codewords, nearest first."""
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    patterns_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        error_patterns.tolist(), compute_syndromes(error_patterns).tolist(), strict=True
    ):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array(
        [np.resize(row, _MAX_NEARBY_CODEWORDS) for row in patterns_by_syndrome]
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, nearest first. If only one is nearby, it is repeated."""
    return (words[:, None] ^ _CORRECTION_TABLE[compute_syndromes(words)]) >> CHECK_BITS


def generate_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each signed 64-bit fingerprint as parallel (key, fingerprint) arrays."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]

    combos = np.array(
        [
            combo
            for combo in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in combo
        ]
    )
    keys = [sum(codewords[i][:, combos[:, i]] << (i * INDEX_BITS) for i in range(3))]
    for key_type, (exact_idx, fuzzy_idx) in enumerate(
        permutations(range(3), 2), start=1
    ):
        keys.append(
            (key_type << _KIND_SHIFT)
            | (segments[exact_idx][:, None] << INDEX_BITS)
            | codewords[fuzzy_idx]
        )

    sorted_keys = np.sort(np.hstack(keys), axis=1)
    is_first_occurrence = np.diff(sorted_keys, axis=1, prepend=-1) != 0
    return sorted_keys[is_first_occurrence], np.repeat(
        fingerprints, is_first_occurrence.sum(axis=1)
    )
