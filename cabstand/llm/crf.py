"""A linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

There are two tags, and the positions before and after each text count as outside. The score of a tag
sequence is therefore the sum of the feature weights of its inside tokens, plus one transition weight
per adjacent pair of inside tokens. Features are hashes of the token, its prefixes, its suffix and its
two neighbours.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from cabstand.llm import ragged

# A token is a run of letters, marks and digits. Tokens are lowercased.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
FEATURE_BITS = 22
PREFIXES, SUFFIX = (3, 5, 7), 4
# Log-odds are clipped to this magnitude so that products of odds cannot overflow.
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. The tokens of text ``t`` are at ``bounds[t]:bounds[t + 1]``.

    ``starts`` and ``ends`` are code point offsets within each text. ``features`` has one column per token.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    features: np.ndarray

    @classmethod
    def found_in(cls, texts: list[str]) -> Tokens:
        code_points, text_offsets = _to_code_points(texts)
        boundaries = np.flatnonzero(np.diff(code_points > 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.searchsorted(starts, text_offsets)
        text_start = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            starts - text_start,
            ends - text_start,
            offsets,
            _hash_features(code_points, starts, ends, offsets),
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF. ``features`` lists the hashes that have ``weights``; all others have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    def weight_table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table

    def marginals(self, tokens: Tokens, weight_table: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given the full text."""
        scores = weight_table[tokens.features].sum(axis=0, dtype=np.float64) + self.bias
        return forward_backward(scores, tokens.bounds, self.transition)[0]


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transition: float
) -> tuple[np.ndarray, float]:
    """Return each token's inside probability and the expected number of inside-to-inside transitions."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(transition)
    has_prev = _has_previous_token(offsets)
    forward = odds * _compute_forward_messages(odds, has_prev[:-1], transition_factor)
    backward = _compute_forward_messages(
        odds[::-1], has_prev[:0:-1], transition_factor
    )[::-1]
    marginals = forward * backward / (1 + forward * backward)
    next_odds_given_inside = (transition_factor * odds * backward * has_prev[:-1])[1:]
    return marginals, float(
        (marginals[:-1] * next_odds_given_inside / (1 + next_odds_given_inside)).sum()
    )


def fit(
    sequences: list[list[str]],
    tags: list[list[bool]],
    penalty: float = 0.3,
    steps: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the tags with Rprop."""
    offsets = ragged.lengths_to_offsets([len(sequence) for sequence in sequences])
    code_points, char_offsets = _to_code_points(
        [token for sequence in sequences for token in sequence]
    )
    hashes = _hash_features(
        code_points, char_offsets[:-1], char_offsets[1:] - 1, offsets
    )
    features, feature_ids = np.unique(hashes, return_inverse=True)
    labels = np.array([tag for sequence in tags for tag in sequence], bool)
    observed_pairs = (
        labels[1:] & labels[:-1] & _has_previous_token(offsets)[1:-1]
    ).sum()

    # Parameter layout: feature weights, bias, transition weight.
    params = np.append(
        np.zeros(len(features)),
        [np.log((labels.sum() + 0.01) / (len(labels) + 1)), 0.0],
    )
    step_sizes = np.full(len(params), 0.1)
    direction = np.zeros(len(params))
    for _ in range(steps):
        marginals, expected_pairs = forward_backward(
            params[feature_ids].sum(axis=0) + params[-2], offsets, params[-1]
        )
        errors = labels - marginals
        gradient = (
            np.bincount(
                feature_ids.ravel(), np.tile(errors, len(feature_ids)), len(params)
            )
            - penalty * params
        )
        gradient[-2] = errors.sum()
        gradient[-1] += observed_pairs - expected_pairs

        agreement = np.sign(gradient) * direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        direction = np.sign(gradient) * (agreement >= 0)
        params += step_sizes * direction
    return LinearChainCRF(
        features.astype(np.int32), params[:-2].astype(np.float32), *params[-2:].tolist()
    )


def _has_previous_token(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that have a predecessor in the same text, plus a trailing False."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev


def _compute_forward_messages(
    odds: np.ndarray, has_prev: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute the factor by which earlier tokens in the same text scale each token's odds.

    The forward recursion is vectorized over all positions and repeated wherever its input changed.
    Influence decays quickly along the chain, so a few iterations converge to the sequential result
    regardless of text length.
    """

    def compute_message(prev_odds: np.ndarray) -> np.ndarray:
        return (1 + transition_factor * prev_odds) / (1 + prev_odds)

    messages = np.where(has_prev, np.roll(compute_message(odds), 1), 1.0)
    has_prev = np.append(has_prev, False)
    positions = np.flatnonzero(has_prev)
    while len(positions):
        updated = compute_message(messages[positions - 1] * odds[positions - 1])
        changed = np.abs(updated - messages[positions]) > 1e-13 * updated
        messages[positions] = updated
        positions = positions[changed] + 1
        positions = positions[has_prev[positions]]
    return messages


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points (0 between tokens and after each text) and the text offsets."""
    code_points = np.frombuffer(
        "".join(text + " " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    lowercase_table = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_table[code_points], ragged.lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def _hash_features(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    # A substring's hash is its first code point plus the sum of its bigram hashes, taken from prefix sums.
    prefix_sums = np.zeros(len(code_points), np.uint64)
    np.cumsum(
        ragged.mix64(code_points[:-1] << np.uint64(21) | code_points[1:]),
        out=prefix_sums[1:],
    )

    def hash_substrings(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return prefix_sums[end - 1] - prefix_sums[start] + code_points[start]

    token_hashes = hash_substrings(starts, ends)
    has_prev = _has_previous_token(offsets)
    hashes = np.stack(
        [
            token_hashes,
            *(
                hash_substrings(starts, np.minimum(starts + length, ends))
                for length in PREFIXES
            ),
            hash_substrings(np.maximum(ends - SUFFIX, starts), ends),
            np.roll(token_hashes, 1) * has_prev[:-1],
            np.roll(token_hashes, -1) * has_prev[1:],
        ]
    )
    feature_salts = np.arange(len(hashes), dtype=np.uint64)[:, None] << np.uint64(21)
    return (
        (hashes + feature_salts) * ragged.GOLDEN_RATIO_64
        >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)
