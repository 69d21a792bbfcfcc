"""Relative Lempel-Ziv (RLZ) parsing of each text in a block against the lower-ranked texts.

The block is indexed by n-grams of ``width`` words, and each text is parsed from left to right. A factor
starts where the index finds the next n-gram in a lower-ranked text, and extends for as long as the
words match. Words that do not start a factor of at least that length are literals.

Greedy parsing can miss a repeated n-gram that starts inside a factor and ends after it, so n-grams that
span the end of a factor are also looked up. The index only provides candidates: every match is verified
word by word. Parsing is vectorized across all texts in the block, one factor per iteration.
"""

from __future__ import annotations

import numpy as np

from cabstand.llm.ragged import (
    GOLDEN_RATIO_64,
    Words,
    build_coverage_mask,
    concat_ranges,
    mix64,
)

# Maximum number of words compared per iteration, across all factors being extended.
_WORDS_PER_STEP = 1 << 20


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` items starting at each position. N-grams at the end of the array are truncated."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-offset] += hashes[offset:]
    return combined


class IndexedBlock:
    """An n-gram index over ranked texts. Positions are word indices into the concatenated texts."""

    def __init__(self, words: Words, ranks: np.ndarray, width: int) -> None:
        self.words, self.width = words, width
        self.codes = words.codes()
        self.remaining = words.remaining()

        rank_order = np.argsort(ranks)
        ngram_starts = concat_ranges(
            words.bounds[rank_order],
            np.maximum(words.counts[rank_order] - width + 1, 0),
        )
        keys = hash_ngrams(mix64(self.codes.astype(np.uint64)), width)[ngram_starts]
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_occurrences = ngram_starts[first_indices][inverse]
        word_ranks = np.repeat(ranks, words.counts)
        has_candidate = word_ranks[first_occurrences] < word_ranks[ngram_starts]
        # For each position, the start of an unverified n-gram match in a lower-ranked text, or -1 if none.
        self.sources = np.full(len(words), -1)
        self.sources[ngram_starts[has_candidate]] = first_occurrences[has_candidate]

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the greedy factors that are at least ``width`` words long."""
        candidate_starts = np.append(np.flatnonzero(self.sources >= 0), len(self.words))
        cursors = self.words.bounds[:-1]
        text_ends = self.words.bounds[1:]
        starts, ends = [cursors[:0]], [cursors[:0]]
        while len(cursors):
            cursors = candidate_starts[np.searchsorted(candidate_starts, cursors)]
            cursors, text_ends = (
                cursors[cursors < text_ends],
                text_ends[cursors < text_ends],
            )
            lengths = self._match_lengths(cursors, self.remaining[cursors])
            is_factor = lengths >= self.width
            starts.append(cursors[is_factor])
            cursors = cursors + np.where(is_factor, lengths, 1)
            ends.append(cursors[is_factor])
        return np.concatenate(starts), np.concatenate(ends)

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of the positions that start an n-gram also found in a lower-ranked text."""
        starts, ends = self.factors()
        overlap = self.width - 1
        is_repeated = build_coverage_mask(starts, ends - overlap, len(self.words))
        boundary_starts = concat_ranges(ends - overlap, np.full(len(ends), overlap))
        boundary_starts = boundary_starts[self.sources[boundary_starts] >= 0]
        is_repeated[boundary_starts] = (
            self._match_lengths(boundary_starts, self.width) == self.width
        )
        return is_repeated

    def _match_lengths(
        self, positions: np.ndarray, max_length: np.ndarray | int
    ) -> np.ndarray:
        """Return the common prefix length, in words, of each position and its source, using doubling strides."""
        sources = self.sources[positions]
        limits = np.minimum(self.remaining[sources], max_length)
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        stride = self.width
        while len(active):
            stride = max(min(2 * stride, _WORDS_PER_STEP // len(active)), 1)
            offsets = lengths[active, None] + np.arange(stride)
            target_codes = self.codes.take(
                positions[active, None] + offsets, mode="clip"
            )
            source_codes = self.codes.take(sources[active, None] + offsets, mode="clip")
            matches = (target_codes == source_codes) & (offsets < limits[active, None])
            all_match = matches.all(axis=1)
            lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
            active = active[all_match]
        return lengths
