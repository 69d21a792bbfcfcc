"""Ragged array utilities: variable-length sequences stored as a flat NumPy array plus offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that disperses nearby values (Fibonacci hashing).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values, also splitting runs at ``split_points``."""
    padded = np.pad(mask, 1)
    continues_run = padded[1:] & padded[:-1]
    continues_run[split_points] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_sequence_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing hash to unsigned 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values


def from_arrow(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Group ``fields`` into ``n_rows`` lists of structs by ``row_indices``, which must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), structs
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the UTF-8 bytes of every word, each followed by one space. Word ``i`` starts at
    byte ``starts[i]``, and text ``t`` spans the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        texts = texts.cast(pa.binary()).fill_null(b"")
        raw, text_offsets = from_arrow(pc.binary_join_element_wise(texts, b"", b" "))
        is_whitespace = (raw == _SPACE) | ((raw >= _TAB) & (raw <= _CARRIAGE_RETURN))
        is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
        keep_mask = ~is_whitespace | is_word_end
        data = raw[keep_mask]
        ends = np.flatnonzero(is_word_end[keep_mask])
        data[ends] = _SPACE
        bounds = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        return cls(data, np.concatenate([[0], ends + 1]), bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are only comparable within this batch."""
        return to_arrow(self.data, self.starts).dictionary_encode().indices.to_numpy()

    def rough_hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. Hashes are stable across tasks."""
        padded = np.pad(self.data, (0, 8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefix = uint64_view[starts] << excess_bits
        suffix = uint64_view[starts + np.maximum(lengths - 8, 0)] << excess_bits
        return mix64(mix64(prefix) + suffix + lengths.astype(np.uint64))
