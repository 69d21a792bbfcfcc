"""A blocked Bloom filter, built by an aggregate and probed without a shuffle.

One hash selects a block of 512 bits, the size of a cache line, and a second selects one bit in each of
the block's eight words. A probe therefore needs one memory access, regardless of the filter size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BYTES = 64 << 20
_WORDS, _BLOCK_BITS, _BITS_PER_PICK = 8, 512, 6


class BlockedBloomFilter:
    """A Bloom filter of at most ``max_bytes``, built from the single-column DataFrame ``keys``.

    Only the filter is collected and broadcast. At 16 bits per key, the false positive rate is about
    0.1%. Exceeding the capacity raises that rate but never causes false negatives.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        required_blocks = math.ceil(keys.count() * bits_per_key / _BLOCK_BITS)
        self.blocks = max(min(required_blocks, 8 * max_bytes // _BLOCK_BITS), 1)
        block_index, bit_hash = self._hashes(keys[0])
        bits = (
            F.shiftright(bit_hash, _BITS_PER_PICK * i).bitwiseAND(63).cast("int")
            for i in range(_WORDS)
        )
        words = (
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in bits
        )
        block_indices, *word_arrays = (
            keys.groupBy(block_index).agg(*words).toArrow().columns
        )

        table = np.zeros((self.blocks, _WORDS), np.int64)
        for word_index, word_array in enumerate(word_arrays):
            table[block_indices.to_numpy(), word_index] = word_array.to_numpy()
        self._table = keys.sparkSession.sparkContext.broadcast(table)

    def sift(self, keys: Column) -> Column:
        """Filter an array to the keys that may be in the Bloom filter. False positives are possible."""
        table = self._table

        @F.arrow_udf("array<boolean>")
        def probe(hashes: pa.Array) -> pa.Array:
            block_indices, bit_hashes = (
                field.to_numpy() for field in hashes.flatten().flatten()
            )
            bits = bit_hashes[:, None] >> _BITS_PER_PICK * np.arange(_WORDS) & 63
            offsets = hashes.offsets.to_numpy()
            is_match = (table.value[block_indices] >> bits & 1).all(axis=1)
            return pa.ListArray.from_arrays(offsets - offsets[0], is_match)

        # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters and joins.
        match_mask = probe.asNondeterministic()(
            F.transform(keys, lambda key: F.struct(*self._hashes(key)))
        )
        return F.array_compact(
            F.zip_with(keys, match_mask, lambda key, is_match: F.when(is_match, key))
        )

    def _hashes(self, key: Column) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64(key), F.lit(self.blocks)), F.xxhash64(F.lit(1), key)
