"""Range-partition records into byte-balanced shards using sampled split points.

Each record gets a sort key (``place``): a hash of its key followed by a hash of its id. Split points at
the quantiles of a size-weighted sample divide the sort keys into many more ranges than there are shards.
Exact range sizes are then computed, and oversized ranges are resampled and split again. Each shard is a
contiguous run of ranges, so sampling error affects the boundaries but not the balance guarantee.

Row numbers are computed per range, never per shard. Only the sample and one row per range are collected
to the driver. Both are bounded by the number of ranges, regardless of the number of records.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    restore_columns,
    long_array_literal,
    range_partition_id,
    alias_to_temp_columns,
    text_or_empty,
    deterministic_uniform,
)
from cabstand.runtime.scratch import store

ID_BYTES = 8
SAMPLES_PER_RANGE = 16
# Sort key layout: high bits from the key hash, low bits from the id hash.
_KEY_BITS, _ID_BITS = 38, 24


def record_bytes() -> Column:
    """Return a document's size in bytes within a shard: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + ID_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | str = "doc_id",
    size: Column | None = None,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard) to each row.

    Existing columns with these names are replaced. ``size`` defaults to :func:`record_bytes`, and is
    treated as 1 when null or less than 1. A shard deviates from its target size by at most
    ``2 / ranges_per_shard`` of that size or by one record, whichever is larger, so a very long text can
    leave a shard empty. The result does not depend on the order or partitioning of the input.

    Rows with the same key, including null, are co-located in one shard unless together they exceed the
    range size limit, in which case they are split by ``doc_id``. Rows with the same key and id are
    treated as one large record, but each gets its own slot. Empty input produces empty output.
    """
    if n_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    key_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - _KEY_BITS)
    id_bits = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))
    keyed_docs = docs.select(
        *alias_to_temp_columns(docs),
        "doc_id",
        (F.shiftleft(key_bits, _ID_BITS) + id_bits).alias("place"),
        F.greatest(record_bytes() if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
    )
    key_stats = keyed_docs.groupBy("place").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    ranges = _assign_ranges_to_shards(
        _build_balanced_ranges(store(key_stats, "places"), n_shards * ranges_per_shard),
        n_shards,
    )

    def lookup_by_range(column: str) -> Column:
        return F.get(long_array_literal(ranges[column]), "range")

    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("place", "doc_id", "size")
    )
    shard = lookup_by_range("shard").cast("int")
    slot = lookup_by_range("first_slot") + row_number - 1
    with_range = keyed_docs.withColumn(
        "range", range_partition_id(F.col("place"), ranges["low"][1:])
    )
    return with_range.select(
        *restore_columns(docs, size=F.col("size"), shard=shard, slot=slot)
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by ``shard``, with files sorted by ``slot``."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _build_balanced_ranges(key_stats: DataFrame, n_ranges: int) -> pd.DataFrame:
    """Return ranges in ascending order, each holding a single sort key or at most twice the target size."""
    split_points = np.empty(0, np.int64)
    for attempt in count():
        with_range = key_stats.withColumn(
            "range", range_partition_id(F.col("place"), split_points)
        )
        range_stats = with_range.groupBy("range").agg(
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
        ranges = range_stats.toArrow().sort_by("range").to_pandas()
        target_bytes = ranges["bytes"].sum() / n_ranges
        oversized = ranges[
            (ranges["bytes"] > 2 * target_bytes) & (ranges["low"] < ranges["high"])
        ]
        if oversized.empty:
            return ranges

        # Sample sort keys with probability proportional to size. Each sample represents at least this many bytes.
        bytes_per_sample = float(target_bytes / SAMPLES_PER_RANGE)
        sample = (
            with_range.where(
                deterministic_uniform(F.lit(attempt), "place") * bytes_per_sample
                < F.col("bytes")
            )
            .where(
                F.array_contains(long_array_literal(oversized["range"]), F.col("range"))
            )
            .select(
                "range",
                "place",
                F.greatest("bytes", F.lit(bytes_per_sample)).alias("weight"),
            )
        )
        split_points = np.union1d(
            split_points,
            _compute_split_points(
                sample.toArrow().to_pandas(), oversized, target_bytes
            ),
        )


def _compute_split_points(
    sample: pd.DataFrame, oversized: pd.DataFrame, target_bytes: float
) -> np.ndarray:
    """Return split points for oversized ranges, aligned to key boundaries unless a range has only one key."""
    has_single_key = oversized["low"] // (1 << _ID_BITS) == oversized["high"] // (
        1 << _ID_BITS
    )
    oversized = oversized.assign(grain=np.where(has_single_key, 1, 1 << _ID_BITS))
    sample = sample.merge(oversized[["range", "grain"]])
    sample["start"] = sample["place"] - sample["place"] % sample["grain"]
    bins = sample.groupby(["start", "grain"], as_index=False)["weight"].sum()

    quantile = (bins["weight"].cumsum() - bins["weight"] / 2) // target_bytes
    heavy_hitters = bins[bins["weight"] > target_bytes]
    return np.concatenate(
        [
            bins["start"][quantile.diff() > 0],
            heavy_hitters["start"],
            heavy_hitters["start"] + heavy_hitters["grain"],
            # This split guarantees that a range shrinks even if none of its keys were sampled.
            oversized["high"] - oversized["high"] % oversized["grain"],
        ]
    )


def _assign_ranges_to_shards(ranges: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """Assign each range to the shard that contains its midpoint by cumulative bytes."""
    midpoint = (ranges["bytes"].cumsum() - ranges["bytes"] / 2) / ranges["bytes"].sum()
    shard = np.minimum(midpoint * n_shards, n_shards - 1).astype(np.int64)
    return ranges.assign(
        shard=shard, first_slot=ranges["rows"].groupby(shard).cumsum() - ranges["rows"]
    )
