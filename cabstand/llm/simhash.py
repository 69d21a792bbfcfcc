"""Near-duplicate detection using SimHash and Golay-code locality-sensitive hashing (LSH).

Fingerprints are deduplicated first, so a group of exact duplicates costs no more than one document.
Each distinct fingerprint is then bucketed by its :mod:`~cabstand.llm.golay` keys, which guarantees that
any two fingerprints within the Hamming distance threshold share a bucket. Tasks verify the distances
and emit a spanning forest of the similarity graph rather than every matching pair.

Buckets skewed by a large cluster of near-duplicates are salted into cells that are processed
independently. This puts most of the bucket in one connected component. The remaining outliers are then
compared against every cell, so no edge is missed and the main component needs no cross-cell comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm import golay
from cabstand.llm.batches import Batches, derive, rebatch_by_key
from cabstand.llm.columns import (
    restore_columns,
    document_key,
    alias_to_temp_columns,
    deterministic_uniform,
)
from cabstand.llm.components import connected_components, union_sets
from cabstand.llm.ragged import Words, concat_ranges
from cabstand.operators.frames import spread
from cabstand.operators.joins import apply_join_hint
from cabstand.operators.keys import first_per_key
from cabstand.runtime.scratch import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 1024
HASH_SEED = 42
# Fingerprints sampled per full cell to estimate bucket sizes. The estimate only affects salting.
_SAMPLES_PER_CELL = 32
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return each text's SimHash as a signed integer: the bits set in over half of its shingle hashes.

    Only ASCII letters are lowercased. Shingles are space-joined word n-grams, hashed with XXH64 and
    counted once per occurrence. A text shorter than ``shingle_words`` forms a single shingle, and a
    text with no words has fingerprint 0.
    """
    words = Words.of(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(words.counts, shingle_words), shingle_counts
    )
    lowercased = words.data.tobytes().lower()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        words.starts[shingle_starts].tolist(),
        (words.starts[shingle_ends] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [digest(lowercased[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    # A histogram per byte needs one eighth as many passes as counting each bit separately.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of the graph that links fingerprints within Hamming distance
    ``max_distance``. Texts are never truncated. Null and blank texts have fingerprint 0 and are matched
    like any other. Duplicate rows are preserved. Null ids are ignored when choosing ``component_id``, so
    it is null only if every id in the group is null. Empty input produces empty output.
    """
    members = _assign_components(
        docs, F.col("doc_id"), shingle_words, max_distance, cell_size
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(store(component_ids, "groups"), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by a content hash.
    """
    members = _assign_components(
        docs, document_key().alias("key"), shingle_words, max_distance, cell_size
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = members.groupBy("root").agg(min_key.alias("key"))
    content_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    keyed_docs = docs.select(
        *alias_to_temp_columns(docs), document_key().alias("key"), content_hash
    )
    deduplicated = first_per_key(keyed_docs, ["key"], ["content"])
    return deduplicated.join(canonical_keys, "key", "left_semi").select(
        *restore_columns(docs)
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    distinct_fingerprints = store(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    sample_rate = min(_SAMPLES_PER_CELL / cell_size, 1.0)
    bucket_sizes = (
        _assign_lsh_buckets(
            distinct_fingerprints.filter(
                deterministic_uniform("fingerprint") < sample_rate
            )
        )
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / sample_rate / cell_size).alias("cells"))
    )
    skewed_buckets = store(bucket_sizes.filter(F.col("cells") > 1), "buckets")

    bucketed = _assign_lsh_buckets(spread(distinct_fingerprints, "fingerprint")).join(
        apply_join_hint(skewed_buckets), "bucket", "left"
    )
    cells = bucketed.select(
        F.xxhash64("bucket", _fingerprint_salt("cells")).alias("cell"), "fingerprint"
    )
    roots = connected_components(_find_similarity_edges(cells, max_distance)).toDF(
        "fingerprint", "root"
    )
    if skewed_buckets.isEmpty():
        return roots
    skewed_rows = store(
        _with_root(bucketed.filter(F.col("cells").isNotNull()), roots), "crowds"
    )
    cross_cell_edges = _find_similarity_edges(
        _pair_outliers_with_cells(skewed_rows, cell_size), max_distance
    )
    return connected_components(roots.union(cross_cell_edges)).toDF(
        "fingerprint", "root"
    )


def _assign_components(
    docs: DataFrame,
    id_col: Column,
    shingle_words: int,
    max_distance: int,
    cell_size: int,
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [simhashes(texts, shingle_words)]

    fingerprints = store(
        derive(docs, [id_col], ["text"], compute_fingerprints, "fingerprint long"),
        "simhashes",
    )
    return _with_root(
        fingerprints, find_fingerprint_components(fingerprints, max_distance, cell_size)
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _fingerprint_salt(salt_count_col: str) -> Column:
    """Hash the fingerprint to a salt in ``[0, n)``, where ``n`` is read from ``salt_count_col``."""
    return F.pmod(
        F.xxhash64(F.lit(salt_count_col), "fingerprint"), F.col(salt_count_col)
    )


def _assign_lsh_buckets(fingerprints: DataFrame) -> DataFrame:
    def explode_lsh_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, repeated_fingerprints = golay.generate_lsh_keys(
                batch["fingerprint"].to_numpy()
            )
            yield pa.record_batch(
                {"bucket": keys, "fingerprint": repeated_fingerprints}
            )

    return fingerprints.mapInArrow(explode_lsh_keys, "bucket long, fingerprint long")


def _pair_outliers_with_cells(skewed_rows: DataFrame, cell_size: int) -> DataFrame:
    """Build new cells that pair each salted group of a bucket's outliers with each of its original cells."""
    component_sizes = skewed_rows.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / cell_size).alias("squads"),
    )
    members = skewed_rows.join(
        apply_join_hint(store(bucket_stats.filter(F.col("squads") > 0), "strays")),
        "bucket",
    )

    def explode_salts(salt_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1))

    replicated_members = members.withColumn(
        "part", _fingerprint_salt("cells")
    ).withColumn("squad", explode_salts("squads"))
    outliers = members.filter(F.col("root") != F.col("main"))
    replicated_outliers = outliers.withColumn(
        "part", explode_salts("cells")
    ).withColumn("squad", _fingerprint_salt("squads"))
    cell = F.xxhash64("bucket", "part", "squad")
    return replicated_members.unionByName(replicated_outliers).select(
        cell.alias("cell"), "fingerprint"
    )


def _find_similarity_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    partitioned = cells.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "fingerprint long, root long",
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances within each cell, and emit at most one edge per fingerprint."""
    for table in rebatch_by_key(batches, "cell"):
        cells = table["cell"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        same_as_next = cells[1:] == cells[:-1]
        has_candidates = np.append(same_as_next, False) | np.append(False, same_as_next)
        cells = cells[has_candidates]
        fingerprints = fingerprints[has_candidates]
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)

        cell_ends = np.searchsorted(cells, cells, side="right")
        positions, offset = np.arange(len(cells)), 1
        while len(positions := positions[positions + offset < cell_ends[positions]]):
            matches = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + offset])
                <= max_distance
            ]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
            offset += 1
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )
