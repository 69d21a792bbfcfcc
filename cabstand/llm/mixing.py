"""Mix sources to target weights using pivotal sampling (dependent rounding).

To sample a source at 1.4 times its word count, each document is included once, and a second time with
probability 0.4. Independent sampling would miss the target by a margin that grows with the source.
Instead, pairs of documents exchange probability mass, weighted by word count, randomly and without
bias until one of the two has probability 0 or 1. Total mass is preserved, so a group of any size is
left with one undecided document. These residuals are paired at the next level of a tree, up to one
root per source, where the last probability is rounded to the nearest integer.

A task holds at most one tree node in memory, regardless of source size. Random values are derived from
hashes, so results are deterministic across reruns, retries and repartitioning.
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    restore_columns,
    document_key,
    alias_to_temp_columns,
    deterministic_uniform,
    words,
)
from cabstand.operators.frames import union_by_name
from cabstand.operators.joins import apply_join_hint, join_null_safe
from cabstand.runtime.scratch import store

MAX_EPOCHS = 3
FAN_IN = 1024


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``.

    ``share`` of the total size is allocated by weight. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed as long as uncapped sources remain. ``sources`` is
    scanned repeatedly, so it should be cheap to read.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        new_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or not new_scale > scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = new_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given the ``weight`` of each ``source``.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` from
    :func:`compute_source_targets`, and ``copies``. Each source's sampled word count is within half a
    document of its target, however long that document is. No document exceeds ``max_epochs`` copies.

    Null is treated as a regular source. Sources without a positive weight and null or blank texts get
    zero copies. Rows with the same id, source and text are sampled as one unit, but all are returned.
    Ids may be null. Empty input produces empty output.
    """
    plan = _replicate_rows(
        _with_copy_counts(docs, weights, share, max_epochs, seed, fan_in), "rows"
    )
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies from :func:`plan_mix`."""
    sampled = _with_copy_counts(docs, weights, share, max_epochs, seed, fan_in).filter(
        F.col("copies") > 0
    )
    keyed_docs = docs.select(
        *alias_to_temp_columns(docs), document_key().alias("key"), "source"
    )
    joined = join_null_safe(
        keyed_docs,
        sampled.select("key", "source", "copies"),
        ["key", "source"],
        "inner",
    )
    return _replicate_rows(joined, "copies").select(*restore_columns(docs))


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), count_col)))


def _with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = docs.select(
        "source",
        document_key().alias("key"),
        F.size(words()).cast("long").alias("size"),
    )
    unique_docs = store(
        doc_sizes.groupBy("source", "key", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    unique_docs = unique_docs.withColumn("words", F.col("size") * F.col("rows"))

    source_totals = unique_docs.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = store(
        join_null_safe(source_totals, source_weights, ["source"], "left").fillna(
            0, ["weight"]
        ),
        "sources",
    )
    targets = apply_join_hint(compute_source_targets(sources, share, max_epochs))

    epochs = F.when(F.col("size") > 0, F.try_divide("target", "source_size")).otherwise(
        0.0
    )
    doc_epochs = join_null_safe(unique_docs, targets, ["source"], "inner").withColumn(
        "epochs", epochs
    )
    candidates = doc_epochs.select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "key"), "leaves").alias("node"),
        "key",
        "words",
        (F.col("epochs") % 1).alias("chance"),
    )
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    extra_copies = _pivotal_sample(
        candidates.filter(F.col("chance") > 0), max_leaves, fan_in, seed
    )
    joined = join_null_safe(
        doc_epochs,
        extra_copies.withColumn("extra", F.lit(1)),
        ["key", "source"],
        "left",
    )
    return joined.withColumn(
        "copies", (F.floor("epochs") + F.coalesce("extra", F.lit(0))).cast("int")
    )


def _pivotal_sample(
    candidates: DataFrame, max_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling level by level and return the ``source`` and ``key`` of the selected documents."""
    selected = []
    for level in count():
        randomized = candidates.withColumns(
            {
                name: deterministic_uniform(F.lit(f"{name} {seed} {level}"), "key")
                for name in ("turn", "draw")
            }
        )
        sampled = store(
            randomized.groupBy("source", "node").applyInArrow(
                _sample_node, candidates.schema
            ),
            "pivots",
        )
        if fan_in**level >= max_leaves:
            return union_by_name(
                [*selected, sampled.filter(F.col("chance") >= 0.5)]
            ).select("source", "key")
        selected.append(sampled.filter(F.col("chance") == 1))
        candidates = sampled.filter(F.col("chance") < 1).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )


def _sample_node(node: pa.Table) -> pa.Table:
    """Update one tree node's probabilities with :func:`pivot` and drop documents with probability 0."""
    node = node.take(node["turn"].to_numpy().argsort())
    probs = pa.array(
        pivot(*(node[name].to_pylist() for name in ("words", "chance", "draw"))),
        pa.float64(),
    )
    updated = node.drop_columns(["chance", "turn", "draw"]).append_column(
        "chance", probs
    )
    return updated.filter(probs.to_numpy() > 0)


def pivot(sizes: list[int], probs: list[float], draws: list[float]) -> list[float]:
    """Round all but one probability to 0 or 1, preserving each expectation and the size-weighted sum."""
    probs, pivot_idx = list(probs), 0
    for i in range(1, len(sizes)):
        pivot_mass = sizes[pivot_idx] * probs[pivot_idx]
        pair_mass = pivot_mass + sizes[i] * probs[i]
        min_mass = max(0.0, pair_mass - sizes[i])
        max_mass = min(sizes[pivot_idx], pair_mass)
        pivot_mass = (
            max_mass
            if draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
            else min_mass
        )
        probs[pivot_idx], probs[i] = pivot_mass / sizes[pivot_idx], min(
            (pair_mass - pivot_mass) / sizes[i], 1.0
        )
        if 0 < pivot_mass < sizes[pivot_idx]:
            probs[i] = round(probs[i])
        else:
            probs[pivot_idx], pivot_idx = round(probs[pivot_idx]), i
    return probs
