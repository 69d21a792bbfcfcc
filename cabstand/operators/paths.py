"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import spread
from cabstand.operators.joins import apply_join_hint
from cabstand.runtime.scratch import materialize


def _min_cost_per_pair(candidates: DataFrame, pair_keys: Sequence[str]) -> DataFrame:
    """Return the minimum cost per node pair, breaking ties by fewest hops.

    A hash aggregate first reduces the candidates to a few rows per pair, so only those rows go
    through the sort aggregate required to take the minimum of a struct.
    """
    min_cost_by_hops = candidates.groupBy(*pair_keys, "hops").agg(
        F.min("cost").alias("cost")
    )
    best_paths = min_cost_by_hops.groupBy(*pair_keys).agg(
        F.min(F.struct("cost", "hops")).alias("best")
    )
    return best_paths.select(*pair_keys, "best.cost", "best.hops")


def shortest_paths(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for each connected node pair.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``cost``. The ``graph_keys``
    columns identify independent graphs. Paths from a node to itself are excluded.

    Each iteration doubles the maximum path length. A shortest path of more than k hops starts with a
    shortest path of exactly k hops, so only those are extended, and the search stops when there are
    none. The number of iterations is logarithmic in the maximum hop count of any shortest path.
    """
    pair_keys = [*graph_keys, "source", "target"]
    not_self_loop = F.col("source") != F.col("target")
    paths = materialize(
        edges.filter(not_self_loop).select(*pair_keys, "cost", F.lit(1).alias("hops"))
    )
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        prefixes = frontier.select(
            *graph_keys,
            "source",
            F.col("target").alias("via"),
            F.col("cost").alias("head_cost"),
        )
        suffixes = apply_join_hint(paths).withColumnRenamed("source", "via")
        extended_paths = (
            spread(prefixes, *graph_keys, "source")
            .join(suffixes, [*graph_keys, "via"])
            .filter(not_self_loop)
            .select(
                *pair_keys,
                (F.col("head_cost") + F.col("cost")).alias("cost"),
                (F.col("hops") + max_hops).alias("hops"),
            )
        )
        paths = materialize(
            _min_cost_per_pair(paths.unionByName(extended_paths), pair_keys)
        )
        max_hops *= 2
    return paths
