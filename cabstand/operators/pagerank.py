"""Weighted PageRank over multiple graphs at once (Page, Brin, Motwani and Winograd, 1999)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.joins import apply_join_hint
from cabstand.runtime.scratch import store

_ITERATIONS_PER_CHECK = 8


def page_rank(
    edges: DataFrame, graph_key: str, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each ``node``'s stationary random-walk probability as ``score``, per ``graph_key``.

    ``edges`` has one row per graph, ``source`` and ``target``, with a positive ``weight``. With
    probability ``damping`` the walk follows an edge chosen in proportion to its weight. Otherwise, and
    always from a dangling node, it teleports to a uniformly random node. Iteration stops when the
    L1 change in probabilities is below ``tolerance`` in every graph.

    Each iteration is one join and one aggregation. The teleport term only scales the solution, so it is
    recomputed every few iterations, when the scores are stored and checked for convergence.
    """
    transitions = apply_join_hint(
        store(_build_transitions(edges, graph_key, damping), "links")
    )
    score, teleport = F.col("score"), F.col("jump")

    def run_iteration(scores: DataFrame) -> DataFrame:
        return (
            scores.select(graph_key, "node", "score", "jump")
            .join(transitions, [graph_key, "node"])
            .groupBy(graph_key, F.col("target").alias("node"))
            .agg(
                (F.sum(score * F.col("chance")) + F.max(teleport)).alias("score"),
                F.max(teleport).alias("jump"),
                F.max("jump_chance").alias("jump_chance"),
                F.max(F.when(F.col("jump_chance").isNotNull(), score)).alias(
                    "previous"
                ),
            )
        )

    scores = transitions.filter(F.col("jump_chance").isNotNull()).withColumn(
        "score", F.lit(1.0)
    )
    # The L1 change starts at no more than 2 and shrinks by at least the damping factor per iteration.
    for _ in range(
        math.ceil(math.log(tolerance / 2, damping) / _ITERATIONS_PER_CHECK) + 1
    ):
        teleport_df = scores.groupBy(graph_key).agg(
            F.avg(score * F.col("jump_chance")).alias("jump")
        )
        scores = scores.drop("jump").join(teleport_df, graph_key)
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = run_iteration(scores)
        scores = store(scores, "scores")
        l1_change = F.sum(F.abs(score - F.col("previous"))) / F.sum(score)
        totals = scores.groupBy(graph_key).agg(
            F.sum(score).alias("total"), l1_change.alias("moved")
        )
        if totals.filter(F.col("moved") >= tolerance).isEmpty():
            break
    return scores.join(totals, graph_key).select(
        graph_key, "node", (score / F.col("total")).alias("score")
    )


def _build_transitions(edges: DataFrame, graph_key: str, damping: float) -> DataFrame:
    """Build edge transition probabilities, plus a self-loop per node holding its teleport probability."""
    edges = store(
        edges.select(graph_key, F.col("source").alias("node"), "target", "weight"),
        "edges",
    )
    endpoints = edges.select(graph_key, "node", "weight").union(
        edges.select(graph_key, "target", F.lit(0))
    )
    nodes = endpoints.groupBy(graph_key, "node").agg(F.sum("weight").alias("leaving"))
    transition_prob = (damping * F.col("weight") / F.col("leaving")).alias("chance")
    teleport_prob = (
        F.when(F.col("leaving") > 0, 1 - damping).otherwise(1.0).alias("jump_chance")
    )
    self_loop_cols = F.col("node").alias("target"), F.lit(0.0).alias("chance")
    self_loops = nodes.select(graph_key, "node", *self_loop_cols, teleport_prob)
    transitions = edges.join(nodes, [graph_key, "node"]).select(
        graph_key, "node", "target", transition_prob
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)
