"""Brute-force reference implementations for testing the distributed graph algorithms."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise, product

import numpy as np


def all_pairs_shortest_paths(
    edges: dict[tuple, float],
) -> dict[tuple, tuple[float, int]]:
    """Compute the ``(cost, hops)`` of every shortest path using Floyd-Warshall."""
    shortest = {pair: (cost, 1) for pair, cost in edges.items() if pair[0] != pair[1]}
    nodes = {node for pair in edges for node in pair}
    for via, source, target in product(nodes, repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                a + b
                for a, b in zip(
                    shortest[source, via], shortest[via, target], strict=True
                )
            )
            shortest[source, target] = min(
                shortest.get((source, target), candidate), candidate
            )
    return shortest


def page_rank(edges: dict[tuple, float], damping: float = 0.85) -> dict[object, float]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    node_index = {
        node: i for i, node in enumerate({node for pair in edges for node in pair})
    }
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, scores, strict=True))


def min_cost_max_flow(
    edges: dict[tuple, float], supply: dict, demand: dict
) -> tuple[int, float]:
    """Return the maximum flow and its minimum cost, augmenting one unit at a time using Bellman-Ford."""
    residual_capacity = defaultdict(int)
    edge_costs = {}

    def add_edge(start, end, capacity, cost=0.0):
        (
            residual_capacity[start, end],
            edge_costs[start, end],
            edge_costs[end, start],
        ) = (capacity, cost, -cost)

    for source, units in supply.items():
        add_edge("start", ("from", source), units)
    for (source, target), cost in edges.items():
        add_edge(("from", source), ("to", target), math.inf, cost)
    for target, units in demand.items():
        add_edge(("to", target), "end", units)

    total_flow, total_cost = 0, 0.0
    while True:
        shortest = {"start": (0.0, ["start"])}
        improved = True
        while improved:
            improved = False
            for (start, end), cost in edge_costs.items():
                if residual_capacity[start, end] and start in shortest:
                    distance, path = shortest[start]
                    if end not in shortest or distance + cost < shortest[end][0]:
                        shortest[end], improved = (distance + cost, [*path, end]), True
        if "end" not in shortest:
            return total_flow, total_cost
        distance, path = shortest["end"]
        for start, end in pairwise(path):
            residual_capacity[start, end] -= 1
            residual_capacity[end, start] += 1
        total_flow = total_flow + 1
        total_cost = total_cost + distance
