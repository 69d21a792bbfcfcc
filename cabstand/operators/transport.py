"""Solve many independent transportation problems exactly and in parallel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.frames import pickle_module_by_value, spread

pickle_module_by_value(__name__)


def solve_transport_problem(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost maximum flow from sources (rows) to targets (columns).

    An infinite cost forbids an edge. Uses successive shortest paths with node potentials
    (Ahuja, Magnanti and Orlin, *Network Flows*, section 9.7). A dummy column absorbs the supply that
    cannot be shipped, at a cost higher than that of any path over real edges.
    """
    dummy_cost = (cost[np.isfinite(cost)].max(initial=0) + 1) * (len(supply) + 1)
    reduced_cost = np.column_stack([cost, np.full(len(supply), dummy_cost)])
    residual_capacity = np.append(demand, supply.sum())
    flow = np.zeros(reduced_cost.shape, np.int64)
    for source, remaining_supply in enumerate(supply):
        while remaining_supply:
            forward_edges, backward_edges = _find_augmenting_path(
                source, reduced_cost, flow, residual_capacity
            )
            target = forward_edges[0][1]
            units = min(
                remaining_supply,
                residual_capacity[target],
                *(flow[edge] for edge in backward_edges),
            )
            for edge in forward_edges:
                flow[edge] += units
            for edge in backward_edges:
                flow[edge] -= units
            residual_capacity[target] -= units
            remaining_supply -= units
    return flow[:, :-1]


def _find_augmenting_path(
    source: int,
    reduced_cost: np.ndarray,
    flow: np.ndarray,
    residual_capacity: np.ndarray,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Run Dijkstra on the residual graph, from a source row to the nearest column with spare capacity.

    Returns the forward edges, which gain flow, starting at that column, and the backward edges, which
    lose flow. Updates ``reduced_cost`` in place so that it stays 0 on edges with flow and non-negative
    elsewhere.
    """
    row_distance = {source: 0.0}
    predecessor_column = {}
    column_distance = reduced_cost[source].copy()
    predecessor_row = np.full(len(residual_capacity), source)
    visited = np.zeros(len(residual_capacity), bool)
    while not residual_capacity[
        column := int(np.where(visited, np.inf, column_distance).argmin())
    ]:
        visited[column] = True
        for row in flow[:, column].nonzero()[0].tolist():
            if row not in row_distance:
                row_distance[row], predecessor_column[row] = (
                    column_distance[column],
                    column,
                )
                candidate_distance = reduced_cost[row] + column_distance[column]
                is_shorter = (candidate_distance < column_distance) & ~visited
                column_distance[is_shorter], predecessor_row[is_shorter] = (
                    candidate_distance[is_shorter],
                    row,
                )

    path_length = column_distance[column]
    reduced_cost[:, visited] += path_length - column_distance[visited]
    reduced_cost[list(row_distance)] -= (
        path_length - np.array(list(row_distance.values()))[:, None]
    )

    forward_edges = [(predecessor_row[column], column)]
    backward_edges = []
    while (row := forward_edges[-1][0]) != source:
        column = predecessor_column[row]
        backward_edges.append((row, column))
        forward_edges.append((predecessor_row[column], column))
    return forward_edges, backward_edges


def plan_shipments(edges_df: DataFrame, problem_col: str) -> DataFrame:
    """Return the edges used by the optimal plan for each ``problem_col`` group, with their ``units``.

    ``edges_df`` has one row per allowed ``source`` and ``target``, with its non-negative unit ``cost``,
    the source's ``supply`` and the target's ``demand``. A task holds one problem's edges, whose
    number depends on the nodes and not on the units.
    """
    output_cols = [problem_col, "source", "target", "cost"]

    def solve_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        _, first_source_idx, row_idx = np.unique(
            group_pdf["source"], return_index=True, return_inverse=True
        )
        _, first_target_idx, col_idx = np.unique(
            group_pdf["target"], return_index=True, return_inverse=True
        )
        supply = group_pdf["supply"].to_numpy()[first_source_idx]
        demand = group_pdf["demand"].to_numpy()[first_target_idx]
        cost = np.full((len(supply), len(demand)), np.inf)
        cost[row_idx, col_idx] = group_pdf["cost"]
        units = solve_transport_problem(cost, supply, demand)[row_idx, col_idx]
        return group_pdf[output_cols].assign(units=units)[units > 0]

    template_df = edges_df.select(
        *output_cols, F.col("supply").cast("long").alias("units")
    )
    return (
        spread(edges_df, problem_col)
        .groupBy(problem_col)
        .applyInPandas(solve_group, template_df.schema)
    )
