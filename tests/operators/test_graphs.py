import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.pagerank import page_rank
from cabstand.operators.paths import shortest_paths
from cabstand.operators.transport import solve_transport_problem
from tests import brute_force


def make_random_graph(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)): float(rng.randint(1, 4))
        for _ in range(num_edges)
    }


GRAPHS = {
    "sparse": make_random_graph(1, 20, 30),
    "dense with ties": make_random_graph(2, 12, 70),
    "long ring with a dear shortcut": {(n, (n + 1) % 11): 1.0 for n in range(11)}
    | {(0, 9): 9.5},
    "loop": {(1, 1): 1.0},
}


def make_edges_df(spark, weight_col):
    rows = [
        (name, *edge, weight)
        for name, edges in GRAPHS.items()
        for edge, weight in edges.items()
    ]
    return create_small_dataframe(
        spark, rows, f"graph string, source int, target int, {weight_col} double"
    )


def test_shortest_paths_match_brute_force_for_each_graph(spark):
    paths = shortest_paths(make_edges_df(spark, "cost"), ["graph"]).collect()
    for name, edges in GRAPHS.items():
        actual = {
            (row.source, row.target): (row.cost, row.hops)
            for row in paths
            if row.graph == name
        }
        assert actual == brute_force.all_pairs_shortest_paths(edges), name


def test_page_rank_converges_to_stationary_distribution(spark):
    ranks = page_rank(
        make_edges_df(spark, "weight"), "graph", damping=0.85, tolerance=1e-12
    ).collect()
    for name, edges in GRAPHS.items():
        actual = {row.node: row.score for row in ranks if row.graph == name}
        assert actual == pytest.approx(
            brute_force.page_rank(edges, 0.85), abs=1e-12 / 0.15
        )


@st.composite
def transport_problems(draw):
    num_sources = draw(st.integers(1, 5))
    num_targets = draw(st.integers(1, 5))
    costs = st.sampled_from([0.0, 1.0, 2.5, 4.0, 9.0, 100.0, np.inf, np.inf])
    return (
        draw(
            arrays(float, (num_sources, num_targets), elements=costs, fill=st.nothing())
        ),
        draw(arrays(np.int64, num_sources, elements=st.integers(1, 6))),
        draw(arrays(np.int64, num_targets, elements=st.integers(1, 6))),
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(transport_problems())
def test_transport_solution_matches_min_cost_max_flow(problem):
    cost, supply, demand = problem
    flow = solve_transport_problem(cost, supply, demand)
    assert (flow >= 0).all()
    assert (flow.sum(axis=1) <= supply).all()
    assert (flow.sum(axis=0) <= demand).all()

    edge_costs = {
        edge: unit_cost
        for edge, unit_cost in np.ndenumerate(cost)
        if np.isfinite(unit_cost)
    }
    expected = brute_force.min_cost_max_flow(
        edge_costs, dict(enumerate(supply)), dict(enumerate(demand))
    )
    has_flow = flow > 0
    assert (flow.sum(), (flow[has_flow] * cost[has_flow]).sum()) == expected
