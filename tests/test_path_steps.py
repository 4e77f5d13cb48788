"""Tests for finding shortest-path edges with one packed row per edge and lane."""

import pytest

from hopspan import Graph
from hopspan.operators import paths
from hopspan.operators.search import search
from tests import brute_force
from tests.support import random_edges, rows, collect_with_shuffle_count


@pytest.mark.parametrize(
    "count, rows_per_edge", [(60, 4), (70, 8)], ids=["one_lane", "two_lanes"]
)
def test_edges_are_joined_once_per_endpoint(
    spark, edges_of, ids_of, as_if_large, count, rows_per_edge
):
    edges = random_edges(36, 200, 1200) + [(v, v + 1) for v in range(190, 205)]
    graph = Graph.of(edges_of(edges))
    successors = brute_force.successors(edges)
    search_result = search(graph, ids_of(range(count)))
    steps, shuffle_count = collect_with_shuffle_count(
        spark,
        lambda: search_result.slots.unpack(paths._packed_steps(graph, search_result)),
    )
    depths = {
        (s, v): depth for s, v, depth in brute_force.visits(successors, range(count))
    }
    candidate_steps = (
        (s, v, dst, depth + 1)
        for (s, v), depth in depths.items()
        for dst in successors[v]
    )
    assert steps == rows(
        step for step in candidate_steps if depths.get(step[::2]) == step[3]
    )
    assert shuffle_count < rows_per_edge * len(edges)
