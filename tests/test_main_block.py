"""Tests for cut vertices in a graph dominated by one dense biconnected component."""

import pytest

from hopspan.operators.cuts import cut_vertices
from hopspan.operators.forest import SpanningForest
from hopspan.plans.sizing import LIMITS
from tests import brute_force
from tests.support import MAX_ID, MIN_ID, assert_rows, random_edges, ring

CORE_EDGES = random_edges(31, 150, 1500) + [(MIN_ID, v) for v in range(100)]
PENDANT_EDGES = [
    (1, 200),
    (1, 201),
    (201, 202),
    (MIN_ID, MAX_ID),
    (2, 210),
    *ring(210, 4),
]
DETOUR_EDGES = [(3, 220), *((v, v + 1) for v in range(220, 240)), (240, 4), (230, 250)]
DISCONNECTED_EDGES = [(300, 300), (310, 311), (311, 312)]


def expected_vertex_removal_results(graph: brute_force.AdjacencyMap) -> list[tuple]:
    results = []
    for vertex, neighbors in graph.items():
        subgraph = {v: adjacent - {vertex} for v, adjacent in graph.items()}
        component_sizes = sorted(
            map(
                len,
                {
                    frozenset(brute_force.reachable_vertices(subgraph, v))
                    for v in neighbors
                },
            )
        )
        results.append((vertex, len(component_sizes), sum(component_sizes[:-1])))
    return results


@pytest.mark.parametrize(
    "fringe",
    [[], PENDANT_EDGES + DETOUR_EDGES + DISCONNECTED_EDGES],
    ids=["bare", "fringed"],
)
def test_spanning_forest_excludes_main_biconnected_component(
    edges_of, as_if_large, monkeypatch, fringe
):
    original_spanning = SpanningForest.spanning
    vertex_counts = []
    monkeypatch.setattr(
        SpanningForest,
        "spanning",
        lambda g: vertex_counts.append(g.vertex_count) or original_spanning(g),
    )
    monkeypatch.setattr(LIMITS, "broadcast_rows", 100)
    expected = expected_vertex_removal_results(
        brute_force.neighbors(CORE_EDGES + fringe)
    )
    assert_rows(cut_vertices(edges_of(CORE_EDGES + fringe)), expected)
    assert max(vertex_counts) < 40
