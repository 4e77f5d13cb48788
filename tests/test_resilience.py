"""Compare cut vertices with a brute-force reference that removes each vertex in turn."""

import pytest
from hopspan.operators.cuts import cut_vertices
from tests import brute_force
from tests.support import assert_rows, skewed_dirty_edges, read_records, rows


def component_stats_after_removal(
    adjacency: brute_force.AdjacencyMap, removed: int
) -> tuple[int, int, int]:
    pruned_graph = adjacency | {removed: set()}
    sizes = []
    unvisited = set(adjacency[removed])
    while unvisited:
        component = brute_force.reachable_vertices(pruned_graph, unvisited.pop()) - {
            removed
        }
        sizes.append(len(component))
        unvisited -= component
    return removed, len(sizes), sum(sizes) - max(sizes, default=0)


@pytest.fixture(params=["sample", "huge"])
def edges(request, small_data):
    if request.param == "sample":
        return read_records(small_data, "graph_edges")
    request.getfixturevalue("as_if_huge")
    cycles_sharing_vertex = [
        (300, 301),
        (301, 302),
        (302, 300),
        (302, 303),
        (303, 304),
        (304, 302),
    ]
    return skewed_dirty_edges(21, 120, 80) + cycles_sharing_vertex + [(400, 401)]


def test_cut_vertices_match_brute_force(edges_of, edges):
    adjacency = brute_force.neighbors(edges)
    expected = [
        component_stats_after_removal(adjacency, vertex) for vertex in adjacency
    ]
    assert any(disconnected_count for _, _, disconnected_count in expected)
    assert_rows(cut_vertices(edges_of(edges)), expected)
