"""Test that route reconstruction avoids shuffling edges that are not along the routes."""

from hopspan.operators import paths
from tests import brute_force
from tests.support import skewed_dirty_edges, rows, collect_with_shuffle_count


def expected_route(edges: list[tuple], source: int, target: int) -> tuple:
    successors = brute_force.successors(edges)
    dist = brute_force.distances(brute_force.predecessors(edges), target, 20)
    if source not in dist:
        return source, target, None, None
    route = [source]
    while route[-1] != target:
        route.append(
            min(v for v in successors[route[-1]] if dist.get(v) == dist[route[-1]] - 1)
        )
    return source, target, dist[source], route


def test_routes_shuffle_each_edge_about_once(spark, edges_of, ids_of, in_blocks):
    edges = skewed_dirty_edges(12, 300, 3000)
    landmarks = [0, 7, 33, 201, 999]
    routes, shuffled_records = collect_with_shuffle_count(
        spark, lambda: paths.landmark_routes(edges_of(edges), ids_of(landmarks))
    )
    assert routes == rows(
        expected_route(edges, a, b) for a in landmarks for b in landmarks if a != b
    )
    assert shuffled_records < 2 * len(edges)
