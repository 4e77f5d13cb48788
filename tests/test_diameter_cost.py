"""Tests that all BFS sweeps over a large graph reuse the same edge partitioning."""

import pytest

from hopspan import Graph, shortest_hops
from hopspan.operators.diameter import diameter_bounds
from tests import brute_force
from tests.support import (
    skewed_dirty_edges,
    random_edges,
    rows,
    collect_with_shuffle_count,
)


def test_additional_sweeps_do_not_reshuffle_edges(spark, edges_of, in_blocks):
    edges = skewed_dirty_edges(16, 40, 1500) + [(30, 100), (100, 101), (101, 102)]
    adjacency = brute_force.neighbors(edges)
    distances = {
        v: brute_force.distances(adjacency, v, None)
        for v in brute_force.reachable_vertices(adjacency, 0)
    }
    [(size, lower, upper, end_a, end_b)], shuffled_records = collect_with_shuffle_count(
        spark, lambda: diameter_bounds(edges_of(edges), slack=1)
    )
    diameter = max(
        max(source_distances.values()) for source_distances in distances.values()
    )
    assert size == len(distances)
    assert lower == upper == distances[end_a][end_b] == diameter
    assert shuffled_records < 3 * len(edges)


@pytest.mark.parametrize(
    "edges, size",
    [
        (random_edges(17, 30, 120) + [(500, v) for v in range(501, 525)], 30),
        ([(7, 7), (3, 3)], 1),
    ],
    ids=["hub_on_an_island", "only_loops"],
)
def test_finds_largest_component_from_any_start_vertex(
    edges_of, in_blocks, edges, size
):
    [(actual_size, lower, upper, end_a, end_b)] = rows(diameter_bounds(edges_of(edges)))
    distances = brute_force.distances(brute_force.neighbors(edges), end_a, None)
    assert actual_size == len(distances) == size
    assert min(distances) == min(map(min, edges))
    assert distances[end_b] == lower <= upper <= 1.5 * lower + 0.5


def test_block_search_switches_to_subgraph_index_for_long_tail(
    edges_of, ids_of, in_blocks, monkeypatch
):
    chain = [(7, 1000), (1014, 3), (1012, 1010)] + [
        (v, v + 1) for v in range(1000, 1016)
    ]
    edges = random_edges(18, 200, 2000) + chain + [(1013, v) for v in range(60, 205)]
    indexed_sizes, original_index = [], Graph.index
    monkeypatch.setattr(
        Graph,
        "index",
        lambda graph, *args: indexed_sizes.append(graph.size)
        or original_index(graph, *args),
    )
    visits_df = shortest_hops(edges_of(edges), ids_of([0, 7, 1016]), max_depth=None)
    expected = brute_force.visits(brute_force.successors(edges), [0, 7, 1016], None)
    assert rows(visits_df) == rows(expected)
    assert 0 < max(indexed_sizes) < 100
