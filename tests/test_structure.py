"""Tests for connected components, k-cores, triangle counts, PageRank and diameter bounds."""

import itertools
import math

import pytest

from hopspan.operators import components, cores, diameter, rank, triangles
from tests import brute_force
from tests.support import (
    assert_rows,
    skewed_dirty_edges,
    random_edges,
    read_records,
    ring,
    rows,
)

# Two equal-size rings tie for the bow-tie core; the highest-degree vertex belongs to neither.
EQUAL_SIZE_RING_EDGES = [
    *ring(20, 4),
    *ring(10, 4),
    *[(20, 10), (12, 30), (31, 30), (40, 40), (None, 41)],
    *[(v, 50) for v in range(51, 54)],
    *[(50, v) for v in range(54, 57)],
]


@pytest.fixture(params=["sample", "tied_rings", "huge"])
def edges(request, small_data):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
        return (
            skewed_dirty_edges(21, 120, 120)
            + ring(300, 3)
            + ring(310, 4)
            + [(300, 310)]
        )
    return (
        EQUAL_SIZE_RING_EDGES
        if request.param == "tied_rings"
        else read_records(small_data, "graph_edges")
    )


def expected_membership_rows(groups):
    return [(vertex, min(group), len(group)) for group in groups for vertex in group]


def test_weak_components(edges_of, edges):
    adjacency = brute_force.neighbors(edges)
    expected = expected_membership_rows(brute_force.components(adjacency, adjacency))
    assert_rows(components.weak_components(edges_of(edges)), expected)


def test_long_chain_is_single_weak_component(spark):
    chain_df = spark.range(-2500, 2500).selectExpr("id AS src", "id + 1 AS dst")
    components_df = components.weak_components(chain_df)
    assert rows(components_df.groupBy("component", "component_size").count()) == [
        (-2500, 5001, 5001)
    ]


def test_strong_components(edges_of, edges):
    groups = brute_force.components(
        brute_force.successors(edges), brute_force.predecessors(edges)
    )
    assert_rows(
        components.strong_components(edges_of(edges)), expected_membership_rows(groups)
    )


def test_bow_tie(edges_of, edges):
    successors = brute_force.successors(edges)
    predecessors = brute_force.predecessors(edges)
    core = brute_force.components(successors, predecessors)[0]
    zones = dict.fromkeys(successors, "island")
    adjacency_by_zone = {
        "tendril": brute_force.neighbors(edges),
        "out": successors,
        "in": predecessors,
    }
    for zone, adjacency in adjacency_by_zone.items():
        zones |= dict.fromkeys(
            brute_force.reachable_vertices(adjacency, min(core)), zone
        )
    zones |= dict.fromkeys(core, "core")
    assert_rows(components.bow_tie(edges_of(edges)), zones.items())


def test_core_numbers(edges_of, edges):
    expected = brute_force.core_numbers(brute_force.neighbors(edges))
    assert_rows(cores.core_numbers(edges_of(edges)), expected.items())


def test_core_numbers_with_large_gaps(edges_of):
    clique = list(itertools.combinations(range(100, 160), 2))
    edges = clique + random_edges(22, 40, 330) + [(0, 100), (1, 200)]
    expected = brute_force.core_numbers(brute_force.neighbors(edges))
    assert_rows(cores.core_numbers(edges_of(edges)), expected.items())


def test_clustering_coefficients(edges_of, edges):
    adjacency = brute_force.neighbors(edges)
    expected = [
        (
            v,
            len(adjacency[v]),
            brute_force.count_triangles(adjacency, v),
            brute_force.clustering(adjacency, v),
        )
        for v in adjacency
    ]
    assert_rows(triangles.clustering_coefficients(edges_of(edges)), expected)


def test_vertex_rank_with_self_loop_on_sharded_hub(edges_of, as_if_huge):
    distinct_edges = {edge for edge in skewed_dirty_edges(23) if None not in edge}
    successors = {
        v: [d for s, d in distinct_edges if s == v]
        for v in brute_force.successors(distinct_edges)
    }
    scores = dict.fromkeys(successors, 1 / len(successors))
    for _ in range(3):
        dangling_mass = sum(
            scores[vertex] for vertex in successors if not successors[vertex]
        )
        next_scores = dict.fromkeys(
            successors, (0.15 + 0.85 * dangling_mass) / len(successors)
        )
        for src, dst in distinct_edges:
            next_scores[dst] += 0.85 * scores[src] / len(successors[src])
        scores = next_scores
    assert_rows(
        rank.vertex_rank(edges_of(skewed_dirty_edges(23)), iterations=3), scores.items()
    )


@pytest.mark.parametrize(
    ("shape", "slack"),
    [
        (ring(0, 9), 1.5),
        (EQUAL_SIZE_RING_EDGES, 1.5),
        (random_edges(24, 60, 90), 1),
        ([(5, 5), (3, 3)], 1.5),
    ],
    ids=["ring", "several_components", "exact", "single_vertices"],
)
def test_diameter_bounds(edges_of, shape, slack):
    adjacency = brute_force.neighbors(shape)
    largest_component = brute_force.components(adjacency, adjacency)[0]
    exact_diameter = max(
        hops for _, _, hops in brute_force.visits(adjacency, largest_component, None)
    )
    [(size, lower, upper, endpoint_a, endpoint_b)] = rows(
        diameter.diameter_bounds(edges_of(shape), slack)
    )
    assert size == len(largest_component) and endpoint_a in largest_component
    assert lower <= exact_diameter <= upper <= math.ceil(slack * lower)
    assert brute_force.distances(adjacency, endpoint_a, None)[endpoint_b] == lower
