"""Tests for spanning forests and the cut vertex and component merge operators built on them."""

import random

import pytest

from hopspan import Graph
from hopspan.operators.cuts import cut_vertices
from hopspan.operators.forest import SpanningForest
from hopspan.operators.islands import island_merges
from hopspan.schemas import EDGE_EVENTS_SCHEMA
from tests import brute_force
from tests.datasets import EVENTS
from tests.support import (
    MAX_ID,
    MIN_ID,
    assert_rows,
    at,
    create_df,
    job_group,
    random_edges,
    rows,
)


def test_subtrees_are_contiguous_euler_tour_ranges(edges_of):
    edges = random_edges(71, 700, 700) + [(999, 999)]
    graph = brute_force.neighbors(edges)
    forest = SpanningForest.spanning(Graph.undirected(edges_of(edges)))
    nodes = {node.id: node for node in forest.nodes.frame.collect()}
    children = brute_force.successors((node.parent, node.id) for node in nodes.values())
    values_df = forest.nodes.frame.selectExpr("id", "id AS low")
    subtree_min_ids = dict(rows(forest.over_subtrees(values_df, low="min(low)")))
    assert nodes.keys() == graph.keys()
    for vertex, node in nodes.items():
        subtree = brute_force.reachable_vertices(children, vertex)
        tree_nodes = (other for other in nodes.values() if other.root == node.root)
        assert subtree == {
            other.id for other in tree_nodes if node.first <= other.first < node.stop
        }
        assert (node.size, subtree_min_ids[vertex]) == (len(subtree), min(subtree))
        assert node.parent in graph[
            vertex
        ] or subtree == brute_force.reachable_vertices(graph, vertex)


def test_cut_vertices_job_count_is_bounded_on_long_path_graph(spark):
    with job_group(spark) as group_id:
        result_df = cut_vertices(
            spark.range(99_999).selectExpr("id AS src", "id + 1 AS dst")
        )
    expected_condition = (
        "pieces = if(id IN (0, 99999), 1, 2) AND cut_off = least(id, 99999 - id)"
    )
    assert result_df.where(expected_condition).count() == result_df.count() == 100_000
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)) < 15 * 17


@pytest.mark.parametrize("shape", ["awkward", "huge"])
def test_component_merges_match_event_replay(spark, request, shape):
    rng = random.Random(73)
    edges = (
        random_edges(73, 150, 130) + [(0, v) for v in range(60)] + [(MIN_ID, MAX_ID)]
    )
    events = [
        (n, at(rng.randrange(40)), at(0), "add", *edge)
        for n, edge in enumerate(edges, 100)
    ]
    if shape == "huge":
        request.getfixturevalue("as_if_huge")
    else:
        events += EVENTS + [
            (n, at(n / 100), at(0), "add", n, n + 1) for n in range(1000, 1500)
        ]
    result_df = island_merges(
        create_df(spark, events + events[:20], EDGE_EVENTS_SCHEMA)
    )
    assert_rows(result_df, brute_force.component_merges(events))
