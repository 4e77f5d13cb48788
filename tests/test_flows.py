"""Tests that compare independent route counts with an augmenting-path max-flow reference."""

import itertools

import pytest
from hopspan.queries import distances
from tests import brute_force
from tests.support import assert_rows, read_records, rows


def expected_max_flows(edges: list[tuple], landmarks: list) -> list[tuple]:
    graph = brute_force.successors(edges)
    pairs = itertools.permutations(set(landmarks) - {None}, 2)
    return [(*pair, brute_force.maximum_flow(graph, *pair)) for pair in pairs]


def test_independent_routes_match_max_flow_on_sample_graph(spark, small_data):
    landmarks = [record[0] for record in read_records(small_data, "landmarks")]
    expected = expected_max_flows(read_records(small_data, "graph_edges"), landmarks)
    assert_rows(distances.independent_routes(spark, small_data), expected)
