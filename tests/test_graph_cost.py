"""Tests for the shuffle cost of building undirected and bidirectional graphs."""

import pytest

from hopspan import Graph
from tests.support import skewed_dirty_edges, rows, collect_with_shuffle_count

EDGES = skewed_dirty_edges(37, 100, 3000)


@pytest.mark.parametrize("build, width", [(Graph.undirected, 2), (Graph.two_way, 4)])
def test_edges_are_shuffled_in_one_direction_only(spark, edges_of, build, width):
    actual, shuffle_count = collect_with_shuffle_count(
        spark, lambda: build(edges_of(EDGES)).frame
    )
    edges = {edge for edge in EDGES if None not in edge}
    expanded_edges = {
        edge for a, b in edges for edge in ((a, b), (b, a), (a, a), (b, b))
    }
    expected = (
        (a, b, a == b or (a, b) in edges, (b, a) in edges) for a, b in expanded_edges
    )
    assert actual == rows(row[:width] for row in expected)
    assert shuffle_count < 1.35 * len(EDGES)
