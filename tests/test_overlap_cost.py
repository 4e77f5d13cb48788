"""Tests for the shuffle cost of finding the common neighbors of vertex pairs."""

from hopspan import Graph
from hopspan.operators.pairs import distinct_pairs, neighborhood_overlap
from tests.support import random_edges, collect_with_shuffle_count


def test_graph_is_shuffled_once_per_pair_endpoint(spark, edges_of, as_if_large):
    graph = Graph.two_way(edges_of(random_edges(41, 2000, 30_000)))
    pairs = distinct_pairs(edges_of([(v, v + 1) for v in range(200)]))
    actual, shuffle_count = collect_with_shuffle_count(
        spark, lambda: neighborhood_overlap(graph, pairs)
    )
    assert len(actual) == 200 and shuffle_count < 2.8 * graph.size
