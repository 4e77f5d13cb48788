"""Tests for unpacking BFS levels into anchor distances."""

from hopspan import Graph
from hopspan.learning import coordinates
from hopspan.operators.search import search
from tests.support import job_group, ring, rows, get_shuffle_read_records


def test_bfs_levels_are_unpacked_after_single_shuffle(spark, edges_of, ids_of):
    graph = Graph.undirected(edges_of(ring(0, 4)))
    search_result = search(graph, ids_of([0, 1]), 1)
    with job_group(spark) as group_id:
        distances = rows(coordinates._anchor_distances(graph, search_result, 1))
    assert distances == [(0, 2, [0, 1]), (1, 2, [1, 0]), (2, 1, [2, 1]), (3, 1, [1, 2])]
    assert [
        sum(counts)
        for counts in get_shuffle_read_records(spark, group_id)
        if sum(counts) > 2
    ] == [10]
