"""Tests for weakly connected components around the hub of a densely connected graph."""

from hopspan import Graph
from hopspan.operators.components import weak_components
from tests.support import random_edges, ring, rows, collect_with_shuffle_count


def test_component_merge_avoids_shuffling_edges_near_hub(spark, edges_of, as_if_large):
    edges = random_edges(40, 200, 4000) + ring(-5, 230) + ring(300, 3) + [(330, 330)]
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: weak_components(edges_of(edges))
    )
    component_sizes = {-5: 230, 300: 3, 330: 1}
    assert actual == rows(
        (min_id + i, min_id, size)
        for min_id, size in component_sizes.items()
        for i in range(size)
    )
    assert shuffle_records < 5 * len(edges)


def test_index_lookup_returns_all_rows_for_sharded_hub(edges_of, ids_of, as_if_huge):
    graph = Graph.undirected(edges_of([(0, v) for v in range(1, 300)]))
    with graph.index() as index:
        actual = rows(index.rows_from(ids_of([0, 7, 999])).frame)
    assert actual == [row for row in rows(graph.frame) if row[0] in (0, 7)]
