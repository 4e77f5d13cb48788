"""Tests for the shuffle cost of bulk vertex removal."""

from hopspan import Graph
from hopspan.plans.checkpoints import checkpoint
from tests.support import random_edges, rows, collect_with_shuffle_count


def test_vertex_removal_shuffles_edges_once_per_endpoint(spark, edges_of, as_if_large):
    graph = Graph.of(edges_of(random_edges(38, 1000, 6000)))
    removed_ids_df = checkpoint(spark.range(200))
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: graph.without(removed_ids_df).frame
    )
    assert actual == [
        row
        for row in rows(graph.frame)
        if not any(0 <= endpoint < 200 for endpoint in row)
    ]
    assert shuffle_records < 2 * graph.size
