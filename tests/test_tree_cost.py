"""Tests that parents and path counts are computed during the traversal on large graphs."""

from hopspan.operators import paths
from tests import brute_force
from tests.support import MIN_ID, skewed_dirty_edges, rows, collect_with_shuffle_count


def expected_tree_rows(edges: list[tuple], source: int) -> list[tuple]:
    depths = brute_force.distances(brute_force.successors(edges), source, 20)
    predecessors = brute_force.predecessors(edges)
    tree = {source: (0, None, 1.0)}
    for vertex in sorted(depths, key=depths.get)[1:]:
        parents = [
            src for src in predecessors[vertex] if depths.get(src) == depths[vertex] - 1
        ]
        tree[vertex] = (
            depths[vertex],
            min(parents),
            sum(tree[parent][2] for parent in parents),
        )
    return [(source, vertex, *values) for vertex, values in tree.items()]


def test_shortest_path_tree_avoids_shuffling_a_row_per_visit(
    spark, edges_of, ids_of, in_blocks
):
    edges = skewed_dirty_edges(13, 400, 2000)
    sources = [MIN_ID, 999, 123456, *range(61)]
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: paths.shortest_path_tree(edges_of(edges), ids_of(sources))
    )
    assert actual == rows(
        row for source in sources for row in expected_tree_rows(edges, source)
    )
    assert shuffle_records < len(actual) / 2
