"""Tests for the shuffle cost of triangle counting."""

from hopspan.operators.triangles import clustering_coefficients
from tests import brute_force
from tests.support import assert_rows, random_edges, collect_with_shuffle_count


def test_triangle_count_processes_each_edge_in_one_direction(
    spark, edges_of, as_if_large
):
    edges = random_edges(42, 200, 4000)
    adjacency = brute_force.neighbors(edges)
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: clustering_coefficients(edges_of(edges))
    )
    assert_rows(
        [row[::3] for row in actual],
        [(v, brute_force.clustering(adjacency, v)) for v in adjacency],
    )
    assert shuffle_records < 6 * len(edges)
