"""Test strongly connected components on a graph with one giant component."""

from hopspan.operators.components import strong_components
from tests.support import random_edges, ring, rows, collect_with_shuffle_count


def test_giant_component_is_removed_without_shuffling_its_edges(
    spark, edges_of, as_if_large
):
    edges = random_edges(39, 200, 4000) + ring(-5, 200) + ring(300, 3) + ring(310, 2)
    edges += [(0, 300), (310, 0), (302, 320), (330, 330)]
    actual, shuffled_records = collect_with_shuffle_count(
        spark, lambda: strong_components(edges_of(edges))
    )
    sizes = {-5: 200, 300: 3, 310: 2, 320: 1, 330: 1}
    assert actual == rows(
        (min_id + i, min_id, size)
        for min_id, size in sizes.items()
        for i in range(size)
    )
    assert shuffled_records < 6 * len(edges)
