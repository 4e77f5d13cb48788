"""Tests for block-based vector propagation: correctness, shuffle volume and retained data."""

import pytest

from hopspan import Graph
from hopspan.operators import weighted
from tests.support import (
    job_group,
    random_edges,
    rows,
    get_shuffle_read_records,
)

EDGES = random_edges(5, 1500, 4500)


def count_shuffled_records(spark, run_query) -> int:
    with job_group(spark) as group_id:
        rows(run_query())
    return sum(map(sum, get_shuffle_read_records(spark, group_id)))


def assert_further_hops_shuffle_only_blocks(spark, run_query) -> None:
    one_hop_records, four_hop_records = (
        count_shuffled_records(spark, lambda: run_query(hops)) for hops in (1, 4)
    )
    assert 0 < four_hop_records - one_hop_records < 100


@pytest.fixture(scope="module")
def graph(edges_of):
    return Graph.of(edges_of(EDGES))


def test_cheapest_paths_does_not_shuffle_source_edge_pairs(spark, graph, ids_of):
    assert_further_hops_shuffle_only_blocks(
        spark, lambda hops: weighted.cheapest_paths(graph, ids_of(range(20)), hops)
    )


def test_cheapest_paths_handles_multiple_source_batches(edges_of, ids_of, monkeypatch):
    monkeypatch.setattr(weighted, "_SOURCES_AT_ONCE", 2)
    paths_df = weighted.cheapest_paths(edges_of([(1, 2), (3, 2)]), ids_of([0, 1, 3]))
    assert rows(paths_df) == [
        (0, 0, 0, 0),
        (1, 1, 0, 0),
        (1, 2, 3, 1),
        (3, 2, 3, 1),
        (3, 3, 0, 0),
    ]
