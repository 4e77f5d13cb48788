"""Tests that compare sketch- and sample-based estimates with exact results."""

from statistics import mean

import pytest

from hopspan.operators import triangles
from tests import brute_force
from tests.support import read_records, rows


@pytest.fixture(scope="module")
def edges(medium_data):
    return [
        edge for edge in read_records(medium_data, "graph_edges") if None not in edge
    ]


def fraction_within_tolerance(estimated: dict, exact: dict, tolerance: float) -> float:
    assert estimated.keys() == exact.keys()
    return mean(
        abs(estimated[key] - exact[key]) <= tolerance * exact[key] for key in exact
    )


@pytest.mark.parametrize(
    "tolerance", [0.01, 0.06], ids=["all_vertices", "some_vertices"]
)
def test_approx_average_clustering_is_within_tolerance(edges_of, edges, tolerance):
    graph = brute_force.neighbors(edges)
    exact = [
        brute_force.clustering(graph, vertex)
        for vertex in graph
        if len(graph[vertex]) > 1
    ]
    [(eligible_count, average)] = rows(
        triangles.approx_average_clustering(edges_of(edges), tolerance)
    )
    assert eligible_count == len(exact)
    assert average == pytest.approx(mean(exact), abs=tolerance)
