"""Tests for the multi-source breadth-first search (BFS) and its individual steps."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import hopspan
from hopspan.functions.sampling import sampling_denominator
from hopspan.operators import copurchase, search
from hopspan.schemas import VISITS_SCHEMA
from tests import brute_force
from tests.support import (
    MAX_ID,
    MIN_ID,
    create_df,
    skewed_dirty_edges,
    random_edges,
    rows,
)

KNOWN_HISTOGRAM_CASES = {
    "empty": ([], []),
    "one_edge": ([(1, 2)], [2, 1]),
    "path": ([(1, 2), (2, 3), (3, 4)], [4, 3, 2, 1]),
    "cycle": ([(1, 2), (2, 3), (3, 4), (4, 1)], [4, 4, 4, 4]),
    "diamond": ([(1, 2), (1, 3), (2, 4), (3, 4)], [4, 4, 1]),
    "shortcut": ([(1, 2), (2, 3), (1, 3)], [3, 3]),
    "repeats": ([(1, 1), (1, 2), (1, 2)], [2, 1]),
    "lone_loop": ([(7, 7)], [1]),
    "split": ([(1, 2), (3, 4), (4, 3)], [4, 3]),
    "in_star": ([(2, 1), (3, 1), (4, 1)], [4, 3]),
    "wide_ids": ([(-5, 2**40), (2**40, 0)], [3, 2, 1]),
    "highest_id": ([(1, MAX_ID), (MAX_ID, 2)], [3, 2, 1]),
    "null_ends": ([(1, None), (None, 2), (3, 4)], [2, 1]),
    "beyond_twenty": ([(v, v + 1) for v in range(25)], list(range(26, 5, -1))),
}

ENDPOINT_STRATEGY = st.sampled_from([None, MIN_ID, MAX_ID, *range(-2, 8)])


@pytest.mark.parametrize("name", KNOWN_HISTOGRAM_CASES)
def test_hop_distribution_matches_known_histograms(edges_of, name):
    edges, counts = KNOWN_HISTOGRAM_CASES[name]
    histogram = hopspan.hop_distribution(edges_of(edges), denom=1)
    assert histogram.dtypes == [("distance", "bigint"), ("pairs", "bigint")]
    assert rows(histogram) == list(enumerate(counts))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    edges=st.lists(
        st.tuples(ENDPOINT_STRATEGY, ENDPOINT_STRATEGY), min_size=5, max_size=30
    ),
    denom=st.integers(1, 3),
    seed=st.integers(-1, 99),
    max_depth=st.integers(0, 7),
)
def test_small_graphs_match_reference_bfs(edges_of, edges, denom, seed, max_depth):
    graph = brute_force.successors(edges)
    sources = [
        vertex for vertex in graph if brute_force.is_sampled(vertex, denom, seed)
    ]
    histogram = hopspan.hop_distribution(edges_of(edges), denom, seed, max_depth)
    assert rows(histogram) == brute_force.histogram(graph, sources, max_depth)


@pytest.mark.parametrize("source_count", [64, 130])
def test_bit_packed_sources_are_searched_independently(
    edges_of, ids_of, any_size, source_count
):
    edges = skewed_dirty_edges(1)
    sources = range(-8, source_count - 8)
    visits = hopspan.shortest_hops(edges_of(edges), ids_of([*sources, None, 0]))
    assert rows(visits) == rows(
        brute_force.visits(brute_force.successors(edges), sources)
    )


def test_long_tail_search_uses_pruned_graph(edges_of, ids_of, as_if_huge, monkeypatch):
    core = [(v, (v + step) % 60) for v in range(60) for step in (1, 7, 23)]
    edges = core + [(v, v + 1) for v in range(59, 85)] + [(70, 3), (85, 80)]
    sizes, original_index = [], hopspan.Graph.index
    monkeypatch.setattr(
        hopspan.Graph,
        "index",
        lambda graph, *args: sizes.append(graph.size) or original_index(graph, *args),
    )
    visits = hopspan.shortest_hops(edges_of(edges), ids_of([0, 5, 85]), max_depth=None)
    assert rows(visits) == rows(
        brute_force.visits(brute_force.successors(edges), [0, 5, 85], None)
    )
    assert sizes[-1] < sizes[0] / 2


def test_variants_can_span_bitmask_lanes(spark, ids_of):
    edges = [
        (*edge, n % 3, n % 3 + n % 2) for n, edge in enumerate(random_edges(2, 40, 150))
    ]
    edges_df = create_df(
        spark, edges, "src bigint, dst bigint, first_variant int, last_variant int"
    )
    graph = hopspan.Graph.from_pairs(edges_df, ["first_variant", "last_variant"])
    expected = [
        (variant, *visit)
        for variant in range(3)
        for visit in brute_force.visits(
            brute_force.successors(
                (s, d) for s, d, low, high in edges if low <= variant <= high
            ),
            range(30),
            max_depth=5,
        )
    ]
    assert rows(
        search.search_variants(graph, 3, ids_of(range(30)), 5).visits()
    ) == rows(expected)


def test_histogram_is_invariant_to_reversal_duplicates_and_partitioning(edges_of):
    edges = random_edges(3, 25, 80)
    transformed_df = edges_of([(dst, src) for src, dst in edges * 2]).repartition(5)
    assert rows(hopspan.hop_distribution(transformed_df, 1)) == rows(
        hopspan.hop_distribution(edges_of(edges), 1)
    )


def test_stepwise_search_matches_reference_bfs(edges_of, ids_of):
    edges = skewed_dirty_edges(4)
    visits = hopspan.seed_visits(ids_of([1, 1, 2, None]))
    for depth in range(2):
        candidates = hopspan.expand_frontier(visits, edges_of(edges), depth)
        visits = hopspan.merge_visits(visits, candidates)
    graph = brute_force.successors(edges)
    assert rows(visits) == rows(brute_force.visits(graph, [1, 2], 2))
    assert rows(hopspan.distance_histogram(visits)) == brute_force.histogram(
        graph, [1, 2], 2
    )


def test_expand_frontier_keeps_duplicates_and_self_loops(spark, edges_of):
    visits = create_df(spark, [(9, 1, 3), (9, 2, 2)], VISITS_SCHEMA)
    candidates = hopspan.expand_frontier(
        visits, edges_of([(1, 1), (1, 2), (1, 2), (2, 5)]), 3
    )
    assert rows(candidates) == [(9, 1, 4), (9, 2, 4), (9, 2, 4)]


def test_adjacency_keeps_duplicates_and_vertices_without_out_edges(edges_of, any_size):
    edges = [edge for edge in skewed_dirty_edges(5) if None not in edge] + [
        (0, 4)
    ] * 250
    expected = {
        v: sorted(d for s, d in edges if s == v) for v in brute_force.successors(edges)
    }
    assert dict(rows(hopspan.adjacency(edges_of(edges)))) == expected
    assert rows(hopspan.adjacency_pages(edges_of(edges), page_size=7)) == rows(
        (vertex, start // 7, neighbors[start : start + 7])
        for vertex, neighbors in expected.items()
        for start in range(0, max(len(neighbors), 1), 7)
    )


def test_adjacency_concatenates_pages_in_order(spark):
    edges = spark.range(10_000).selectExpr("-1L AS src", "id * 7 % 10000 AS dst")
    assert rows(hopspan.adjacency(edges).where("id = -1")) == [
        (-1, list(range(10_000)))
    ]


def test_attach_neighbors_defaults_to_empty_list(spark, edges_of):
    visits = create_df(spark, [(1, 1, 0), (1, 2, 1), (8, 8, 0)], VISITS_SCHEMA)
    adjacency = hopspan.adjacency(edges_of([(1, 2), (1, 1)]))
    assert rows(hopspan.attach_neighbors(visits, adjacency)) == [
        (1, 1, 0, [1, 2]),
        (1, 2, 1, []),
        (8, 8, 0, []),
    ]


def test_sampling_is_deterministic_and_unbiased(spark):
    ids = spark.range(-10_000, 10_000)
    sample = rows(hopspan.sample_sources(ids, 10))
    assert sample == [
        (v,) for v in range(-10_000, 10_000) if brute_force.is_sampled(v, 10)
    ]
    assert sample == rows(hopspan.sample_sources(ids.repartition(3), 10))
    assert sample != rows(hopspan.sample_sources(ids, 10, seed=7))
    assert abs(len(sample) - 2000) < 5 * (20_000 * 0.1 * 0.9) ** 0.5


def test_sampling_denominator_is_not_clamped_for_large_graphs(spark):
    assert sampling_denominator(10**12) == 50_000_000_000
    id_hash = int(hashlib.md5(b"42:7").hexdigest()[:15], 16)
    assert rows(
        hopspan.sample_sources(spark.range(99), sampling_denominator(20 * id_hash))
    ) == [(7,)]


@pytest.mark.parametrize("denom", [0, -1, 2**31, 1.0, "3", True])
def test_rejects_invalid_denom(edges_of, ids_of, denom):
    with pytest.raises(ValueError, match="denom"):
        hopspan.hop_distribution(edges_of([(1, 2)]), denom)
    with pytest.raises(ValueError, match="denom"):
        hopspan.sample_sources(ids_of([1]), denom)


@pytest.mark.parametrize(
    "schema", ["src string, dst int", "src int, dst double", "a int, b int"]
)
def test_edges_require_integer_src_and_dst_columns(spark, schema):
    with pytest.raises(ValueError, match="integer column"):
        hopspan.hop_distribution(create_df(spark, [], schema), 1)


def test_copurchase_search_handles_order_with_many_line_items(spark, any_size):
    lines = [(1, part % 3, part) for part in range(150)]
    lines += [
        (2, 1, 2),
        (2, 2, 200),
        (2, 4, 201),
        (3, 1, 200),
        (3, 2, 200),
        (3, 3, None),
    ]
    graph = brute_force.successors(
        (a[2], b[2]) for a in lines for b in lines if (a[0], a[1] + 1) == b[:2]
    )
    sources = [part for part in graph if brute_force.is_sampled(part, 5)]
    lineitem = create_df(
        spark, lines, "l_orderkey bigint, l_linenumber int, l_partkey bigint"
    )
    histogram = copurchase.copurchase_hop_distribution(lineitem, denom=5, max_depth=2)
    assert rows(histogram) == brute_force.histogram(graph, sources, 2)
