"""Tests for shortest-path trees, routes, betweenness, pair queries and two-hop neighborhoods."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopspan import Graph
from hopspan.functions import bitmaps
from hopspan.operators import (
    circles,
    events,
    forwarding,
    pair_search,
    pairs,
    paths,
    two_hop,
    weighted,
)
from hopspan.operators.degrees import two_way_degrees
from hopspan.operators.distance_index import DistanceIndex
from hopspan.plans.joins import balanced_join
from hopspan.queries import distances
from hopspan.schemas import EDGE_EVENTS_SCHEMA
from tests import brute_force
from tests.brute_force import hop_distance
from tests.support import (
    assert_rows,
    at,
    create_df,
    skewed_dirty_edges,
    random_edges,
    read_records,
    rows,
    create_arrow_table,
)

REQUESTS_SCHEMA = "request_id bigint, src bigint, dst bigint"
EDGES = skewed_dirty_edges(11)
GRAPH = brute_force.successors(EDGES)
SOURCES = [0, 3, 17, 999, 12345]


def test_tree_counts_all_shortest_paths(edges_of, ids_of, any_size):
    expected = [
        (
            s,
            v,
            len(routes[0]) - 1,
            min(route[-2] for route in routes) if v != s else None,
            float(len(routes)),
        )
        for s in SOURCES
        for v, routes in brute_force.shortest_paths(GRAPH, s, 4).items()
    ]
    assert_rows(paths.shortest_path_tree(edges_of(EDGES), ids_of(SOURCES), 4), expected)


def test_betweenness_counts_only_paths_within_max_depth(edges_of, ids_of, any_size):
    expected = brute_force.betweenness(GRAPH, SOURCES, 4).items()
    assert_rows(paths.betweenness(edges_of(EDGES), ids_of(SOURCES), 4), expected)


def test_landmark_routes_break_ties_lexicographically(edges_of, ids_of, any_size):
    # From 500 to 510, the route with the lower second vertex has the higher penultimate vertex.
    edges = EDGES + [
        (500, 501),
        (500, 502),
        (501, 509),
        (502, 508),
        (509, 510),
        (508, 510),
    ]
    graph = brute_force.successors(edges)
    landmarks = [*SOURCES, 500, 510]
    expected = []
    for source in landmarks:
        routes_by_target = brute_force.shortest_paths(graph, source, 3)
        for target in set(landmarks) - {source}:
            route = min(routes_by_target.get(target, [None]))
            expected.append((source, target, route and len(route) - 1, route))
    assert_rows(paths.landmark_routes(edges_of(edges), ids_of(landmarks), 3), expected)


def test_earliest_arrival_extends_later_path_with_fewer_hops(spark, ids_of):
    earliest_path = [(1, 2, 1), (2, 3, 2), (3, 4, 3)]
    temporal_edges = earliest_path + [(1, 4, 5), (4, 5, 4), (4, 5, 6), (5, 6, 6)]
    event_rows = [
        (n, at(hour), at(hour), "add", src, dst)
        for n, (src, dst, hour) in enumerate(temporal_edges)
    ]
    arrivals_df = events.earliest_arrival(
        create_df(spark, event_rows, EDGE_EVENTS_SCHEMA), ids_of([1]), max_hops=3
    )
    expected = [(1, 2, at(1), 1), (1, 3, at(2), 2), (1, 4, at(3), 3), (1, 5, at(6), 2)]
    assert rows(arrivals_df) == expected


def test_pair_distances_are_exact_up_to_max_depth(spark, edges_of, any_size):
    edges = skewed_dirty_edges(12, 150, 320) + [(v, v + 1) for v in range(300, 310)]
    query_pairs = random_edges(13, 150, 150) + [(1, v) for v in range(110)]
    query_pairs += [
        (300, 306),
        (300, 307),
        (306, 300),
        (None, 1),
        (1, None),
        (8888, 8888),
        (1, 8888),
    ]
    graph = brute_force.successors(edges)
    requests_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(query_pairs)], REQUESTS_SCHEMA
    )
    expected = [
        (n, hop_distance(graph, *pair, max_depth=6))
        for n, pair in enumerate(query_pairs)
    ]
    assert (
        rows(pair_search.pair_distances(edges_of(edges), requests_df, max_depth=6))
        == expected
    )


def test_pair_distances_match_brute_force_on_sample_data(spark, small_data):
    graph = brute_force.successors(read_records(small_data, "graph_edges"))
    requests = read_records(small_data, "pair_requests")
    expected = [(n, hop_distance(graph, src, dst)) for n, _, src, dst, _ in requests]
    assert_rows(distances.pair_distances(spark, small_data), expected)


def test_landmark_bounds_contain_exact_distances(edges_of, ids_of):
    edges = random_edges(8, 60, 100)
    landmarks = range(-5, 30)
    graph = brute_force.successors(edges)
    query_pairs = pairs.distinct_pairs(edges_of(random_edges(9, 60, 600)))
    index = DistanceIndex.build(
        Graph.two_way(edges_of(edges)), ids_of(landmarks), max_depth=4
    )
    for src, dst, lower, upper in rows(index.bounds(query_pairs, max_depth=4)):
        hops = hop_distance(graph, src, dst, 60) or math.inf
        assert lower <= hops <= (upper or math.inf)
        assert src not in landmarks or (lower, upper) == (
            (hops, hops) if hops <= 4 else (5, upper)
        )


def test_skips_search_for_pairs_resolved_by_bounds(spark, edges_of, monkeypatch):
    monkeypatch.delattr(pair_search, "meet_in_the_middle")
    chain_df = edges_of([(v, v + 1) for v in range(40)])
    requests = [(0, 3, 9), (1, 25, 40), (2, 40, 3), (3, 0, 21)]
    requests_df = create_df(spark, requests, REQUESTS_SCHEMA)
    result_df = pair_search.pair_distances(chain_df, requests_df)
    assert rows(result_df) == [(0, 6), (1, 15), (2, None), (3, None)]


def test_cheapest_paths_respect_hop_limit(edges_of, ids_of, any_size):
    edges_df = edges_of(
        [(0, 1), (1, 2), (2, 3), (0, 3), (3, 4), (0, 5), (1, 5), (3, 3), (0, 1)]
    )
    cost_expr = "CASE WHEN src = 0 AND dst = 3 THEN 10 WHEN src = 0 AND dst = 5 THEN 2 ELSE 1 END"
    result_df = weighted.cheapest_paths(
        edges_df, ids_of([0, 0, 9, None]), max_hops=3, cost=cost_expr
    )
    expected_from_zero = [
        (0, 0, 0),
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 3),
        (4, 11, 2),
        (5, 2, 1),
    ]
    assert rows(result_df) == [*((0, *row) for row in expected_from_zero), (9, 9, 0, 0)]


def assert_forwarding_chains(result_df, edges, topics, requests, max_hops=20):
    graph = brute_force.successors(edges)
    expected = [
        (request_id, *brute_force.forwarding_chain(graph, topics, src, dst, max_hops))
        for request_id, src, dst in requests
        if None not in (src, dst)
    ]
    assert {outcome for _, outcome, _, _ in expected} == {
        "delivered",
        "expired",
        "stuck",
    }
    assert_rows(result_df, expected)


def test_forwarding_uses_last_entry_in_candidate_list(spark, edges_of, any_size):
    edges = skewed_dirty_edges(10) + [
        (a, b) for a in range(200, 206) for b in range(200, 206)
    ]
    topics = {v: ["chess", "Chess", None][v % 3] for v in range(100)}
    requests = [
        *random_edges(11, 125, 200),
        (200, 0),
        (7, 7),
        (5555, 5555),
        (None, 3),
        (5555, 1),
    ]
    requests = [
        (request_id, *pair) for request_id, pair in enumerate(requests + requests[:9])
    ]
    requests_df = create_df(spark, requests, REQUESTS_SCHEMA)
    labels_df = create_df(spark, topics.items(), "id bigint, topic string")
    result_df = forwarding.forwarding_chains(
        edges_of(edges), labels_df, requests_df, max_hops=4
    )
    assert_forwarding_chains(result_df, edges, topics, requests, max_hops=4)


def test_forwarding_matches_brute_force_on_sample_data(spark, small_data):
    requests = [
        (n, src, dst) for n, _, src, dst, _ in read_records(small_data, "pair_requests")
    ]
    edges, labels = (
        read_records(small_data, name) for name in ("graph_edges", "vertex_labels")
    )
    assert_forwarding_chains(
        distances.forwarding_chains(spark, small_data), edges, dict(labels), requests
    )


def test_common_neighbors_match_brute_force(spark, edges_of, any_size):
    graph = brute_force.neighbors(EDGES)
    query_pairs = (
        random_edges(14, 125, 60)
        + [(0, v) for v in range(130)]
        + [(3, 0), (None, 3), (999, 1)]
    )
    expected = []
    for request_id, (src, dst) in enumerate(query_pairs):
        if None not in (src, dst) and src != dst:
            src_neighbors, dst_neighbors = graph.get(src, set()), graph.get(dst, set())
            adamic_adar = sum(
                (1 / math.log(len(graph[v])) for v in src_neighbors & dst_neighbors),
                0.0,
            )
            jaccard = len(src_neighbors & dst_neighbors) / max(
                len(src_neighbors | dst_neighbors), 1
            )
            expected.append(
                (
                    request_id,
                    dst in src_neighbors,
                    len(src_neighbors & dst_neighbors),
                    jaccard,
                    adamic_adar,
                )
            )
    requests_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(query_pairs)], REQUESTS_SCHEMA
    )
    assert_rows(pairs.pair_common_neighbors(edges_of(EDGES), requests_df), expected)


def assert_two_hop_results(edges_df, graph):
    expected_reach, expected_suggestions = [], []
    for vertex, neighbors in graph.items():
        two_hop_counts = Counter(
            w for v in neighbors for w in graph[v] - neighbors - {vertex}
        )
        top_candidates = sorted(
            two_hop_counts.items(), key=lambda item: (-item[1], item[0])
        )[:5]
        expected_reach.append((vertex, len(neighbors), len(two_hop_counts)))
        expected_suggestions += [
            (vertex, rank, *item) for rank, item in enumerate(top_candidates, start=1)
        ]
    assert_rows(two_hop.two_hop_reach(edges_df), expected_reach)
    assert_rows(two_hop.two_hop_suggestions(edges_df), expected_suggestions)


@pytest.mark.parametrize("min_hub_degree", [0, 3], ids=["many_hubs", "few_hubs"])
def test_two_hop_results_are_independent_of_hub_threshold(
    edges_of, any_size, monkeypatch, min_hub_degree
):
    monkeypatch.setattr(two_hop, "MIN_HUB_DEGREE", min_hub_degree)
    assert_two_hop_results(edges_of(EDGES), GRAPH)


def test_two_hop_results_are_independent_of_block_size(edges_of, monkeypatch):
    monkeypatch.setattr(two_hop, "MIN_HUB_DEGREE", 0)
    monkeypatch.setattr(two_hop, "BLOCK_BITS", 7)
    edges = skewed_dirty_edges(16, 60, 700)
    assert_two_hop_results(edges_of(edges), brute_force.successors(edges))


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 70)), max_size=9), st.integers(1, 12))
def test_bitmap_counts_match_set_counts(spark, neighbor_sets, top_k):
    hub_ids = list(range(len(neighbor_sets) + 1))
    hub_lists = create_arrow_table(
        [(hub_ids, 3, top_k)], "feed array<bigint>, block bigint, need bigint"
    )
    hub_bitmaps = [
        sum(1 << bit for bit in bits).to_bytes(9, "little") for bits in neighbor_sets
    ]
    hub_bitmaps = create_arrow_table(
        enumerate(hub_bitmaps), "hub bigint, bitmap binary"
    )
    counts = Counter(bit for bits in neighbor_sets for bit in bits)
    assert rows(bitmaps.surplus_counts(hub_lists, hub_bitmaps)) == [
        (hub_ids, counts.total() - len(counts))
    ]
    top_shared = sorted((-count, bit) for bit, count in counts.items() if count > 1)[
        :top_k
    ]
    assert_rows(
        bitmaps.most_shared(hub_lists, hub_bitmaps),
        [(hub_ids, 3, bit, -neg_count) for neg_count, bit in top_shared],
    )


def generate_hub_edges(rng: random.Random) -> list[tuple[int, int]]:
    hubs = range(-200, 0)
    edges = [(v, hub) for hub in hubs for v in rng.sample(range(6000), 120)]
    edges += [(hub, v) for hub in hubs for v in rng.sample(range(6000), 120)]
    return edges + [(v, v + 1) for v in range(0, 6000) if v % 4]


@pytest.mark.parametrize(
    "measure", [two_hop.two_hop_reach, two_hop.two_hop_suggestions]
)
def test_two_hop_avoids_join_explosion_on_hubs(edges_of, monkeypatch, measure):
    join_row_counts = []

    def join_and_record_count(*args, **kwargs):
        joined_df = balanced_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(two_hop, "balanced_join", join_and_record_count)
    edges = generate_hub_edges(random.Random(15))
    measure(edges_of(edges))
    assert max(join_row_counts) < 4 * len(edges) < 200 * 120**2 / 10


def test_two_hop_and_pair_search_detect_all_200_hubs(spark, edges_of):
    rng = random.Random(15)
    edges = generate_hub_edges(rng)
    edges_df = edges_of(edges)
    graph = brute_force.successors(edges)
    annotated_graph = two_hop._HubAnnotatedGraph.of(Graph.of(edges_df))
    assert (
        annotated_graph.hubs.rows == 200
        and annotated_graph.vertices.metrics["listed_paths"] < 200 * 120**2 / 10
    )
    assert_two_hop_results(edges_df, graph)

    query_pairs = [
        (v, rng.choice([v + 2, rng.randrange(6000)]))
        for v in range(20)
        for _ in range(150)
    ]
    two_way_graph = Graph.two_way(edges_df)
    assert (
        pair_search.choose_hubs(
            two_way_graph, two_way_degrees(two_way_graph), len(set(query_pairs))
        ).rows
        == 200
    )
    requests_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(query_pairs)], REQUESTS_SCHEMA
    )
    distances_by_source = {v: brute_force.distances(graph, v) for v in range(20)}
    expected = [
        (n, distances_by_source[src].get(dst))
        for n, (src, dst) in enumerate(query_pairs)
    ]
    assert rows(pair_search.pair_distances(edges_df, requests_df)) == expected


@pytest.mark.parametrize(
    "measure",
    [
        circles.all_pairs_hop_distributions,
        circles.circle_centrality,
        circles.circle_clustering_and_distance,
    ],
)
def test_circle_metrics_are_independent_of_dense_size_threshold(
    spark, monkeypatch, measure
):
    circle_sizes = {1: 6, 2: 50, 3: 40}
    edges = [
        (circle_id, *edge)
        for circle_id, size in circle_sizes.items()
        for edge in random_edges(circle_id, size, 2 * size)
    ]
    circle_edges_df = create_df(
        spark, edges, "circle_id bigint, src bigint, dst bigint"
    )
    dense_results = rows(measure(circle_edges_df, max_depth=4))
    monkeypatch.setattr(circles, "MAX_DENSE_MEMBERS", 10)
    assert_rows(measure(circle_edges_df, max_depth=4), dense_results)
