"""Compare reports, graph scenarios and streams with hand-computed results on a small dataset."""

import hashlib
import math
import statistics
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest

from hopspan import Graph
from hopspan.operators import degrees, distribution, landmarks, scenarios
from hopspan.plans.sizing import LIMITS
from hopspan.queries import streams
from hopspan.schemas import EDGE_EVENTS_SCHEMA, EDGES_SCHEMA, PAIR_REQUESTS_SCHEMA
from tests import brute_force
from tests.support import assert_rows, at, create_df, rows, write_table

# 1 and 2 have reciprocal edges, a path runs from 2 to 4, and 9 has only a self-loop.
EDGE_ROWS = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 4), (9, 9), (None, 1)]
LANDMARKS = [1, 3, 3, None, 77]
EVENTS = [
    (1, at(0.5), at(0.5), "add", 4, 5),
    (2, at(0.75), at(2), "add", 5, 4),
    (3, at(1), at(1), "add", 5, 4),
    (4, at(800), at(800), "remove", 2, 3),
    (5, at(1), at(1), "mute", 1, 2),
    (1, at(0.5), at(0.5), "add", 4, 5),
]
MICROS_PER_MINUTE = 60_000_000


@pytest.fixture(params=["small", "as_if_huge"])
def edges(edges_of, request, monkeypatch):
    if request.param == "as_if_huge":
        for limit in ("min_task_rows", "max_task_rows", "broadcast_rows"):
            monkeypatch.setattr(LIMITS, limit, 3)
    return edges_of(EDGE_ROWS)


def test_degree_reports(edges):
    expected = [
        (1, 2, 1, 1, 1),
        (2, 2, 2, 2, 1),
        (3, 1, 1, 1, 1),
        (4, 0, 1, 0, 1),
        (9, 1, 1, 0, 0),
    ]
    assert_rows(degrees.vertex_degrees(edges), expected)
    assert_rows(
        degrees.degree_distribution(edges),
        [("in", 0, 1, 1.0), ("in", 1, 4, 0.8)]
        + [("out", 0, 2, 1.0), ("out", 1, 2, 0.6), ("out", 2, 1, 0.2)],
    )
    assert_rows(degrees.edge_quality_report(edges), [(7, 1, 5, 1, 1, 5, 1, 0, 1)])


def test_degree_mixing(edges, edges_of):
    assert_rows(degrees.degree_mixing(edges), [(4, 2, 0.5, None)])
    correlation = statistics.correlation([2, 2, 2, 1, 2], [1, 1, 1, 2, 2])
    assert_rows(
        degrees.degree_mixing(edges.union(edges_of([(1, 4)]))),
        [(5, 2, 0.4, correlation)],
    )


def test_landmark_reports(edges, ids_of):
    inputs = Graph.of(edges), ids_of(LANDMARKS)
    assert_rows(
        landmarks.landmark_closeness(*inputs),
        [
            (1, 3, 2.0, 3, 11 / 6, 0.5),
            (3, 1, 1.0, 1, 1.0, 1.0),
            (77, 0, None, 0, 0.0, None),
        ],
    )
    assert_rows(
        landmarks.beyond_cap_report(*inputs, cap=2),
        [(1, 2, 1, 1, 3), (3, 1, 0, 3, 1), (77, 0, 0, 5, 0)],
    )
    assert_rows(
        landmarks.nearest_landmark(*inputs),
        [(1, 1, 0, 1), (2, 1, 1, 1), (3, 3, 0, 1), (4, 3, 1, 1), (9, None, None, 0)],
    )
    assert_rows(
        landmarks.inbound_hops(*inputs),
        [(1, 2, 0, 2, 1.0), (2, 2, 1, 1, 1.0), (3, 1, 0, 0, 0.0)]
        + [(4, 0, None, None, None), (9, 0, None, None, None)],
    )


def test_summary_and_error_bars(edges):
    # Four pairs are at distance 1, two at distance 2 and one at distance 3.
    summary = (5, 7, 7 / 20, 11 / 7, 1, 1.0, 2.3)
    assert_rows(distribution.separation_summary(edges, denom=1), [summary])
    per_source_counts = [
        [1, 1, 1, 1, 1],
        [1, 2, 1, 0, 0],
        [1, 1, 0, 0, 0],
        [1, 0, 0, 0, 0],
    ]
    expected = [
        (
            hops,
            5 - counts.count(0),
            float(sum(counts)),
            math.sqrt(5) * statistics.stdev(counts),
        )
        for hops, counts in enumerate(per_source_counts)
    ]
    assert_rows(distribution.hop_distribution_error_bars(edges, denom=1), expected)


def test_topic_separation(spark, edges):
    labels = [(1, "a"), (2, None), (3, "a"), (4, "b"), (55, "c")]
    actual = distribution.topic_separation(
        edges, create_df(spark, labels, "id bigint, topic string")
    )
    assert_rows(actual, [("a", "a", 1, 2.0), ("a", "b", 2, 2.0)])


def test_undirected_and_hub_removal_scenarios(edges):
    either = [("either", *bucket) for bucket in enumerate([5, 6, 4, 2])]
    both = [("both", 0, 5), ("both", 1, 2)]
    assert_rows(scenarios.undirected_hop_distribution(edges, denom=1), either + both)
    without_hub = scenarios.hub_removal_hop_distribution(
        edges, Fraction(1, 100), denom=1
    )
    assert_rows(without_hub, [(0, 4), (1, 1)])


def test_rewire_permutes_destinations_and_preserves_degrees(edges):
    distinct_edges = sorted({edge for edge in EDGE_ROWS if None not in edge})
    permuted = sorted(
        distinct_edges, key=lambda edge: hashlib.md5(b"%d:%d" % edge).hexdigest()
    )
    rewired = rows(scenarios.rewire(edges))
    assert rewired == rows(
        (left[0], right[1]) for left, right in zip(distinct_edges, permuted)
    )
    assert list(map(Counter, zip(*rewired))) == list(map(Counter, zip(*distinct_edges)))


def test_monthly_histograms(spark, edges, ids_of):
    events = create_df(spark, EVENTS, EDGE_EVENTS_SCHEMA)
    january = [(date(2025, 1, 1), hops, 1) for hops in range(5)]
    february = [(date(2025, 2, 1), hops, 1) for hops in range(2)]
    assert_rows(
        scenarios.monthly_hop_distribution(edges, events, ids_of([1])),
        january + february,
    )


EXPECTED_STREAM_RESULTS = {
    "stream_edge_ingest": [
        (n, time, time.date(), *rest) for n, time, _, *rest in EVENTS[:4]
    ],
    "stream_hourly_activity": [
        (at(0), 2, 0, 2, 1),
        (at(1), 1, 0, 1, 0),
        (at(800), 0, 1, 1, 0),
    ],
    "stream_reciprocated_edges": [
        (1, 2, 4, 5, 15 * MICROS_PER_MINUTE),
        (1, 3, 4, 5, 30 * MICROS_PER_MINUTE),
    ],
    "deduplicated_reciprocated_edges": [(1, 2, 4, 5, 15 * MICROS_PER_MINUTE)],
    "stream_live_degrees": [(1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 1, 2), (5, 1, 1)],
    "stream_source_discovery": [(5, at(0.5), brute_force.is_sampled(5, 10))],
    "stream_hop_distribution": [
        (source, hops, 1)
        for source, levels in [(1, 5), (3, 3), (77, 1)]
        for hops in range(levels)
    ],
    "stream_pair_estimates": [(0, 2, 3), (1, None, None), (2, 0, None)],
}


@pytest.mark.parametrize("name", EXPECTED_STREAM_RESULTS)
def test_stream_results(spark, tmp_path, name):
    requests = [
        (n, at(n), *pair, None) for n, pair in enumerate([(2, 4), (4, 1), (9, 9)])
    ]
    write_table(tmp_path / "graph_edges.parquet", EDGE_ROWS, EDGES_SCHEMA)
    write_table(tmp_path / "landmarks.parquet", zip(LANDMARKS), "id bigint")
    write_table(tmp_path / "pair_requests.parquet", requests, PAIR_REQUESTS_SCHEMA)
    for table in ("edge_events", "toggle_events"):
        write_table(tmp_path / f"{table}.parquet", EVENTS, EDGE_EVENTS_SCHEMA)
    assert_rows(
        getattr(streams, name)(spark, str(tmp_path)), EXPECTED_STREAM_RESULTS[name]
    )
