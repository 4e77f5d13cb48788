"""Tests for label propagation with multiple topic scores packed into each row."""

import math
from collections import Counter

import pytest

from hopspan.learning.topics import predict_topics
from tests import brute_force
from tests.support import create_df, random_edges, collect_with_shuffle_count

EDGES = random_edges(33, 300, 1500)


def expected_propagated_topics(topics: dict[int, str]) -> dict[int, str]:
    adjacency = brute_force.neighbors(EDGES)
    scores = seed_scores = {
        v: Counter({topics[v]: 10**9} if v % 5 else {}) for v in adjacency
    }
    for _ in range(3):
        prev_scores, scores = scores, {v: seed_scores[v].copy() for v in adjacency}
        for src, dst in ((src, dst) for src in adjacency for dst in adjacency[src]):
            weight = 0.8 / math.sqrt(len(adjacency[src]) * len(adjacency[dst]))
            scores[dst].update(
                {
                    topic: int(weight * score)
                    for topic, score in prev_scores[src].items()
                }
            )
    return {
        v: min(scores[v], key=lambda topic: (-scores[v][topic], topic))
        for v in adjacency
    }


@pytest.mark.parametrize("count, most_records", [(12, 20_000), (40, 40_000)])
def test_packing_topic_scores_limits_shuffle_records(
    spark, edges_of, as_if_large, count, most_records
):
    topics = {v: f"topic {v % (count + 1)}" for v in range(-5, 300)}
    labels_df = create_df(spark, topics.items(), "id bigint, topic string")
    actual, shuffle_records = collect_with_shuffle_count(
        spark, lambda: predict_topics(edges_of(EDGES), labels_df)
    )
    assert {vertex: topic for vertex, _, topic in actual} == expected_propagated_topics(
        topics
    )
    assert shuffle_records < most_records
