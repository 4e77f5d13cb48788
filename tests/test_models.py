"""Tests for learned models, including checks for leakage of held-out data."""

import itertools
import math
from statistics import correlation, mean

import numpy as np
import pytest

from hopspan.learning import coordinates, links, topics
from hopspan.sources.datasets import read_table
from tests.support import create_df, read_records, rows


@pytest.fixture(scope="module")
def edges(medium_data):
    return read_records(medium_data, "graph_edges")


@pytest.fixture
def report(tmp_path):
    return str(tmp_path / "report")


def test_held_out_topics_do_not_leak(spark, edges_of, any_size):
    edges_df = edges_of([(1, 5), (5, 10), (10, 11), (2, 3), (8, 8)])
    labels = [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (5, "hidden"),
        (10, "hidden"),
        (99, "absent"),
    ]
    predictions_df = topics.predict_topics(
        edges_df, create_df(spark, labels, "id bigint, topic string")
    )
    assert [topic for _, _, topic in rows(predictions_df)] == [
        "a",
        "b",
        "b",
        "a",
        "b",
        "a",
        "a",
    ]


def test_predicted_topics_are_null_without_training_labels(spark, edges_of):
    labels_df = create_df(spark, [(5, "hidden")], "id bigint, topic string")
    predictions_df = topics.predict_topics(edges_of([(1, 5)]), labels_df)
    assert rows(predictions_df) == [(1, False, None), (5, True, None)]


def test_held_out_link_labels_do_not_leak(spark, small_data):
    edges_df, requests_df = (
        read_table(spark, small_data, table)
        for table in ("graph_edges", "pair_requests")
    )
    flipped_df = requests_df.withColumn(
        "followed", requests_df.followed != (requests_df.request_id % 5 == 0)
    )
    assert rows(links.predict_links(edges_df, flipped_df)) == rows(
        links.predict_links(edges_df, requests_df)
    )


@pytest.mark.parametrize("first_anchors", [100, 16], ids=["at_once", "in_tasks"])
def test_embedding_uses_every_landmark_as_anchor(
    edges_of, ids_of, monkeypatch, first_anchors
):
    monkeypatch.setattr(coordinates, "FIRST_ANCHORS", first_anchors)
    disjoint_edges_df = edges_of([(v, v + 1000) for v in range(100)])
    embeddings = rows(
        coordinates.vertex_coordinates(disjoint_edges_df, ids_of(range(100)))
    )
    assert [landmarks_reached for _, landmarks_reached, _ in embeddings] == [1] * 200
    distances = [
        math.dist(src_row[2], dst_row[2])
        for src_row, dst_row in zip(embeddings[:100], embeddings[100:])
    ]
    assert distances == pytest.approx([1] * 100, abs=0.5)
