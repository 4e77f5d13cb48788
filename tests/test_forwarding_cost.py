"""Tests for the shuffle cost of forwarding chains."""

from hopspan.operators.forwarding import forwarding_chains
from tests.support import create_df, random_edges, collect_with_shuffle_count


def test_extra_iterations_shuffle_only_active_candidate_lists(
    spark, edges_of, as_if_large
):
    edges_df = edges_of(random_edges(32, 500, 4000))
    labels_df = spark.range(400).selectExpr("id", "string(id % 3) AS topic")
    requests = [(n, n, n + 100) for n in range(10)]
    requests_df = create_df(
        spark, requests, "request_id bigint, src bigint, dst bigint"
    )
    (_, baseline_shuffle_count), (actual, shuffle_count) = (
        collect_with_shuffle_count(
            spark, lambda: forwarding_chains(edges_df, labels_df, requests_df, max_hops)
        )
        for max_hops in (8, 10)
    )
    assert len(actual) == 10 and shuffle_count - baseline_shuffle_count < 500
