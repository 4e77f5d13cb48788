"""Tests for merging large batches of distance changes into the visits table."""

from hopspan.operators.repair import apply_distance_changes
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import EDGE_EVENTS_SCHEMA, VISITS_SCHEMA
from hopspan.streaming.distances import LiveHopDistribution
from tests import brute_force
from tests.support import (
    at,
    create_df,
    skewed_dirty_edges,
    random_edges,
    rows,
    collect_with_shuffle_count,
)


def test_merge_avoids_per_visit_shuffle_and_is_idempotent(spark):
    existing = {(s, v): (s + v) % 8 for s in range(70) for v in range(100)}
    changes = {
        (s, v): [None, 0, 7, 40][(s + v) % 4]
        for s in range(5, 75)
        for v in range(80, 110)
    }
    visits_df, changes_df = (
        create_df(
            spark, [(*pair, hops) for pair, hops in distances.items()], VISITS_SCHEMA
        ).coalesce(1)
        for distances in (existing, changes)
    )
    merged, shuffle_count = collect_with_shuffle_count(
        spark, lambda: apply_distance_changes(visits_df, changes_df)
    )
    assert merged == rows(
        (*pair, hops) for pair, hops in (existing | changes).items() if hops is not None
    )
    assert shuffle_count < len(existing) / 10
    assert (
        rows(
            apply_distance_changes(create_df(spark, merged, VISITS_SCHEMA), changes_df)
        )
        == merged
    )


def test_large_incremental_batch_matches_full_recompute(
    spark, edges_of, ids_of, in_blocks, monkeypatch, tmp_path
):
    monkeypatch.setattr(LIMITS, "broadcast_rows", 150)
    edges = skewed_dirty_edges(14, 300, 900)
    added_edges = random_edges(15, 350, 200)
    input_dir = tmp_path / "inbox"
    timestamp_exprs = (
        f"timestamp'{at(0)}' AS {name}" for name in ("event_time", "logged_at")
    )
    events_df = edges_of(added_edges).selectExpr(
        "*", "xxhash64(*) AS event_id", "'add' AS op", *timestamp_exprs
    )
    events_df.write.parquet(str(input_dir))
    job = LiveHopDistribution(spark, str(tmp_path / "job"), max_depth=4)
    job.create(edges_of(edges), ids_of(range(10)))
    job.run(spark.readStream.schema(EDGE_EVENTS_SCHEMA).parquet(str(input_dir)))
    expected = brute_force.visits(
        brute_force.successors(edges + added_edges), range(10), 4
    )
    assert rows(job.distances.visits()) == rows(expected)
