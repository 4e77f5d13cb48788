"""Test idempotency and failure recovery of persisted tables and the jobs that maintain them."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hopspan.jobs.distance_tables import DistanceStore, SavedSearch, resume_search
from hopspan.jobs.edge_tables import EdgeStore, compact_edges
from hopspan.operators import history, repair, search_state
from hopspan.plans.checkpoints import checkpoint
from hopspan.queries import edge_lists_sql
from hopspan.queries.distances import ego_networks
from hopspan.schemas import (
    EDGE_EVENTS_SCHEMA,
    EDGES_SCHEMA,
    NO_DISTANCE,
    SEARCH_STATE_SCHEMA,
    VISITS_SCHEMA,
)
from hopspan.sources.results import read_histogram, read_state, snapshot_state
from hopspan.sources.stored import VersionedTable
from tests import brute_force
from tests.datasets import (
    EVENTS,
    EDGE_CASE_TABLES,
    SEARCH_STATE_ROWS,
    write_edge_case_dataset,
)
from tests.support import (
    MIN_ID,
    assert_rows,
    at,
    create_df,
    skewed_dirty_edges,
    rows,
    run_duckdb_sql,
    write_table,
)

CHAIN_EDGES = [(v, v + 1) for v in range(25)] + [(2, 0), (4, 9), (9, 9)]


class SimulatedCrash(Exception):
    pass


def test_partially_written_version_is_ignored(spark, edges_of, tmp_path):
    table = VersionedTable(spark, str(tmp_path), EDGES_SCHEMA)
    assert rows(table.read_latest()) == []
    table.write(0, edges_of([(1, 2)]))
    write_table(tmp_path / "_attempt-stopped/part-0.parquet", [(6, 6)], EDGES_SCHEMA)
    failing_expr = "if(id < 3, id, raise_error('made-up failure')) AS dst"
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            1, spark.range(4, numPartitions=4).selectExpr("id AS src", failing_expr)
        )
    assert rows(table.read_latest()) == [(1, 2)]
    table.write(1, edges_of([(3, 4)]))
    table.write(1, edges_of([(5, 5)]))
    assert rows(table.read_all()) == [(1, 2, 0), (3, 4, 1)]


def test_each_merge_writes_full_snapshot_as_plain_parquet(
    spark, edges_of, tmp_path, any_size
):
    table = VersionedTable(spark, str(tmp_path), EDGES_SCHEMA)
    snapshots, rng = [{1: 1, 2: 2}], random.Random(41)
    table.write(0, edges_of(snapshots[0].items()))
    for version in range(1, 6):
        changes = {rng.randrange(9): rng.randrange(3) for _ in range(8)}
        table.merge(
            version, checkpoint(edges_of(changes.items())), ["src"], delete_if="dst = 0"
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )
    expected = [
        (*row, version)
        for version, state in enumerate(snapshots)
        for row in state.items()
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), expected)


def test_merge_fails_when_previous_version_is_missing(spark, edges_of, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        VersionedTable(spark, str(tmp_path), EDGES_SCHEMA).merge(
            2, checkpoint(edges_of([])), ["src"]
        )


def test_version_commits_when_writer_omits_success_marker(
    spark, edges_of, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_without_success_marker(writer, path, **options):
        original_write(writer, path, **options)
        Path(path, "_SUCCESS").unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_without_success_marker)
    VersionedTable(spark, str(tmp_path), EDGES_SCHEMA).write(0, edges_of([(1, 2)]))
    assert rows(VersionedTable(spark, str(tmp_path), EDGES_SCHEMA).read_latest()) == [
        (1, 2)
    ]


def test_edge_history_supports_point_in_time_queries(spark, edges_of):
    log = [
        (1, "remove"),
        (2, "remove"),
        (2, "add"),
        (2, "remove"),
        (3, "add"),
        (4, "add"),
    ]
    events = [(n, at(hour), at(hour), op, 1, 2) for n, (hour, op) in enumerate(log)]
    replayed = create_df(spark, events * 2, EDGE_EVENTS_SCHEMA)
    periods = history.edge_history(edges_of([(1, 2), (7, 7)]), replayed)
    assert rows(periods) == [
        (1, 2, 1, None, at(1), None, 0),
        (1, 2, 2, at(2), at(2), 2, 3),
        (1, 2, 3, at(3), None, 4, None),
        (7, 7, 1, None, None, None, None),
    ]
    assert [history.edges_as_of(periods, at(hour)).count() for hour in range(4)] == [
        2,
        1,
        1,
        2,
    ]


def test_state_repair_passes_audit_and_is_idempotent(spark):
    repaired = checkpoint(
        search_state.repaired_state(
            create_df(spark, SEARCH_STATE_ROWS, SEARCH_STATE_SCHEMA)
        )
    ).frame
    assert rows(search_state.audit_state(repaired).where("NOT sound")) == []
    assert (
        rows(
            search_state.state_repairs(repaired, search_state.repaired_state(repaired))
        )
        == []
    )
    assert (3, 1, 1, 2, [3, 5]) in rows(repaired)


def test_compact_edges_is_idempotent(spark, edges_of, tmp_path):
    edges = edges_of([(1, 2), (1, 2), (2, 1), (3, 3), (None, 1), (None, 1)])
    for _ in range(2):
        assert rows(compact_edges(edges, str(tmp_path))) == [
            (1, 2, 2),
            (2, 1, 1),
            (3, 3, 1),
        ]
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine"), EDGES_SCHEMA)
    assert rows(quarantine.read_latest()) == [(None, 1), (None, 1)]


def test_edge_store_handles_out_of_order_and_replayed_events(spark, edges_of, tmp_path):
    store = EdgeStore(spark, str(tmp_path / "store"))
    store.create(edges_of(EDGE_CASE_TABLES["graph_edges"][1]))
    for batch in (EVENTS[2:6], EVENTS[6:], EVENTS[:2], EVENTS[6:7]):
        store.merge(create_df(spark, batch, EDGE_EVENTS_SCHEMA))
    assert rows(store.merge(create_df(spark, EVENTS, EDGE_EVENTS_SCHEMA))) == []
    expected = run_duckdb_sql(
        write_edge_case_dataset(tmp_path), edge_lists_sql.APPLY_EDGE_EVENTS
    )
    assert_rows(store.edges(), expected)
    assert rows(store.quarantined().select("event_id", "reason")) == [
        (15, "missing event_time"),
        (16, "unknown op"),
        (17, "unknown op"),
        (18, "missing end"),
    ]


def test_resumed_search_skips_completed_passes(
    spark, edges_of, ids_of, tmp_path, monkeypatch
):
    SavedSearch(spark, str(tmp_path)).start(
        edges_of(CHAIN_EDGES), ids_of([0, 7]), depth=3
    )
    attempts = []
    original_write = VersionedTable.write

    def fail_on_second_write(table, version, df):
        attempts.append(version)
        if len(attempts) == 2:
            raise SimulatedCrash
        original_write(table, version, df)

    monkeypatch.setattr(VersionedTable, "write", fail_on_second_write)
    with pytest.raises(SimulatedCrash):
        SavedSearch(spark, str(tmp_path)).deepen(edges_of(CHAIN_EDGES))
    saved_search = SavedSearch(spark, str(tmp_path))
    graph = brute_force.successors(CHAIN_EDGES)
    assert_rows(saved_search.visits(), brute_force.visits(graph, [0, 7], 3))

    for _ in range(2):
        saved_search.deepen(edges_of(CHAIN_EDGES))
        assert_rows(saved_search.visits(), brute_force.visits(graph, [0, 7]))
    assert attempts.count(attempts[0]) == 1 and attempts[2] == attempts[1]


def test_state_can_be_advanced_saved_audited_and_resumed(
    spark, edges_of, tmp_path, any_size
):
    edges = skewed_dirty_edges(42)
    graph = brute_force.successors(edges)
    sources = [vertex for vertex in graph if brute_force.is_sampled(vertex, 9)]
    state = search_state.initial_state(edges_of(edges), denom=9)
    for hop in range(2):
        snapshot_state(search_state.next_state(state), str(tmp_path / f"state-{hop}"))
        state = read_state(spark, str(tmp_path / f"state-{hop}"))
    assert rows(search_state.state_histogram(state)) == brute_force.histogram(
        graph, sources, 2
    )
    audit = search_state.audit_state(state).select("source", "sound")
    assert dict(rows(audit)) == dict.fromkeys(sources, True)

    saved_search = SavedSearch(spark, str(tmp_path))
    saved_search.resume_state(state)
    assert_rows(saved_search.visits(), brute_force.visits(graph, sources))


def test_incremental_refresh_matches_full_recompute(
    spark, edges_of, ids_of, tmp_path, any_size
):
    old_edges = skewed_dirty_edges(43)
    sources = [0, 1, 2, 999, 5000]
    removed = set(old_edges[:150:5])
    added = {(5000, 3), (7, 6000), (30, 31)}
    new_edges = list(set(old_edges) - removed | added)
    changes = [(*edge, False) for edge in removed] + [(*edge, True) for edge in added]
    changes = create_df(spark, changes, "src bigint, dst bigint, present boolean")

    store = DistanceStore(spark, str(tmp_path), max_depth=4)
    store.create(edges_of(old_edges), ids_of(sources))
    assert store.refresh(edges_of(new_edges), changes).count() > 0
    assert store.refresh(edges_of(new_edges), changes).count() == 0
    assert_rows(
        store.visits(),
        brute_force.visits(brute_force.successors(new_edges), sources, 4),
    )


@pytest.mark.parametrize(
    "relaxed_share", [0, 1], ids=["searched_again", "shortcuts_followed"]
)
def test_distance_changes_are_reported_once(
    spark, edges_of, monkeypatch, any_size, relaxed_share
):
    monkeypatch.setattr(repair, "MAX_RELAXED_SHARE", relaxed_share)
    # The first added edge further reduces the distances that the later edges would yield alone.
    added = [(0, 3), (4, 50), (50, 51), (10, 13), (1, 2), (77, 0)]
    old_distances, new_distances = (
        {
            (s, v): hops
            for s, v, hops in brute_force.visits(brute_force.successors(e), [0, 7], 7)
        }
        for e in (CHAIN_EDGES, CHAIN_EDGES + added)
    )
    changes = repair.distance_changes(
        create_df(
            spark,
            [(*pair, hops) for pair, hops in old_distances.items()],
            VISITS_SCHEMA,
        ),
        edges_of(CHAIN_EDGES + added),
        edges_of(added).selectExpr("*", "true AS present"),
        max_depth=7,
    )
    assert rows(changes) == rows(
        (
            *pair,
            old_distances.get(pair),
            hops,
            "shorter" if pair in old_distances else "gained",
        )
        for pair, hops in new_distances.items()
        if old_distances.get(pair) != hops
    )


@pytest.mark.parametrize(
    "leftover", [".", "histogram/_temporary", "histogram/_attempt-stopped"]
)
def test_resuming_twice_writes_one_histogram(spark, tmp_path, leftover):
    (tmp_path / leftover).mkdir(parents=True, exist_ok=True)
    records = [
        (1, None, NO_DISTANCE, 0, [2]),
        (2, None, NO_DISTANCE, 0, [3]),
        (1, 1, 0, 1, [2]),
    ]
    for _ in range(2):
        visits = resume_search(
            create_df(spark, records, SEARCH_STATE_SCHEMA), str(tmp_path)
        )
        assert rows(visits) == [(1, 1, 0), (1, 2, 1), (1, 3, 2)]
    assert rows(read_histogram(spark, str(tmp_path / "histogram"))) == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_ego_networks_are_partitioned_by_source(spark, tmp_path):
    ego_networks(spark, write_edge_case_dataset(tmp_path), str(tmp_path / "egos"))
    partition_dirs = {path.name for path in (tmp_path / "egos").glob("source=*")}
    assert partition_dirs == {"source=1", "source=3", f"source={MIN_ID}"}
