"""Queries for individual BFS steps and for saving, auditing, resuming and refreshing searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.jobs import distance_tables
from hopspan.jobs.edge_tables import EdgeStore
from hopspan.operators import adjacency, distribution, graph, search_state, traversal
from hopspan.queries.common import (
    FIXED_DENOM,
    read_edges_and_landmarks,
    graph_edges,
    resolve_output_folder,
    tables,
)
from hopspan.sources import results
from hopspan.sources.datasets import read_table

_FIRST_RUN_DEPTH = 3


def sample_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample one in ten vertices and seed a search from each."""
    sources = graph.sample_sources(
        graph.vertices(graph_edges(spark, data_dir)), FIXED_DENOM
    )
    return traversal.seed_visits(sources)


def seed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a search from every source vertex in `pair_requests`."""
    request_sources = read_table(spark, data_dir, "pair_requests").selectExpr(
        "src AS id"
    )
    return traversal.seed_visits(request_sources)


def load_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the initial search state for the edge table: vertex records and seed visits."""
    state = search_state.initial_state(graph_edges(spark, data_dir))
    return results.snapshot_state(state, resolve_output_folder(spark, output))


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state's next-hop candidates, one per frontier visit and out-edge."""
    return search_state.frontier_candidates(_read_search_state(spark, data_dir))


def merge_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge saved visits with next-hop candidates, keeping the minimum distance per pair."""
    state = _read_search_state(spark, data_dir)
    visits = search_state.state_visits(state).drop("on_frontier")
    return traversal.merge_visits(visits, search_state.frontier_candidates(state))


def attach_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each saved visit to its vertex's adjacency list, rebuilt in pages of bounded size."""
    state = _read_search_state(spark, data_dir)
    visits = search_state.state_visits(state).drop("on_frontier")
    pages = adjacency.adjacency_pages(search_state.state_edges(state))
    return adjacency.attach_neighbors(visits, pages).fillna({"page": 0})


def search_round(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Advance every saved search by one hop and write the next state to a new folder."""
    state = search_state.next_state(_read_search_state(spark, data_dir))
    return results.snapshot_state(state, resolve_output_folder(spark, output))


def shortest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance from each landmark to every vertex within 20 hops."""
    return traversal.shortest_hops(*read_edges_and_landmarks(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved visits at each distance."""
    return distribution.distance_histogram(
        search_state.state_visits(_read_search_state(spark, data_dir))
    )


def histogram_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved state's row counts per distance as text and return the written lines."""
    path = resolve_output_folder(spark, output)
    results.write_histogram(
        search_state.state_histogram(_read_search_state(spark, data_dir)), path
    )
    return results.read_histogram_lines(spark, path)


def audit_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved searches are missing records and are therefore unsafe to resume."""
    return search_state.audit_state(_read_search_state(spark, data_dir))


def repair_search_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair missing and incorrect visits, write the repaired state and return the changes."""
    saved_state = _read_search_state(spark, data_dir)
    repaired_state = search_state.repaired_state(saved_state)
    snapshot = results.snapshot_state(
        repaired_state, resolve_output_folder(spark, output)
    )
    return search_state.state_repairs(saved_state, snapshot)


def resume_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume every saved search up to 20 hops, then write the visits and their text histogram."""
    state = _read_search_state(spark, data_dir)
    return distance_tables.resume_search(state, resolve_output_folder(spark, output))


def snapshot_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot a sampled search after three hops, then reload it and resume up to 20 hops."""
    folder = resolve_output_folder(spark, output)
    input_graph = graph.Graph.of(graph_edges(spark, data_dir))
    distance_tables.SavedSearch(spark, folder).start(
        input_graph, input_graph.sample(), _FIRST_RUN_DEPTH
    )
    resumed_search = distance_tables.SavedSearch(spark, folder)
    resumed_search.deepen(input_graph)
    return resumed_search.visits()


def refresh_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the landmark distances, update them from the event log and return the changes."""
    folder = resolve_output_folder(spark, output)
    edges, events, landmarks = tables(
        spark, data_dir, "graph_edges", "edge_events", "landmarks"
    )
    edge_store = EdgeStore(spark, folder)
    distance_store = distance_tables.DistanceStore(spark, folder)
    edge_store.create(edges)
    distance_store.create(edges, landmarks)
    edge_changes = edge_store.merge(events, version=1)
    return distance_store.refresh(edge_store.edges(), edge_changes, version=1)


def _read_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_state")
