"""Saved search states: one self-contained table from which every search can be resumed.

A state follows `schemas.SEARCH_STATE_SCHEMA`. It holds a *vertex record* for each vertex,
with a null `start_id`, and a *visit* for each (source, vertex) pair reached so far. Every row
includes the adjacency list (out-neighbours) of its vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED, sampling_denominator, is_sampled
from hopspan.operators.adjacency import adjacency, attach_neighbors
from hopspan.operators.distribution import distance_histogram
from hopspan.operators.traversal import shortest_hops
from hopspan.plans.checkpoints import checkpoint
from hopspan.schemas import EXPANDED, FRONTIER, MAX_DEPTH, NO_DISTANCE, VERTEX_RECORD

_IS_VISIT = f"start_id IS NOT NULL AND distance <> {NO_DISTANCE}"
_ON_FRONTIER = f"{_IS_VISIT} AND status = {FRONTIER}"


def initial_state(
    edges: DataFrame, denom: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create a record for every vertex and start a search from a 1-in-`denom` sample of them."""
    adjacency_lists = adjacency(edges)
    if denom is None:
        checkpointed = checkpoint(adjacency_lists)
        adjacency_lists = checkpointed.frame
        denom = sampling_denominator(checkpointed.rows)
    is_source = is_sampled("id", denom, seed)
    statuses = F.when(is_source, F.lit([VERTEX_RECORD, FRONTIER])).otherwise(
        F.lit([VERTEX_RECORD])
    )
    return adjacency_lists.withColumn("status", F.explode(statuses)).selectExpr(
        "id",
        f"if(status = {FRONTIER}, id, NULL) AS start_id",
        f"if(status = {FRONTIER}, 0, {NO_DISTANCE}) AS distance",
        "status",
        "neighbors",
    )


def state_edges(state: DataFrame) -> DataFrame:
    """Extract the (src, dst) edges from the vertex records."""
    vertex_records = state.where("start_id IS NULL")
    return vertex_records.selectExpr("id AS src", "explode(neighbors) AS dst").where(
        "dst IS NOT NULL"
    )


def state_visits(state: DataFrame) -> DataFrame:
    """Return (source, id, distance, on_frontier) for every visit."""
    return state.where(_IS_VISIT).selectExpr(
        "start_id AS source",
        "id",
        "bigint(distance) AS distance",
        f"status = {FRONTIER} AS on_frontier",
    )


def state_histogram(state: DataFrame) -> DataFrame:
    """Compute the histogram of all rows that have a distance, regardless of status."""
    return distance_histogram(state.where(f"distance <> {NO_DISTANCE}"))


def frontier_candidates(state: DataFrame) -> DataFrame:
    """Return (source, id, distance) for each neighbour of a frontier visit, keeping duplicates."""
    return (
        state.where(_ON_FRONTIER)
        .selectExpr(
            "start_id AS source",
            "explode(neighbors) AS id",
            "distance + 1L AS distance",
        )
        .where("id IS NOT NULL")
    )


def next_state(state: DataFrame) -> DataFrame:
    """Advance every search one hop. Each pair keeps its lowest distance and highest status.

    Adjacency lists are excluded from the merge and joined back afterwards, one copy per vertex.
    """
    existing = state.selectExpr(
        "id",
        "start_id",
        "distance",
        f"if({_ON_FRONTIER}, {EXPANDED}, status) AS status",
    )
    candidates = frontier_candidates(state).selectExpr(
        "id", "source", "int(distance)", str(FRONTIER)
    )
    merged = group_and_aggregate(
        existing.union(candidates),
        "id",
        "start_id",
        distance="min(distance)",
        status="max(status)",
    )
    compacted = state.withColumn("neighbors", F.array_compact("neighbors"))
    # Wrap start_id in a struct so that a null sorts first instead of being ignored.
    neighbors_sql = "sort_array(min_by(neighbors, struct(start_id)))"
    adjacency_lists = group_and_aggregate(
        compacted.where("size(neighbors) > 0"), "id", neighbors=neighbors_sql
    )
    return attach_neighbors(checkpoint(merged).frame, adjacency_lists)


def audit_state(state: DataFrame) -> DataFrame:
    """Check each search for lost records.

    `orphans` counts visits with no predecessor at the previous distance. `missing` counts
    neighbours of expanded visits that have no visit themselves. A search is `sound` if it has
    neither and still contains the visit to its own source.
    """
    visits = state.where(_IS_VISIT)
    saved_visits = visits.selectExpr(
        "start_id AS source",
        "id",
        "bigint(distance) AS distance",
        "status",
        "true AS saved",
    )
    implied_visits = visits.selectExpr(
        "start_id", "explode(neighbors) AS id", "distance + 1L", "status", "false"
    ).where("id IS NOT NULL")

    per_distance = group_and_aggregate(
        saved_visits.union(implied_visits),
        "source",
        "id",
        "distance",
        is_saved="bool_or(saved)",
        is_implied="bool_or(NOT saved)",
        on_frontier=f"bool_or(saved AND status = {FRONTIER})",
        is_due=f"bool_or(NOT saved AND status = {EXPANDED})",
    )
    per_vertex = group_and_aggregate(
        per_distance,
        "source",
        "id",
        visited="bool_or(is_saved)",
        waiting="bool_or(on_frontier)",
        is_start="bool_or(is_saved AND id = source AND distance = 0)",
        is_orphan="bool_or(is_saved AND distance > 0 AND NOT is_implied)",
        is_missing="bool_or(is_due) AND NOT bool_or(is_saved)",
    )
    return group_and_aggregate(
        per_vertex,
        "source",
        visits="count_if(visited)",
        frontier="count_if(waiting)",
        has_start="bool_or(is_start)",
        orphans="count_if(is_orphan)",
        missing="count_if(is_missing)",
    ).selectExpr("*", "has_start AND orphans = 0 AND missing = 0 AS sound")


def repaired_state(state: DataFrame) -> DataFrame:
    """Recover lost visits by recomputing all visits from the state's vertex records.

    Each source with a saved visit is searched again, to the depth implied by the deepest saved
    visit. Every visit gets the adjacency list of its vertex record.
    """
    visits = state.where(_IS_VISIT)
    vertex_records = state.where("start_id IS NULL")
    [depth_reached] = visits.selectExpr(
        f"max(bigint(distance) + if(status = {EXPANDED}, 1, 0))"
    ).first()
    search_depth = min(max(depth_reached or 0, 0), MAX_DEPTH)
    recomputed = shortest_hops(
        state_edges(state), visits.selectExpr("start_id AS id"), search_depth
    )
    recomputed = recomputed.selectExpr(
        "id",
        "source AS start_id",
        "int(distance) AS distance",
        f"if(distance = {search_depth}, {FRONTIER}, {EXPANDED}) AS status",
    )
    return vertex_records.unionByName(
        attach_neighbors(recomputed, vertex_records.select("id", "neighbors"))
    )


def state_repairs(saved: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return (source, id, change, distance, status) per restored, dropped or corrected visit."""
    old, new = (
        state.where(_IS_VISIT).selectExpr(
            "start_id AS source", "id", f"struct(distance, status) AS {name}"
        )
        for name, state in (("old", saved), ("new", repaired))
    )
    change_sql = """CASE WHEN old IS NULL THEN 'restored' WHEN new IS NULL THEN 'dropped'
                     ELSE 'corrected' END AS change"""
    changed = old.join(new, ["source", "id"], "full").where("NOT old <=> new")
    return changed.selectExpr("source", "id", change_sql, "new.distance", "new.status")
