"""BFS over tables of visits: (source, id, distance), one row per source and reached vertex.

`shortest_hops` runs a complete search. The other functions expose the individual steps, for
callers that want to inspect or modify the visits between hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, clean_edges, distinct_ids
from hopspan.operators.search import search
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.schemas import MAX_DEPTH, require_integer


def seed_visits(sources: DataFrame) -> DataFrame:
    """Start one search per distinct `id`: the source visits itself at distance 0."""
    return distinct_ids(sources).selectExpr("id AS source", "id", "0L AS distance")


def expand_frontier(visits: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Return one candidate visit per outgoing edge row of each visit at distance `depth`."""
    require_integer("depth", depth, 0)
    frontier = visits.where(f"distance = {depth}").selectExpr(
        "source", "id AS src", "distance"
    )
    expanded = balanced_join(clean_edges(edges), checkpoint(frontier), ["src"])
    return expanded.selectExpr("source", "dst AS id", "distance + 1L AS distance")


def merge_visits(visits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both tables and deduplicate on (source, id), keeping the minimum distance."""
    return group_and_aggregate(
        visits.unionByName(candidates), "source", "id", distance="min(distance)"
    )


def shortest_hops(
    edges: DataFrame | Graph, sources: DataFrame, max_depth: int | None = MAX_DEPTH
) -> DataFrame:
    """Compute the distance from each `id` in `sources` to every vertex within `max_depth` hops."""
    return search(edges, sources, max_depth).visits()
