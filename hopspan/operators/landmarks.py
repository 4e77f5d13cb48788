"""Reachability and distance reports to and from selected vertices (landmarks).

`landmarks` is any DataFrame with an integer column `id`; nulls and duplicates are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph
from hopspan.operators.search import search
from hopspan.plans.checkpoints import broadcast_if_small
from hopspan.schemas import MAX_DEPTH


def closeness(histograms: DataFrame, *keys: str) -> DataFrame:
    """Compute reach and closeness from one (distance, pairs) histogram per value of `keys`."""
    reached_expr = "sum(if(distance > 0, pairs, 0))"
    total_hops_expr = "sum(distance * pairs)"
    return group_and_aggregate(
        histograms,
        *keys,
        reached=reached_expr,
        mean_distance=f"try_divide({total_hops_expr}, {reached_expr})",
        farthest="max(distance)",
        harmonic="sum(if(distance > 0, pairs / distance, 0D))",
        closeness=f"try_divide({reached_expr}, {total_hops_expr})",
    )


def landmark_closeness(
    edges: DataFrame | Graph, landmarks: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each landmark's count of other reachable vertices and its closeness metrics."""
    return closeness(search(edges, landmarks, max_depth).histogram("source"), "source")


def beyond_cap_report(
    edges: DataFrame | Graph, landmarks: DataFrame, cap: int = MAX_DEPTH
) -> DataFrame:
    """Count vertices within `cap` hops, beyond it and unreachable, using an unbounded search."""
    graph = Graph.of(edges)
    search_result = search(graph, landmarks, max_depth=None)
    counts = group_and_aggregate(
        search_result.histogram("source"),
        "source",
        within_cap=f"sum(if(distance BETWEEN 1 AND {cap}, pairs, 0))",
        beyond_cap=f"sum(if(distance > {cap}, pairs, 0))",
        eccentricity="max(distance)",
    )
    sources = broadcast_if_small(search_result.slots.frame, search_result.slots.count)
    sources_in_graph = graph.vertices.selectExpr("id AS source", "1 AS itself")
    sources_in_graph = sources_in_graph.join(sources, "source", "left_semi")
    return counts.join(sources_in_graph, "source", "left").selectExpr(
        "source",
        "within_cap",
        "beyond_cap",
        f"{graph.vertex_count}L - coalesce(itself, 0) - within_cap - beyond_cap AS unreachable",
        "eccentricity",
    )


def nearest_landmark(
    edges: DataFrame | Graph, landmarks: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the nearest landmark that reaches each vertex (lowest id on ties) and the tie count."""
    graph = Graph.of(edges)
    search_result = search(graph, landmarks, max_depth)
    nearest_per_lane = group_and_aggregate(
        search_result.levels.frame,
        "lane",
        "id",
        bits="min_by(bits, distance)",
        hops="min(distance)",
    )
    candidates = group_and_aggregate(
        search_result.slots.unpack(nearest_per_lane),
        "id",
        "hops",
        low="min(source)",
        n="count(1)",
    )
    return group_and_aggregate(
        graph.vertices.join(candidates, "id", "left"),
        "id",
        source="min_by(low, hops)",
        distance="min(hops)",
        ties="coalesce(min_by(n, hops), 0)",
    )


def inbound_hops(
    edges: DataFrame | Graph, landmarks: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the number of landmarks each vertex reaches, with min, max and mean distance."""
    graph = Graph.of(edges)
    levels = search(graph.reversed(), landmarks, max_depth).levels.frame
    per_vertex = group_and_aggregate(
        levels,
        "id",
        targets_reached="sum(bit_count(bits))",
        min_distance="min(distance)",
        max_distance="max(distance)",
        mean_distance="sum(distance * bit_count(bits)) / sum(bit_count(bits))",
    )
    return graph.vertices.join(per_vertex, "id", "left").fillna({"targets_reached": 0})
