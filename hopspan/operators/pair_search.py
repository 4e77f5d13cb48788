"""Exact shortest-path distances for a large batch of vertex pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.bits import MASK_WIDTH
from hopspan.operators.balls import hub_degree
from hopspan.operators.degrees import two_way_degrees
from hopspan.operators.distance_index import DistanceIndex
from hopspan.operators.graph import Graph
from hopspan.operators.pairs import answer, distinct_pairs
from hopspan.operators.rims import meet_in_the_middle
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sessions import with_partitions_for_rows
from hopspan.schemas import MAX_DEPTH, require_integer

# Each hub is searched in both directions, so it uses two bits of a lane's bitmask.
_HUBS_PER_LANE = MASK_WIDTH // 2


@scratch_scope()
def pair_distances(
    edges: DataFrame, requests: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (request_id, distance): the exact hop count, or null if unreachable in `max_depth`.

    A shortest path either passes through a hub or avoids them all. One search from the hubs
    measures the paths through hubs for all pairs, and also gives a lower bound on every distance.
    Only pairs whose bounds differ need a bidirectional search for a shorter path. That search runs
    on the graph without hubs, so hub edges are never replicated per pair.
    """
    require_integer("max_depth", max_depth, 0)
    graph = Graph.two_way(edges)
    pairs = distinct_pairs(requests)
    degrees = two_way_degrees(graph)
    hubs = choose_hubs(graph, degrees, pairs.rows)
    bounds = DistanceIndex.build(graph, hubs.frame, max_depth).bounds(pairs, max_depth)
    bounded_pairs = pairs.frame.join(bounds, ["src", "dst"], "left").selectExpr(
        "*",
        "greatest(lower_bound, 1L) AS at_least",
        f"least(upper_bound - 1, {max_depth}L) AS at_most",
    )
    # Each pair is compared with every hub search, so byte size underestimates the work.
    bounded_pairs = with_partitions_for_rows(bounded_pairs, pairs.rows * hubs.rows)
    bounded_pairs = checkpoint(bounded_pairs, open="count_if(at_least <= at_most)")

    path_lengths = bounded_pairs.frame.where(f"upper_bound <= {max_depth}")
    path_lengths = path_lengths.selectExpr("src", "dst", "upper_bound AS hops")
    if unresolved_count := bounded_pairs.metrics["open"]:
        non_hub_degrees = MeasuredFrame(
            degrees.frame.join(hubs.for_join(), "id", "left_anti"), degrees.rows
        )
        unresolved_pairs = bounded_pairs.where("at_least <= at_most", unresolved_count)
        path_lengths = path_lengths.union(
            meet_in_the_middle(graph, non_hub_degrees, unresolved_pairs)
        )
    return answer(
        requests, group_and_aggregate(path_lengths, "src", "dst", hops="min(hops)")
    ).selectExpr("request_id", "if(src = dst, 0L, hops) AS distance")


def choose_hubs(
    two_way_graph: Graph, degrees: MeasuredFrame, pair_count: int
) -> MeasuredFrame:
    """Return the `id` of each vertex that is cheaper to search from once than to expand per pair.

    The highest-degree vertices are always included, to fill at least one lane.
    """
    degree_threshold = hub_degree(
        two_way_graph, pair_count, searches_per_pass=_HUBS_PER_LANE // 2
    )
    degree = F.expr("out_degree + in_degree")
    top_by_degree = degrees.frame.orderBy(degree.desc(), "id").limit(_HUBS_PER_LANE)
    return checkpoint(
        top_by_degree.union(degrees.frame.where(degree > degree_threshold))
        .select("id")
        .distinct()
    )
