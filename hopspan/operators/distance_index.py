"""Landmark-based bounds on the distance between any two vertices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, distinct_ids
from hopspan.operators.pairs import answer, distinct_pairs
from hopspan.operators.search import SearchResult, SearchSlots, run_searches
from hopspan.plans.checkpoints import MeasuredFrame, broadcast_if_small, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.schemas import MAX_DEPTH

# Forward and backward search variants, which use a landmark's even and odd bit respectively.
FROM_LANDMARK = 0
TO_LANDMARK = 1
_FROM_MASK = f"{0x5555_5555_5555_5555}L"
_TO_MASK = f"~{_FROM_MASK}"

# SQL expressions over a level `a` of src and a level `b` of dst: the landmarks connecting the two,
# the route through the first such landmark, and the lower bound from the triangle inequality.
_CONNECTING_LANDMARK_BITS = f"(shiftrightunsigned(a.bits, 1) & b.bits & {_FROM_MASK})"
_LANDMARK_ROUTE = f"struct(a.distance + b.distance AS upper_bound, lane, {_CONNECTING_LANDMARK_BITS} & -{_CONNECTING_LANDMARK_BITS} AS flag)"
_LOWER_BOUND = f"""greatest(if(a.bits & b.bits & {_FROM_MASK} = 0, 0L, b.distance - a.distance),
                    if(a.bits & b.bits & {_TO_MASK} = 0, 0L, a.distance - b.distance))"""


def _map_level_pairs(
    expr: str, src_levels: str = "tails", dst_levels: str = "heads"
) -> str:
    return (
        f"flatten(transform({src_levels}, a -> transform({dst_levels}, b -> {expr})))"
    )


_SHORTEST_LANDMARK_ROUTE = f"min(array_min({_map_level_pairs(f'if({_CONNECTING_LANDMARK_BITS} = 0, NULL, {_LANDMARK_ROUTE})')}))"


@dataclass(frozen=True)
class DistanceIndex:
    """Precomputed distances between every vertex and a small set of landmarks, in both directions."""

    found: SearchResult

    @classmethod
    def build(
        cls, two_way_graph: Graph, landmarks: DataFrame, max_depth: int = MAX_DEPTH
    ) -> DistanceIndex:
        """Build the index by searching a `Graph.two_way` forward and backward at the same time."""
        variants = f"explode(array({FROM_LANDMARK}, {TO_LANDMARK})) AS variant"
        searches = checkpoint(
            distinct_ids(landmarks).selectExpr("id AS source", variants)
        )
        edge_mask = f"(if(along, {_FROM_MASK}, 0L) | if(against, {_TO_MASK}, 0L))"
        return cls(
            run_searches(
                two_way_graph, SearchSlots.assign(searches), max_depth, edge_mask
            )
        )

    def upper_bounds(self, pairs: MeasuredFrame) -> DataFrame:
        """Return (src, dst, upper_bound, via) for each pair's shortest route through a landmark, if any."""
        best_routes = group_and_aggregate(
            self._levels_of(pairs), "src", "dst", way=_SHORTEST_LANDMARK_ROUTE
        )
        slots = broadcast_if_small(self.found.slots.frame, self.found.slots.count)
        with_landmark = best_routes.select("src", "dst", "way.*").join(
            slots, ["lane", "flag"]
        )
        return with_landmark.selectExpr("src", "dst", "upper_bound", "source AS via")

    def bounds(self, pairs: MeasuredFrame, max_depth: int) -> DataFrame:
        """Return (src, dst, lower_bound, upper_bound) for pairs with at least one indexed endpoint.

        The lower bound is the largest difference between the endpoints' distances from, or to, any
        landmark. A distance missing from an index built to `max_depth` is at least `max_depth + 1`.
        """
        reached_bits = "aggregate({0}, 0L, (seen, level) -> seen | level.bits)"
        padded_levels = f"array_append({{0}}, struct({max_depth + 1}L AS distance, ~{reached_bits} AS bits))"
        lower_bounds = _map_level_pairs(
            _LOWER_BOUND, padded_levels.format("tails"), padded_levels.format("heads")
        )
        route_lengths = _map_level_pairs(
            f"if({_CONNECTING_LANDMARK_BITS} = 0, NULL, a.distance + b.distance)"
        )
        return group_and_aggregate(
            self._levels_of(pairs),
            "src",
            "dst",
            lower_bound=f"max(array_max({lower_bounds}))",
            upper_bound=f"min(array_min({route_lengths}))",
        )

    def estimate(self, requests: DataFrame) -> DataFrame:
        """Return (request_id, upper_bound, via) for every request. The bound is 0 when src equals dst."""
        bounds = self.upper_bounds(distinct_pairs(requests))
        return answer(requests, bounds).selectExpr(
            "request_id", "if(src = dst, 0L, upper_bound) AS upper_bound", "via"
        )

    def _levels_of(self, pairs: MeasuredFrame) -> DataFrame:
        """Return (src, dst, lane, tails, heads): the bit-packed levels of src and dst, one per distance."""
        endpoints = pairs.frame.selectExpr(
            "src", "dst", "stack(2, src, true, dst, false) AS (id, tail)"
        )
        packed_levels = balanced_join(
            self.found.levels.frame, MeasuredFrame(endpoints, 2 * pairs.rows), ["id"]
        )
        return group_and_aggregate(
            packed_levels,
            "src",
            "dst",
            "lane",
            tails="collect_list(if(tail, struct(distance, bits), NULL))",
            heads="collect_list(if(tail, NULL, struct(distance, bits)))",
        )
