"""Shortest-path trees, path counts, routes, betweenness and ego networks.

A bit-packed search first computes all distances. The *steps* of a source are the edges of its
shortest-path DAG, which lead one hop farther from it. They are partitioned by distance, so a sweep
over the levels reads each step once and never scans the rest of the graph. Route reconstruction
uses only the steps along each route.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.degrees import join_endpoint_values
from hopspan.operators.graph import Graph, clean_edges
from hopspan.operators.search import (
    SearchResult,
    SearchSlots,
    edges_for_block_search,
    search,
)
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.edge_blocks import EdgeBlocks
from hopspan.plans.frontiers import block_trees
from hopspan.plans.joins import balanced_join
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sessions import with_fixed_partitions
from hopspan.plans.sizing import partitions_for
from hopspan.schemas import MAX_DEPTH


def shortest_path_tree(
    edges: DataFrame | Graph, sources: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (source, id, distance, parent, paths) for every vertex reached from each source.

    `parent` is the lowest-id predecessor on a shortest path, and `paths` is the number of distinct
    shortest paths from the source. With few sources in a large graph, both are computed during
    the search itself.
    """
    slots = SearchSlots.of(sources)
    if pairs := edges_for_block_search(edges, slots.lanes):
        with EdgeBlocks(pairs) as blocks:
            visits = block_trees(blocks, slots.flags(), max_depth)
        roots = _root_visits(slots).frame
        visits = visits.join(F.broadcast(slots.frame), F.expr("bits = flag"))
        return roots.union(visits.select(*roots.columns))
    steps = _ShortestPathSteps.of(Graph.of(edges), sources, max_depth)
    return union_all(level.frame for level in steps.count_paths())


def betweenness(
    edges: DataFrame | Graph, sources: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (id, betweenness): betweenness centrality over the shortest paths from `sources`.

    This is Brandes' accumulation ("A faster algorithm for betweenness centrality", 2001), run
    level by level for all sources together.
    """
    graph = Graph.of(edges)
    contributions = [graph.vertices.selectExpr("id", "0D AS share")]
    for level in _ShortestPathSteps.of(graph, sources, max_depth).accumulate():
        contributions.append(level.frame.selectExpr("id", "paths * onward AS share"))
    return group_and_aggregate(union_all(contributions), "id", betweenness="sum(share)")


@scratch_scope()
def landmark_routes(
    edges: DataFrame | Graph, landmarks: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (source, target, distance, route) for each ordered pair of different landmarks.

    The route is the shortest path, with ties broken by the lowest id at each hop. Both route and
    distance are null if the target is not reached.
    """
    pairs = (
        edges.edges
        if isinstance(edges, Graph)
        else checkpoint_table(clean_edges(edges)).frame
    )
    reversed_edges = pairs.selectExpr("dst AS src", "src AS dst")
    search_result = search(reversed_edges, landmarks, max_depth)
    search_result = SearchResult(
        search_result.slots, checkpoint_table(search_result.levels.frame)
    )
    landmark_ids = MeasuredFrame(
        search_result.slots.frame.select("source"), search_result.slots.count
    )
    landmark_visits = search_result.levels.frame.join(
        landmark_ids.select("source AS id").for_join(), "id"
    )
    routes = _backtrack_routes(
        reversed_edges, search_result, search_result.slots.unpack(landmark_visits)
    )
    routes = routes.selectExpr(
        "route[0] AS source", "id AS target", "size(route) - 1L AS distance", "route"
    )
    return _landmark_pairs(landmark_ids).join(routes, ["source", "target"], "left")


def ego_networks(edges: DataFrame, sources: DataFrame, radius: int = 2) -> DataFrame:
    """Return, for each source, the distinct edges with both endpoints within `radius` hops."""
    distinct_edges = checkpoint(clean_edges(edges).distinct()).frame
    search_result = search(distinct_edges, sources, radius)
    ego_edges = search_result.slots.unpack(
        _with_endpoint_distances(distinct_edges, search_result)
    )
    return ego_edges.select("source", "src", "dst", "src_distance", "dst_distance")


@dataclass(frozen=True)
class _ShortestPathSteps:
    """The shortest-path DAG edges of a completed search, with their count per distance."""

    found: SearchResult
    table: DataFrame
    counts: dict[int, int]

    @classmethod
    def of(cls, graph: Graph, sources: DataFrame, max_depth: int) -> _ShortestPathSteps:
        search_result = search(graph, sources, max_depth)
        packed = _packed_steps(graph, search_result).hint("rebalance", "distance")
        table = checkpoint_table(packed, split_by="distance").frame
        counts = group_and_aggregate(table, "distance", steps="sum(bit_count(bits))")
        return cls(search_result, table, dict(counts.collect()))

    def count_paths(self) -> Iterator[MeasuredFrame]:
        """Yield the levels from distance 0 outward, as (source, id, distance, parent, paths)."""
        level = _root_visits(self.found.slots)
        yield level
        for distance in sorted(self.counts):
            predecessors = level.select("source", "id AS src", "paths")
            incoming = balanced_join(
                self._at(distance), predecessors, ["source", "src"]
            )
            incoming = incoming.withColumnRenamed("dst", "id")
            aggregated = group_and_aggregate(
                incoming,
                "source",
                "id",
                "distance",
                parent="min(src)",
                paths="sum(paths)",
            )
            level = _checkpoint_level(aggregated, self.counts[distance])
            yield level

    def accumulate(self) -> Iterator[MeasuredFrame]:
        """Yield the inner levels from the farthest inward, as (source, id, paths, onward).

        `onward` is the vertex's Brandes dependency divided by its number of shortest paths.
        """
        levels = list(self.count_paths())
        level = levels[-1].select("source", "id", "paths", "0D AS onward")
        for distance in range(len(levels) - 1, 1, -1):
            successors = level.select(
                "source", "id AS dst", "1 / paths + onward AS served"
            )
            contributions = balanced_join(
                self._at(distance), successors, ["source", "dst"]
            )
            contributions = contributions.selectExpr(
                "source", "src AS id", "0D AS paths", "served"
            )
            previous_level = levels[distance - 1].select(
                "source", "id", "paths", "0D AS served"
            )
            combined = contributions.union(previous_level.frame)
            aggregated = group_and_aggregate(
                combined, "source", "id", paths="max(paths)", onward="sum(served)"
            )
            level = _checkpoint_level(
                aggregated, self.counts[distance] + previous_level.rows
            )
            yield level

    def _at(self, distance: int) -> DataFrame:
        return self.found.slots.unpack(self.table.where(f"distance = {distance}"))


def _checkpoint_level(level: DataFrame, estimated_rows: int) -> MeasuredFrame:
    return checkpoint(
        with_fixed_partitions(level, partitions_for(level.sparkSession, estimated_rows))
    )


def _backtrack_routes(
    edges: DataFrame, search_result: SearchResult, visits: DataFrame
) -> DataFrame:
    """Backtrack each visit to its source via lowest-id predecessors; `route` lists the vertices."""
    walks = visits.selectExpr("source", "id", "distance", "array(id) AS route")
    walks = checkpoint(walks, farthest="coalesce(max(distance), 0)")
    max_distance = walks.metrics["farthest"]
    for distance in range(max_distance, 0, -1):
        active = walks.where(f"distance = {distance}").select(
            "source", "id AS dst", "route"
        )
        steps = _incoming_steps(edges, search_result, active, distance)
        # Scale the size estimate by the maximum route length, since each row carries its route.
        candidates = balanced_join(
            steps,
            MeasuredFrame(active.frame, active.rows * max_distance),
            ["source", "dst"],
        )
        advanced = group_and_aggregate(
            candidates, "source", "route", id="min(src)"
        ).selectExpr("source", "id", f"{distance - 1}L", "array_append(route, id)")
        pending = walks.frame.where(f"distance < {distance}")
        previous_walks = walks
        walks = checkpoint_table(pending.union(advanced).hint("rebalance"))
        previous_walks.release()
    return checkpoint(walks.frame).frame


def _incoming_steps(
    edges: DataFrame,
    search_result: SearchResult,
    frontier: MeasuredFrame,
    distance: int,
) -> DataFrame:
    """Return (source, src, dst): the steps into each (source, dst) of `frontier` at `distance`.

    If the frontier and its in-edges are small, neither the graph nor the levels are shuffled.
    """
    flagged = balanced_join(
        frontier.frame,
        MeasuredFrame(search_result.slots.frame, search_result.slots.count),
        ["source"],
    )
    frontier_masks = MeasuredFrame(
        group_and_aggregate(flagged, "lane", "dst", wanted="bit_or(flag)"),
        frontier.rows,
    )
    in_edges = checkpoint(balanced_join(edges, frontier_masks, ["dst"]))
    previous_level = search_result.levels.frame.where(
        f"distance = {distance - 1}"
    ).withColumnRenamed("id", "src")
    steps = balanced_join(previous_level, in_edges, ["lane", "src"])
    return search_result.slots.unpack(
        steps.selectExpr("lane", "src", "dst", "bits & wanted AS bits")
    )


def _root_visits(slots: SearchSlots) -> MeasuredFrame:
    return MeasuredFrame(slots.frame, slots.count).select(
        "source",
        "source AS id",
        "0L AS distance",
        "bigint(NULL) AS parent",
        "1D AS paths",
    )


def _with_endpoint_distances(
    edges: DataFrame, search_result: SearchResult
) -> DataFrame:
    """Join each edge to its endpoint distances; `bits` marks the searches with both distances."""
    src_levels = search_result.levels.select(
        "lane", "id AS src", "distance AS src_distance", "bits AS at_src"
    )
    dst_levels = search_result.levels.select(
        "lane", "id AS dst", "distance AS dst_distance", "bits AS at_dst"
    )
    joined = balanced_join(
        balanced_join(edges, src_levels, ["src"]), dst_levels, ["lane", "dst"]
    )
    return joined.selectExpr(
        "lane", "src", "dst", "src_distance", "dst_distance", "at_src & at_dst AS bits"
    ).where("bits <> 0")


def _packed_steps(graph: Graph, search_result: SearchResult) -> DataFrame:
    """Return (lane, src, dst, bits, distance), where `bits` marks the searches using that step.

    A vertex's distances are bit-sliced into one row, with one mask per binary digit. Each edge
    therefore joins each endpoint once, however many levels it has, and all searches in a lane are
    compared at once.
    """
    [[max_distance]] = search_result.levels.frame.selectExpr(
        "coalesce(max(distance), 0)"
    ).collect()
    digits = range((max_distance + 1).bit_length())
    masks = {
        f"digit_{i}": f"bit_or(if(getbit(distance, {i}) = 1, bits, 0L))" for i in digits
    }
    masks["seen"] = "bit_or(bits)"
    distance_masks = checkpoint(
        group_and_aggregate(search_result.levels.frame, "lane", "id", **masks)
    )
    edges = graph.edges.select("src", "dst")
    if search_result.slots.lanes == 1:
        edges = join_endpoint_values(
            edges, distance_masks.select("id", *masks)
        ).selectExpr("*", "0L AS lane")
    else:
        for endpoint, join_keys in (("src", ["src"]), ("dst", ["lane", "dst"])):
            aliases = (f"{name} AS {endpoint}_{name}" for name in masks)
            edges = balanced_join(
                edges,
                distance_masks.select("lane", f"id AS {endpoint}", *aliases),
                join_keys,
            )

    # Incrementing flips a digit wherever all lower digits are set.
    carry_masks = [
        " & ".join(["-1L", *(f"src_digit_{lower}" for lower in range(i))])
        for i in digits
    ]
    increment_mask = " & ".join(
        f"~(src_digit_{i} ^ ({carry_masks[i]}) ^ dst_digit_{i})" for i in digits
    )
    dag_edges = edges.selectExpr(
        "*", f"src_seen & dst_seen & {increment_mask} AS onward"
    ).where("onward <> 0")
    lower_bound = " + ".join(
        f"if(onward & ~dst_digit_{i} = 0, {1 << i}L, 0L)" for i in digits
    )
    upper_bound = " + ".join(
        f"if(onward & dst_digit_{i} = 0, 0L, {1 << i}L)" for i in digits
    )
    exploded = dag_edges.selectExpr(
        "*", f"explode(sequence({lower_bound}, {upper_bound})) AS distance"
    )
    at_distance_mask = " & ".join(
        f"(dst_digit_{i} ^ (getbit(distance, {i}) - 1L))" for i in digits
    )
    steps = exploded.selectExpr(
        "lane", "src", "dst", f"onward & {at_distance_mask} AS bits", "distance"
    )
    return steps.where("bits <> 0")


def _landmark_pairs(landmarks: MeasuredFrame) -> DataFrame:
    """Return every ordered (source, target) pair of different landmarks."""
    sources = landmarks.frame
    sources = sources.repartition(
        partitions_for(sources.sparkSession, landmarks.rows**2), "source"
    )
    targets = landmarks.select("source AS target").for_join()
    return sources.join(targets, F.expr("source <> target"))
