"""Exact two-hop neighbourhoods of every vertex, without enumerating the paths through hubs.

A hub with m in-edges and n out-edges is the intermediate vertex of m * n paths, so each high-degree
intermediate vertex is assigned a hub number, with no limit on how many. A vertex's `feed` lists the
hubs it points to and its `audience` lists the hubs that point to it, so two vertices are connected
through the intersection of those lists. Work is done once per distinct list, not once per vertex.

Vertices that only one hub points to are read directly from that hub. Vertices that several hubs
point to are split into blocks, with one bitmap per hub and block, and each feed combines its hubs'
bitmaps block by block. A feed therefore shuffles one row per block, however many of the block's
vertices it reaches. Paths through non-hub vertices are enumerated explicitly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.bitmaps import most_shared, surplus_counts
from hopspan.operators.degrees import graph_degrees, join_endpoint_values
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_row_number, with_group_row_number
from hopspan.plans.sizing import LIMITS, partitions_for
from hopspan.schemas import require_integer

# A vertex whose in- or out-degree is at most this adds a bounded number of paths per edge.
MIN_HUB_DEGREE = 32
# Treating a vertex as a hub pays off if it saves at least one path per this many graph edges.
_EDGES_PER_SAVED_PATH = 64
# A vertex is skewed if its path count exceeds the task row limit divided by this value.
_BUSY_PART = 8
_SAMPLED_ROWS_PER_TASK = 1000

# The capacity of a Spark bitmap in bits, and the cost of one bitmap in ordinary rows.
BLOCK_BITS = 32_768
_BITMAP_WEIGHT = 128

_VIA_HUBS = "size(array_intersect(feed, audience))"
_IS_SHARED = "size(audience) > 1"


def two_hop_reach(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, one_hop, two_hops): counts of other vertices exactly one and two hops away."""
    annotated = _HubAnnotatedGraph.of(Graph.of(edges))
    # A vertex is counted once per hub that points to it, then the overcount is subtracted.
    feed_hubs = balanced_join(
        _explode_hubs(annotated.feeds(), "feed"), annotated.hubs, ["hub"]
    )
    counts = feed_hubs.select("feed", "out_degree")
    if shared := _SharedHubNeighbors.of(annotated.vertices):
        overcounts = shared.per_block(
            annotated.feeds(), surplus_counts, "surplus bigint"
        )
        counts = counts.union(overcounts.selectExpr("feed", "-surplus"))
    hub_reach = checkpoint(
        group_and_aggregate(counts, "feed", through_hubs="sum(out_degree)")
    )
    non_hub_reach = (
        annotated.listed_paths().where("via_hubs = 0").select("id", "candidate")
    )
    non_hub_reach = annotated.dealt(non_hub_reach).distinct()
    non_hub_reach = group_and_aggregate(non_hub_reach, "id", elsewhere="count(1)")

    vertex_reach = balanced_join(annotated.vertices.frame, hub_reach, ["feed"], "left")
    total_reach_expr = "coalesce(through_hubs, 0) + coalesce(elsewhere, 0)"
    return vertex_reach.join(non_hub_reach, "id", "left").selectExpr(
        "id",
        "out_degree AS one_hop",
        f"{total_reach_expr} - out_degree - 1 AS two_hops",
    )


def two_hop_suggestions(edges: DataFrame | Graph, count: int = 5) -> DataFrame:
    """Return each vertex's top `count` two-hop candidates by how many neighbours point to them."""
    require_integer("count", count, 1)
    annotated = _HubAnnotatedGraph.of(Graph.of(edges))
    paths = annotated.listed_paths()
    if annotated.hubs.rows:
        paths = paths.unionByName(_top_candidates_via_hubs(annotated, count))
    agg_exprs = {
        "via_count": "sum(listed) + max(via_hubs)",
        "known": "bool_or(is_near)",
    }
    candidates = group_and_aggregate(
        annotated.dealt(paths), "id", "salt", "candidate", **agg_exprs
    )
    # Spark keeps only each task's top rows per id before shuffling for this window.
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY via_count DESC, candidate) AS place"
    top_n = (
        candidates.where("NOT known")
        .selectExpr("*", rank_expr)
        .where(f"place <= {count}")
    )
    return top_n.selectExpr("id", "bigint(place) AS place", "candidate", "via_count")


@dataclass(frozen=True)
class _HubAnnotatedGraph:
    """Vertices with their hub lists, `Graph.frame` with its endpoints' lists, and ranked hubs."""

    vertices: MeasuredFrame
    edges: MeasuredFrame
    hubs: MeasuredFrame

    @classmethod
    def of(cls, graph: Graph) -> _HubAnnotatedGraph:
        degrees = graph_degrees(graph).selectExpr(
            "*", "double(in_degree) * out_degree AS paths"
        )
        high_degree = degrees.where(f"least(in_degree, out_degree) > {MIN_HUB_DEGREE}")
        high_degree = checkpoint(
            high_degree.where(f"paths > {graph.size // _EDGES_PER_SAVED_PATH}")
        )
        hubs = MeasuredFrame(
            with_row_number(high_degree, [F.desc("paths"), "id"], "hub"),
            high_degree.rows,
        )

        endpoints = graph.frame.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (id, other, out)"
        )
        vertices = group_and_aggregate(
            balanced_join(
                endpoints, hubs.select("id AS other", "hub"), ["other"], "left"
            ),
            "id",
            out_degree="count_if(id <> other AND out)",
            in_degree="count_if(id <> other AND NOT out)",
            feed="sort_array(collect_list(if(id <> other AND out, hub, NULL)))",
            audience="sort_array(collect_list(if(id <> other AND NOT out, hub, NULL)))",
            is_hub="bool_or(id = other AND hub IS NOT NULL)",
        )
        path_count_expr = (
            "coalesce(sum(if(is_hub, 0D, double(in_degree) * out_degree)), 0D)"
        )
        vertices = checkpoint(
            vertices, listed_paths=path_count_expr, shared=f"count_if({_IS_SHARED})"
        )
        fanout_expr = "if(is_hub, 1L, out_degree + 1) AS fan"
        edges = join_endpoint_values(
            graph.frame,
            vertices.select("id", "feed", "audience", "is_hub", fanout_expr),
        )
        hub_list_exprs = "src_feed AS feed", "dst_audience AS audience"
        edges = edges.selectExpr(
            "src", "dst", *hub_list_exprs, "src_is_hub", "dst_is_hub", "dst_fan"
        )
        return cls(vertices, checkpoint(edges), hubs.select("hub", "out_degree"))

    @property
    def path_tasks(self) -> int:
        """The number of partitions needed to aggregate the enumerated paths in memory."""
        path_count = int(self.vertices.metrics["listed_paths"]) + self.edges.rows
        return partitions_for(self.edges.frame.sparkSession, path_count)

    def listed_paths(self) -> DataFrame:
        """Return a row per self-loop, per edge and per two-hop path through a non-hub vertex."""
        first_hop = self.edges.where("src <> dst AND NOT dst_is_hub")
        first_hop = first_hop.frame.selectExpr("src AS id", "dst AS middle", "feed")
        if self.edges.rows <= LIMITS.broadcast_rows:
            first_hop = first_hop.repartition(self.path_tasks, "id", "middle")
        second_hop = self.edges.where("src <> dst AND NOT src_is_hub")
        second_hop = second_hop.select("src AS middle", "dst AS candidate", "audience")

        via_hubs_expr = f"{_VIA_HUBS} AS via_hubs"
        paths = balanced_join(first_hop, second_hop, ["middle"])
        paths = paths.selectExpr(
            "id", "candidate", via_hubs_expr, "1 AS listed", "false AS is_near"
        )
        return paths.union(
            self.edges.frame.selectExpr("src", "dst", via_hubs_expr, "0", "true")
        )

    def dealt(self, paths: DataFrame) -> DataFrame:
        """Add a `salt` column to `paths` and repartition by `id` and `salt`.

        A vertex's paths are colocated, so deduplication and aggregation need only one shuffle.
        Only the paths of skewed vertices, detected by sampling, are salted with their candidate.
        """
        sample_interval = max(1, LIMITS.max_task_rows // _SAMPLED_ROWS_PER_TASK)
        sample = self.edges.frame.where(f"rand(0) * {sample_interval} < dst_fan")
        path_counts = group_and_aggregate(
            sample, "src", paths=f"sum(greatest(dst_fan, {sample_interval}))"
        )
        skewed = checkpoint(
            path_counts.where(f"{_BUSY_PART} * paths > {LIMITS.max_task_rows}")
        )
        flagged = paths.join(
            skewed.select("src AS id", "true AS busy").for_join(), "id", "left"
        )
        salted = flagged.selectExpr(*paths.columns, "if(busy, candidate, 0L) AS salt")
        return salted.repartition(self.path_tasks, "id", "salt")

    def feeds(self) -> DataFrame:
        return self.vertices.frame.select("feed").distinct()


@dataclass(frozen=True)
class _SharedHubNeighbors:
    """The vertices that several hubs point to: (block, bit, candidate) and (hub, block, bitmap)."""

    members: MeasuredFrame
    bitmaps: MeasuredFrame

    @classmethod
    def of(cls, vertices: MeasuredFrame) -> _SharedHubNeighbors | None:
        """Assign bit positions to the shared vertices by id, or return None if there are none."""
        shared = vertices.where(_IS_SHARED, vertices.metrics["shared"]).select(
            "id", "audience"
        )
        if not shared.rows:
            return None
        position_exprs = (
            f"slot DIV {BLOCK_BITS} AS block",
            f"slot % {BLOCK_BITS} AS bit",
        )
        members = checkpoint(
            with_row_number(shared, ["id"], "slot").selectExpr(
                *position_exprs, "id", "audience"
            )
        )
        hub_bits = _explode_hubs(members.frame, "audience")
        bitmaps = checkpoint(
            group_and_aggregate(
                hub_bits, "hub", "block", bitmap="bitmap_construct_agg(bit)"
            )
        )
        return cls(members.select("block", "bit", "id AS candidate"), bitmaps)

    def per_block(
        self, feeds: DataFrame, combine_fn: Callable, value_schema: str
    ) -> DataFrame:
        """Apply `combine_fn` to feeds and their hubs' bitmaps, returning `feed` and `value_schema`.

        Feeds are hashed into tiles whose bitmaps for one block fit in a task. A block in which only
        a feed's top-ranked hub has members cannot contain an overlap, so it is skipped.
        """
        feeds = checkpoint(
            feeds.where("size(feed) > 1"), hubs="coalesce(sum(size(feed)), 0)"
        )
        num_tiles = partitions_for(
            feeds.frame.sparkSession, feeds.metrics["hubs"] * _BITMAP_WEIGHT
        )
        tiled_feeds = feeds.frame.selectExpr(
            "*", f"pmod(xxhash64(feed), {num_tiles}) AS tile"
        )

        secondary_hubs = tiled_feeds.selectExpr(
            "*", "explode(slice(feed, 2, size(feed))) AS hub"
        )
        feed_blocks = balanced_join(
            secondary_hubs, self.bitmaps.select("hub", "block"), ["hub"]
        )
        feed_blocks = feed_blocks.drop("hub").distinct()
        tile_hubs = _explode_hubs(tiled_feeds, "feed").select("tile", "hub").distinct()
        weighted_bitmaps = MeasuredFrame(
            self.bitmaps.frame, self.bitmaps.rows * _BITMAP_WEIGHT
        )
        tile_bitmaps = balanced_join(
            tile_hubs, weighted_bitmaps, ["hub"], weight=str(_BITMAP_WEIGHT)
        )

        # This stage is compute-heavy for its input size, so size partitions by the estimated work.
        max_bitmaps = feeds.metrics["hubs"] * (self.members.rows // BLOCK_BITS + 1)
        num_partitions = partitions_for(
            tiled_feeds.sparkSession, max_bitmaps, max_bitmaps * _BITMAP_WEIGHT
        )
        feed_blocks, tile_bitmaps = (
            df.toDF(*df.columns)
            .repartition(num_partitions, "tile", "block")
            .groupBy("tile", "block")
            for df in (feed_blocks, tile_bitmaps)
        )
        return feed_blocks.cogroup(tile_bitmaps).applyInArrow(
            combine_fn, f"feed array<bigint>, {value_schema}"
        )


def _explode_hubs(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr("*", f"explode({column}) AS hub")


def _top_candidates_via_hubs(annotated: _HubAnnotatedGraph, count: int) -> DataFrame:
    """Return enough top candidates via hubs to leave each vertex `count` new ones.

    A candidate is new if it is neither the vertex itself nor one of its neighbours. Enumerated
    paths can only raise a candidate's score and contribute their own rows, so a candidate that has
    no such path and is not returned here is outranked by at least `count` others.
    """
    vertex_limits = group_and_aggregate(
        annotated.edges.frame.where("size(feed) > 0").withColumnRenamed("src", "id"),
        "id",
        "feed",
        need=f"{count} + count_if(arrays_overlap(feed, audience))",
    )
    vertex_limits = checkpoint(vertex_limits).frame
    feed_limits = checkpoint(
        group_and_aggregate(vertex_limits, "feed", need="max(need)")
    )

    hub_neighbors = _explode_hubs(
        annotated.vertices.frame.selectExpr("audience", "id AS candidate"), "audience"
    )
    feed_hubs = _explode_hubs(feed_limits.frame, "feed")
    candidates = _join_top_n(feed_hubs, checkpoint(hub_neighbors), "hub", ["candidate"])
    candidates = candidates.selectExpr("feed", "candidate", f"{_VIA_HUBS} AS via_hubs")
    if shared := _SharedHubNeighbors.of(annotated.vertices):
        value_schema = "block bigint, bit bigint, via_hubs int"
        top_bits = checkpoint(
            shared.per_block(feed_limits.frame, most_shared, value_schema)
        )
        shared_candidates = balanced_join(
            top_bits.frame, shared.members, ["block", "bit"]
        )
        candidates = candidates.union(shared_candidates.select(*candidates.columns))
    candidates = checkpoint(candidates.distinct())
    top_n = _join_top_n(
        vertex_limits, candidates, "feed", [F.desc("via_hubs"), "candidate"]
    )
    return top_n.selectExpr(
        "id", "candidate", "via_hubs", "0 AS listed", "false AS is_near"
    )


def _join_top_n(
    wanted: DataFrame, candidates: MeasuredFrame, key: str, order_by: list
) -> DataFrame:
    """Join each row of `wanted` to the top `need` candidates with the same `key`.

    Candidates are bucketed into tiers of doubling size, so a row matches at most 2 * `need` rows.
    """
    ranked = with_group_row_number(candidates, [key], order_by, "rank")
    ranked = checkpoint(ranked.selectExpr("*", "floor(log2(rank + 1)) AS tier"))
    requested_tiers = wanted.selectExpr(
        "*", "explode(sequence(0L, floor(log2(need)))) AS tier"
    )
    return balanced_join(requested_tiers, ranked, [key, "tier"]).where("rank < need")
