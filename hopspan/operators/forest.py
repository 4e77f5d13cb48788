"""Spanning forests built by graph contraction and numbered by an Euler tour.

All operations take a logarithmic number of jobs, regardless of the graph's diameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.degrees import join_endpoint_values
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.joins import balanced_join
from hopspan.plans.pointers import follow_pointers
from hopspan.plans.ranking import with_row_number
from hopspan.plans.sessions import with_partitions_for_rows

# Range queries over a tour use pre-aggregated cells whose width grows by a factor of 2^4 per level.
_CELL_BITS = 4


def boruvka_rounds(edges: MeasuredFrame) -> Iterator[MeasuredFrame]:
    """Run Boruvka's algorithm on (src, dst, rank) edges, which must have unique ranks and no self-loops.

    In each round, every component with a remaining edge selects its lowest-ranked one, and the
    components joined by those edges are merged. Each round yields (id, rank, at_src, next): the
    component's representative vertex, its selected edge, whether it contains that edge's src, and
    the component it merges into. Across all rounds, the rows with `id <> next` contain each edge
    of the minimum spanning forest exactly once.
    """
    while edges.rows:
        endpoints_expr = (
            "stack(2, src, dst, true, dst, src, false) AS (id, other, at_src)"
        )
        min_rank_aggs = {
            name: f"min_by({name}, rank)" for name in ("other", "at_src", "rank")
        }
        min_edges = group_and_aggregate(
            edges.frame.selectExpr("rank", endpoints_expr), "id", **min_rank_aggs
        )
        # In each merge, exactly two components select the same edge. The lower id becomes the root.
        is_root = "count(1) OVER (PARTITION BY rank) = 2 AND id < other"
        min_edges = min_edges.selectExpr(
            "id", "rank", "at_src", f"if({is_root}, id, other) AS next"
        )
        merged = follow_pointers(with_partitions_for_rows(min_edges, 2 * edges.rows))
        yield merged.select("id", "rank", "at_src", "next")

        cross_edges = join_endpoint_values(edges.frame, merged.select("id", "next"))
        cross_edges = cross_edges.where("src_next <> dst_next").selectExpr(
            "*",
            "least(src_next, dst_next) AS low",
            "greatest(src_next, dst_next) AS high",
        )
        min_rank_aggs = {
            endpoint: f"min_by({endpoint}_next, rank)" for endpoint in ("src", "dst")
        }
        deduplicated = group_and_aggregate(
            cross_edges, "low", "high", **min_rank_aggs, rank="min(rank)"
        ).drop("low", "high")
        edges = checkpoint_table(with_partitions_for_rows(deduplicated, edges.rows))


@dataclass(frozen=True)
class SpanningForest:
    """A spanning forest with one rooted tree per connected component.

    `nodes` is (id, root, parent, size, first, stop), with a null parent for roots. A vertex's subtree
    contains the `size` vertices of the same tree whose `first` is in its range [first, stop).
    """

    nodes: MeasuredFrame

    @classmethod
    def spanning(cls, undirected_graph: Graph) -> SpanningForest:
        # xxhash64 is collision-free on bigints, so these ranks are unique.
        rank_expr = "xxhash64(monotonically_increasing_id()) AS rank"
        edges = checkpoint_table(
            undirected_graph.frame.where("src < dst").selectExpr(
                "src", "dst", rank_expr
            )
        )
        round_merges = [edges.frame.limit(0).selectExpr("src AS id", "rank")]
        round_merges += [
            r.frame.where("id <> next").select("id", "rank")
            for r in boruvka_rounds(edges)
        ]
        merges = checkpoint(union_all(round_merges))
        tree_edges = edges.frame.join(merges.for_join(), "rank", "left_semi")
        roots = checkpoint(
            undirected_graph.vertices.join(merges.for_join(), "id", "left_anti")
        )

        children = checkpoint(
            _child_nodes_from_tours(
                _euler_tours(MeasuredFrame(tree_edges, merges.rows), roots)
            )
        )
        members = children.frame.select("root").union(roots.frame)
        root_nodes = group_and_aggregate(members, "root", size="count(1)")
        root_nodes = root_nodes.selectExpr("*", "root AS id", "0L AS first")
        nodes = children.frame.unionByName(root_nodes, allowMissingColumns=True)
        nodes = nodes.selectExpr("*", "first + 2 * size AS stop")
        return cls(checkpoint_table(nodes, longest="coalesce(max(stop), 1)"))

    def over_subtrees(self, values: DataFrame, **min_max_aggs: str) -> DataFrame:
        """Compute minima or maxima of `values` over each subtree. `values` need not cover every `id`.

        A subtree is a contiguous range of its Euler tour. At each level, the fully contained cells
        near both ends of the range are looked up, and the next level's larger cells cover the middle.
        """
        max_level = self.nodes.metrics["longest"].bit_length()
        levels_expr = f"explode(sequence(0, {max_level}, {_CELL_BITS})) AS level"
        positioned = balanced_join(
            values, self.nodes.select("id", "root", "first"), ["id"]
        )
        positioned = positioned.selectExpr("*", levels_expr).selectExpr(
            "*", "shiftright(first, level) AS cell"
        )
        cells = group_and_aggregate(positioned, "root", "level", "cell", **min_max_aggs)
        cells = checkpoint(
            cells.selectExpr("*", f"shiftright(cell, {_CELL_BITS}) AS block")
        )

        ranges = self.nodes.frame.selectExpr(
            "id", "root", "first", "stop", levels_expr
        ).selectExpr(
            "*",
            "-shiftright(-first, level) AS start",
            "shiftright(stop, level) - 1 AS end",
        )
        boundary_blocks = (
            f"array(shiftright(start, {_CELL_BITS}), shiftright(end, {_CELL_BITS}))"
        )
        probes = ranges.where("start <= end")
        probes = probes.selectExpr(
            "*", f"explode(array_distinct({boundary_blocks})) AS block"
        )
        matched_cells = balanced_join(probes, cells, ["root", "level", "block"])
        return group_and_aggregate(
            matched_cells.where("cell BETWEEN start AND end"), "id", **min_max_aggs
        )


def _euler_tours(tree_edges: MeasuredFrame, roots: MeasuredFrame) -> DataFrame:
    """Return (src, dst, rank, root, steps) for both arcs of each tree edge.

    `steps` is the distance to the end of the tour. After entering a vertex along one edge, the tour
    leaves along the next edge in that vertex's cyclic order.
    """
    arcs = tree_edges.frame.selectExpr(
        "rank", "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    arcs = checkpoint(with_row_number(checkpoint(arcs), ["src", "dst"], "arc")).frame
    arc_ranges = group_and_aggregate(arcs, "src", lowest="min(arc)", highest="max(arc)")
    arc_ranges = arc_ranges.join(
        roots.select("id AS src", "true AS is_root").for_join(), "src", "left"
    )
    reverse_arcs = balanced_join(arcs, checkpoint(arc_ranges), ["src"])
    reverse_arcs = reverse_arcs.selectExpr(
        "*", "sum(arc) OVER (PARTITION BY rank) - arc AS id"
    )
    successor_expr = "CASE WHEN arc < highest THEN arc + 1 WHEN is_root THEN id ELSE lowest END AS next"
    tours = follow_pointers(
        reverse_arcs.selectExpr(
            "id", successor_expr, "dst AS src", "src AS dst", "rank"
        )
    )
    final_arcs = tours.where("id = next", roots.rows).select("next", "dst AS root")
    return balanced_join(tours.frame, final_arcs, ["next"])


def _child_nodes_from_tours(tours: DataFrame) -> DataFrame:
    """Return (id, root, parent, size, first) for every non-root vertex.

    A tour descends each tree edge, visits the child's subtree, then returns along the same edge.
    """
    return group_and_aggregate(
        tours,
        "rank",
        id="max_by(dst, steps)",
        root="max(root)",
        parent="max_by(src, steps)",
        size="(max(steps) - min(steps) + 1) DIV 2",
        first="min(steps) + 1",
    ).drop("rank")
