"""Cut vertices (articulation points): vertices whose removal disconnects their component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.components import weak_components
from hopspan.operators.degrees import find_high_degree_vertex, join_endpoint_values
from hopspan.operators.forest import SpanningForest
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import HOPS_PER_PASS, PropagationRule, own_value
from hopspan.plans.scratch import scratch_scope

# Each vertex is red or blue in each of 12 colourings, stored as one bit per colour. A vertex
# propagates only the bits set in its own `colours` mask.
_NUM_COLOURINGS = 12
_RED_MASK = 2**_NUM_COLOURINGS - 1
_BLUE_MASK = _RED_MASK << _NUM_COLOURINGS
_COLOUR_PROPAGATION_RULE = PropagationRule(
    sends="fresh <> 0",
    merge={
        "fresh": f"bit_or(fresh) & {own_value('colours & ~arrived')}",
        "arrived": "bit_or(if(own, arrived, fresh))",
        "colours": own_value("colours"),
    },
)
# Colour propagation stops after this many passes, or once this fraction of the vertices is in the
# main block. Any block members it misses are handled by the spanning forest.
_MAX_PASSES = 3
_MIN_MEMBER_FRACTION = 0.75


@scratch_scope()
def cut_vertices(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, pieces, cut_off) for every vertex, ignoring edge direction.

    `pieces` is the number of components that removing the vertex would split its component into,
    and `cut_off` is the total size of all but the largest. An isolated vertex has zero pieces.

    No vertex is actually removed. Spanning forest edges are grouped into biconnected components,
    or blocks (Tarjan and Vishkin, 1985), and each block containing a vertex counts as one piece.
    The number of jobs is logarithmic in the graph size, regardless of topology. If the graph
    `is_tangled`, most of it lies in one block, which is found first and contracted to a single
    vertex before the forest is built.
    """
    graph = Graph.undirected(edges)
    if graph.is_tangled:
        return _cut_vertices_from_main_block(graph)
    return _count_components_after_removal(_label_biconnected_blocks(graph))


def _label_biconnected_blocks(graph: Graph) -> MeasuredFrame:
    forest = SpanningForest.spanning(graph)
    blocks = checkpoint(weak_components(_link_tree_edges_by_cycle(graph, forest)))
    labelled = balanced_join(forest.nodes.frame, blocks, ["id"], "left").selectExpr(
        *forest.nodes.frame.columns, "coalesce(component, id) AS block"
    )
    return checkpoint(labelled, roots="count_if(parent IS NULL)")


def _find_main_block(graph: Graph, pivot: int) -> tuple[MeasuredFrame, MeasuredFrame]:
    """Return vertices found to share one block with `pivot`, and the graph rows of all other vertices.

    Red propagates from `pivot` and blue from one of its neighbours. Paths of different colours are
    vertex-disjoint, so a vertex reached by both colours of a colouring is on a cycle with both seeds.
    """
    neighbor = find_high_degree_vertex(graph, next_to=pivot)
    red_bits = f"(xxhash64(id) & {_RED_MASK})"
    colours_expr = f"""CASE id WHEN {pivot}L THEN {_RED_MASK} WHEN {neighbor}L THEN {_BLUE_MASK}
                  ELSE {red_bits} | shiftleft({red_bits} ^ {_RED_MASK}, {_NUM_COLOURINGS}) END"""
    seed_colours = f"if(id IN ({pivot}L, {neighbor}L), colours, 0L)"
    state = graph.vertices.selectExpr("id", f"{colours_expr} AS colours")
    state = state.selectExpr(
        "*", f"{seed_colours} AS fresh", f"{seed_colours} AS arrived"
    )
    is_member = f"(id IN ({pivot}L, {neighbor}L) OR shiftright(arrived, {_NUM_COLOURINGS}) & arrived <> 0)"
    with graph.index() as index:
        for _ in range(_MAX_PASSES):
            propagated = index.advance(
                state,
                _COLOUR_PROPAGATION_RULE,
                HOPS_PER_PASS,
                members=f"count_if({is_member})",
            )
            state, members = propagated.frame, propagated.where(
                is_member, propagated.metrics["members"]
            )
            if members.rows > _MIN_MEMBER_FRACTION * graph.vertex_count:
                break
        return members.select("id"), index.rows_from(state.where(f"NOT {is_member}"))


def _cut_vertices_from_main_block(graph: Graph) -> DataFrame:
    """Compute `cut_vertices` from the components that remain when the main block is removed.

    Removing a block member disconnects the components adjacent to no other member. For all other
    vertices, the block can be contracted to a single vertex weighted by its size.
    """
    pivot = find_high_degree_vertex(graph)
    members, outer_rows = _find_main_block(graph, pivot)
    outer_vertices = outer_rows.where("src <=> dst", graph.vertex_count - members.rows)
    outer_edges = balanced_join(
        outer_rows.frame, outer_vertices.select("dst", "true AS stays"), ["dst"], "left"
    )
    outer_edges = checkpoint(outer_edges).frame
    induced_edges = outer_edges.where("stays").select("src", "dst")
    components = checkpoint(weak_components(induced_edges).toDF("src", "part", "size"))
    outer_edges = checkpoint(balanced_join(outer_edges, components, ["src"])).frame
    boundary_edges = outer_edges.where("stays IS NULL")
    attached_components = checkpoint(
        group_and_aggregate(
            boundary_edges, "part", "size", id="min(dst)", alone="min(dst) = max(dst)"
        ),
        vertices="coalesce(sum(size), 0)",
        singles="count_if(size = 1)",
    )

    disconnected = attached_components.frame.where("alone").select("id", "size")
    disconnected = disconnected.union(members.frame.selectExpr("id", "0L"))
    remaining_count = f"{members.rows + attached_components.metrics['vertices'] - 1}L"
    cut_off_expr = (
        f"{remaining_count} - greatest(max(size), {remaining_count} - sum(size))"
    )
    member_cuts = group_and_aggregate(
        disconnected, "id", pieces="count(1)", cut_off=cut_off_expr
    )
    singleton_edges = outer_edges.where("size = 1").withColumnRenamed("src", "id")
    singleton_cuts = group_and_aggregate(
        singleton_edges, "id", pieces="bigint(bool_or(id <> dst))", cut_off="0L"
    )

    contracted_edges = outer_edges.where("size > 1").selectExpr(
        "src", f"if(stays, dst, {pivot}L) AS dst"
    )
    nodes = _label_biconnected_blocks(Graph.undirected(contracted_edges))
    nodes = _with_vertex_weight(
        nodes, pivot, members.rows + attached_components.metrics["singles"]
    )
    return union_all(
        [
            member_cuts,
            singleton_cuts,
            _count_components_after_removal(nodes).where(F.col("id") != pivot),
        ]
    )


def _with_vertex_weight(
    nodes: MeasuredFrame, vertex: int, weight: int
) -> MeasuredFrame:
    """Count `vertex` as `weight` vertices in the size of every subtree that contains it."""
    node = nodes.frame.where(F.col("id") == vertex).first()
    if node is None:
        return nodes
    contains_vertex = (
        f"root = {node.root}L AND first <= {node.first}L AND stop > {node.first}L"
    )
    weighted = nodes.frame.withColumn(
        "size", F.expr(f"size + if({contains_vertex}, {weight - 1}L, 0L)")
    )
    return MeasuredFrame(weighted, nodes.rows, nodes.metrics)


def _link_tree_edges_by_cycle(graph: Graph, forest: SpanningForest) -> DataFrame:
    """Return (src, dst) pairs linking tree edges in the same block, each identified by its child vertex.

    The endpoints of a graph edge are paired if neither is an ancestor of the other. A vertex is
    paired with its parent if an edge leads from its subtree to outside the parent's subtree.
    """
    nodes = forest.nodes
    positioned_edges = checkpoint(
        join_endpoint_values(graph.edges, nodes.select("id", "first", "stop"))
    ).frame
    cross_edges = positioned_edges.where("src_stop <= dst_first")

    neighbor_ranges = group_and_aggregate(
        positioned_edges, "src", low="min(dst_first)", high="max(dst_first)"
    )
    subtree_ranges = forest.over_subtrees(
        neighbor_ranges.toDF("id", "low", "high"), low="min(low)", high="max(high)"
    )
    children = balanced_join(
        nodes.frame.where("parent IS NOT NULL"), checkpoint(subtree_ranges), ["id"]
    )
    parent_bounds = nodes.select("id AS parent", "first AS start", "stop AS end")
    linked_children = balanced_join(children, parent_bounds, ["parent"]).where(
        "low < start OR high >= end"
    )
    return cross_edges.select("src", "dst").union(
        linked_children.select("id", "parent")
    )


def _count_components_after_removal(nodes: MeasuredFrame) -> DataFrame:
    """Compute (id, pieces, cut_off) from forest nodes labelled with their blocks.

    Removing a vertex disconnects its children in other blocks; the rest stay connected to the root.
    """
    children = nodes.frame.where("parent IS NOT NULL")
    children = balanced_join(
        children, nodes.select("id AS parent", "block AS upper"), ["parent"]
    )
    disconnected = group_and_aggregate(
        children.where("block <> upper"), "parent", "block", size="sum(size)"
    )
    disconnected = group_and_aggregate(
        disconnected, "parent", below="count(1)", lost="sum(size)", largest="max(size)"
    )

    roots = nodes.where("parent IS NULL", nodes.metrics["roots"])
    with_tree_size = balanced_join(
        nodes.frame, roots.select("root", "size - 1 AS others"), ["root"]
    )
    with_counts = with_tree_size.join(
        disconnected.withColumnRenamed("parent", "id"), "id", "left"
    )
    return with_counts.fillna(0, ["below", "lost", "largest"]).selectExpr(
        "id",
        "below + int(parent IS NOT NULL) AS pieces",
        "others - greatest(largest, others - lost) AS cut_off",
    )
