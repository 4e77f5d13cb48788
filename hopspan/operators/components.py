"""Weakly and strongly connected components, with no limit on path length."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.degrees import find_high_degree_vertex, join_endpoint_values
from hopspan.operators.graph import Graph
from hopspan.operators.search import search_variants
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import HOPS_PER_PASS, PropagationRule, own_value
from hopspan.plans.scratch import scratch_scope

# Propagates the minimum label over undirected edges.
_MIN_LABEL_RULE = PropagationRule(
    sends="changed",
    merge={"changed": f"min(label) < {own_value('label')}", "label": "min(label)"},
)

# Sets `near` on the vertices reached from a start vertex. Each vertex sends once.
_FLOOD_FILL_RULE = PropagationRule(
    sends="changed", merge={"changed": "min(near) < max(near)", "near": "max(near)"}
)

# Propagates bit flag 1 forward along edges and flag 2 backward. A vertex sends each flag once.
_PROPAGATED_BITS = "fresh & (int(along) + 2 * int(against))"
_NEW_BITS = f"(bit_or({_PROPAGATED_BITS}) & ~{own_value('seen')})"
_BIDIRECTIONAL_REACH_RULE = PropagationRule(
    sends=f"{_PROPAGATED_BITS} <> 0",
    merge={
        "changed": f"{_NEW_BITS} <> 0",
        "fresh": _NEW_BITS,
        "seen": f"{_NEW_BITS} | {own_value('seen')}",
    },
)

# Propagates the minimum `ancestor` forward along edges and the minimum `descendant` backward.
_MIN_ANCESTOR = "min(if(own OR along, ancestor, NULL))"
_MIN_DESCENDANT = "min(if(own OR against, descendant, NULL))"
_MIN_ANCESTOR_DESCENDANT_RULE = PropagationRule(
    sends="changed",
    merge={
        "changed": (
            f"{_MIN_ANCESTOR} < {own_value('ancestor')} OR {_MIN_DESCENDANT} < {own_value('descendant')}"
        ),
        "ancestor": _MIN_ANCESTOR,
        "descendant": _MIN_DESCENDANT,
    },
)

# A vertex is `changed` on the hop where its in-degree or out-degree first drops to zero.
_REMAINING_IN_DEGREE = "sum(if(own, ins, -bigint(along)))"
_REMAINING_OUT_DEGREE = "sum(if(own, outs, -bigint(against)))"
_TRIM_RULE = PropagationRule(
    sends="changed",
    merge={
        "changed": f"least({_REMAINING_IN_DEGREE}, {_REMAINING_OUT_DEGREE}) = 0 AND {own_value('least(ins, outs)')} > 0",
        "ins": _REMAINING_IN_DEGREE,
        "outs": _REMAINING_OUT_DEGREE,
    },
)


def weak_components(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, component, component_size), ignoring direction. `component` is the minimum id.

    Each vertex is labelled with the minimum hash within a few hops, vertices with equal labels are
    contracted, and the process repeats. The graph shrinks by a constant factor each round, so long
    chains need a logarithmic number of passes. xxhash64 is collision-free on bigints.
    If `Graph.is_tangled` is true, the first round instead contracts the neighbourhood of one
    high-degree vertex, which traverses each edge only once.
    """
    graph = Graph.undirected(edges)
    contractions = []
    while graph.edge_count:
        contract = (
            _contract_around_hub
            if graph.is_tangled and not contractions
            else _contract_all_vertices
        )
        labels, contracted_edges = contract(graph)
        contractions.append(labels)
        contracted_edges = contracted_edges.selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        previous_graph = graph
        graph = Graph.undirected(contracted_edges)
        previous_graph.release()

    # Label each component with the last vertex it was contracted into and that vertex's level.
    final_labels = graph.vertices.selectExpr(
        "id", f"{_stage_label_sql(len(contractions), 'id')} AS label"
    )
    final_labels = MeasuredFrame(final_labels, graph.vertex_count)
    while contractions:
        level_mapping = contractions.pop().frame.withColumnRenamed("label", "merged")
        resolved = balanced_join(
            level_mapping,
            final_labels.select("id AS merged", "label"),
            ["merged"],
            "left",
        )
        fallback_label = _stage_label_sql(len(contractions) + 1, "merged")
        final_labels = checkpoint(
            resolved.selectExpr("id", f"coalesce(label, {fallback_label}) AS label")
        )
    return _relabel_by_min_id(final_labels.frame)


@scratch_scope()
def strong_components(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, component, component_size) for the strongly connected components (SCCs)."""
    graph = Graph.two_way(edges)
    pivot = _choose_pivot(graph)
    if graph.is_tangled:
        return _strong_components(graph, *_split_at_pivot(graph, pivot))
    return _strong_components(
        graph, *_split_at_core(graph, _assign_zones(graph, pivot))
    )


def bow_tie(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, zone): the bow-tie decomposition around the largest strongly connected component.

    That component is the 'core'. Vertices that can reach it are 'in' and those reachable from it
    are 'out'. Any other vertex is a 'tendril' if weakly connected to it, otherwise an 'island'.
    """
    graph = Graph.two_way(edges)
    zones = _assign_zones(graph, _choose_pivot(graph))
    if 2 * zones.metrics["core"] <= graph.vertex_count:
        components = _strong_components(graph, *_split_at_core(graph, zones))
        zones = _assign_zones(graph, largest_component(components))
    return graph.vertices.join(zones.frame, "id", "left").fillna({"zone": "island"})


def largest_component(components: DataFrame) -> DataFrame:
    """Return the largest component's minimum `id`, or no rows if empty. The lowest id wins ties."""
    representatives = components.where("id = component")
    return representatives.orderBy(F.desc("component_size"), "id").limit(1).select("id")


def _contract_all_vertices(graph: Graph) -> tuple[MeasuredFrame, DataFrame]:
    """Return (id, label) for every vertex, and the edges whose endpoints have different labels."""
    state = graph.vertices.selectExpr("id", "xxhash64(id) AS label", "true AS changed")
    with graph.index() as index:
        labels = index.advance(state, _MIN_LABEL_RULE, HOPS_PER_PASS).select(
            "id", "label"
        )
    return labels, join_endpoint_values(graph.edges, labels).where(
        "src_label < dst_label"
    )


def _contract_around_hub(graph: Graph) -> tuple[MeasuredFrame, DataFrame]:
    """Like `_contract_all_vertices`, but shuffle only the edges of vertices far from the hub."""
    hub = f"{find_high_degree_vertex(graph)}L"
    state = graph.vertices.selectExpr(
        "id", f"id = {hub} AS near", f"id = {hub} AS changed"
    )
    with graph.index() as index:
        state = index.advance(state, _FLOOD_FILL_RULE, HOPS_PER_PASS)
        unreached_edges = index.rows_from(state.frame.where("NOT near"))
    labels = state.select("id", f"xxhash64(if(near, {hub}, id)) AS label")
    contracted_edges = unreached_edges.frame.where("src <> dst").selectExpr(
        "xxhash64(src) AS src_label", "dst"
    )
    dst_labels = labels.select("id AS dst", "label AS dst_label")
    contracted_edges = checkpoint(balanced_join(contracted_edges, dst_labels, ["dst"]))
    unreached_edges.release()
    return labels, contracted_edges.frame


def _choose_pivot(two_way_graph: Graph) -> DataFrame:
    """Return the vertex with the highest in-degree * out-degree, which is likely in the core."""
    path_counts = group_and_aggregate(
        two_way_graph.edges, "src", paths="double(count_if(along)) * count_if(against)"
    )
    return path_counts.orderBy(F.desc("paths"), "src").limit(1).selectExpr("src AS id")


def _assign_zones(two_way_graph: Graph, pivot: DataFrame) -> MeasuredFrame:
    """Assign each vertex connected to `pivot` a bow-tie zone relative to the pivot's SCC."""
    # The three searches use the bit flags 1 (forward), 2 (undirected) and 4 (backward).
    graph = two_way_graph.with_variants("if(along, 0, 1)", "if(against, 2, 1)")
    levels = search_variants(graph, 3, pivot, max_depth=None).levels.frame
    zone = """CASE bit_or(bits) WHEN 7 THEN 'core' WHEN 6 THEN 'in' WHEN 3 THEN 'out'
                                ELSE 'tendril' END"""
    return checkpoint(
        group_and_aggregate(levels, "id", zone=zone), core="count_if(zone = 'core')"
    )


def _split_at_core(
    two_way_graph: Graph, zones: MeasuredFrame
) -> tuple[MeasuredFrame, Graph]:
    """Return the core vertices of `zones` and the graph without them."""
    core = zones.where("zone = 'core'", zones.metrics["core"])
    return core, two_way_graph.without(core)


def _split_at_pivot(
    two_way_graph: Graph, pivot: DataFrame
) -> tuple[MeasuredFrame, Graph]:
    """Return the SCC of `pivot` and the remaining graph, without shuffling the SCC's edges."""
    initial_bits = f"if(id = {pivot.first().id}L, 3, 0)"
    state = two_way_graph.vertices.selectExpr(
        "id", f"{initial_bits} AS fresh", f"{initial_bits} AS seen"
    )
    with two_way_graph.index() as index:
        reached = index.settle(state, _BIDIRECTIONAL_REACH_RULE)
        remaining_ids = checkpoint(reached.frame.where("seen <> 3").select("id"))
        candidate_edges = index.rows_from(remaining_ids.frame).frame
    remaining_edges = balanced_join(
        candidate_edges, remaining_ids.select("id AS dst"), ["dst"], "left_semi"
    )
    return reached.where("seen = 3"), Graph.from_frame(
        remaining_edges.select(*two_way_graph.frame.columns)
    )


def _strong_components(
    two_way_graph: Graph, core: MeasuredFrame, remaining_graph: Graph
) -> DataFrame:
    """Given one known SCC, `core`, trim `remaining_graph` and split it until no edges are left.

    Vertices in an SCC share the same ancestors and descendants, so each vertex computes the minimum
    hash over each set. If the two are equal, it is in the same SCC as the vertex with that hash.
    An edge whose endpoints have different minimums cannot be on a cycle and is dropped.
    """
    component_labels = [
        core.frame.selectExpr("id", f"{_stage_label_sql(0, '0L')} AS label")
    ]
    graph = _trim_acyclic_vertices(remaining_graph)
    for iteration in itertools.count(1):
        if not graph.edge_count:
            break
        hash_sql = f"xxhash64({iteration}, id)"
        state = graph.vertices.selectExpr(
            "id",
            f"{hash_sql} AS ancestor",
            f"{hash_sql} AS descendant",
            "true AS changed",
        )
        with graph.index() as index:
            min_hashes = index.settle(state, _MIN_ANCESTOR_DESCENDANT_RULE).select(
                "id", "ancestor", "descendant"
            )
        label = f"{_stage_label_sql(iteration, 'ancestor')} AS label"
        component_labels.append(
            min_hashes.frame.where("ancestor = descendant").selectExpr("id", label)
        )
        unresolved_edges = join_endpoint_values(
            graph.edges.where("along"), min_hashes
        ).where(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
            " AND src_ancestor <> src_descendant"
        )
        previous_graph = graph
        graph = Graph.two_way(unresolved_edges)
        previous_graph.release()

    labelled = two_way_graph.vertices.join(union_all(component_labels), "id", "left")
    singleton_label = _stage_label_sql(-1, "id")
    labelled = checkpoint(
        labelled.selectExpr("id", f"coalesce(label, {singleton_label}) AS label")
    )
    return _relabel_by_min_id(labelled.frame)


def _trim_acyclic_vertices(two_way_graph: Graph) -> Graph:
    """Iteratively remove vertices with no in-edges or no out-edges, which cannot be on a cycle."""
    degrees = group_and_aggregate(
        two_way_graph.frame,
        "src",
        ins="count_if(against AND src <> dst)",
        outs="count_if(along AND src <> dst)",
    )
    state = degrees.selectExpr(
        "src AS id", "ins", "outs", "least(ins, outs) = 0 AS changed"
    )
    with two_way_graph.index() as index:
        trimmed_vertices = index.settle(state, _TRIM_RULE).where("least(ins, outs) = 0")
    remaining_graph = two_way_graph.without(trimmed_vertices)
    two_way_graph.release()
    return remaining_graph


def _stage_label_sql(stage: int, value: str) -> str:
    """Return SQL for a label that cannot collide with labels from other stages."""
    return f"struct({stage} AS stage, {value} AS value)"


def _relabel_by_min_id(labelled: DataFrame) -> DataFrame:
    components = checkpoint(
        group_and_aggregate(
            labelled, "label", component="min(id)", component_size="count(1)"
        )
    )
    return balanced_join(labelled, components, ["label"]).select(
        "id", "component", "component_size"
    )
