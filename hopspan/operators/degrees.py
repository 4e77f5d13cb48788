"""Vertex degrees, degree statistics and data quality reports for edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, clean_edges
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import frequent_keys, lookup_join
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import require_integer_columns

_EDGE_SAMPLE_SIZE = 100_000


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return (src, dst, copies), the row count of each distinct edge."""
    return group_and_aggregate(clean_edges(edges), "src", "dst", copies="count(1)")


def graph_degrees(graph: Graph) -> DataFrame:
    """Return (id, out_degree, in_degree) for every vertex, excluding duplicate edges and self-loops."""
    endpoints = graph.frame.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)", "src <> dst AS is_edge"
    )
    return group_and_aggregate(
        endpoints,
        "id",
        out_degree="count_if(is_edge AND leaves)",
        in_degree="count_if(is_edge AND NOT leaves)",
    )


def link_degrees(undirected_graph: Graph) -> MeasuredFrame:
    """Return (id, degree) for an undirected graph, with the minimum degree as the `lowest` metric."""
    degrees = group_and_aggregate(undirected_graph.frame, "src", degree="count(1) - 1")
    return checkpoint(degrees.toDF("id", "degree"), lowest="min(degree)")


def two_way_degrees(two_way_graph: Graph) -> MeasuredFrame:
    """Return (id, out_degree, in_degree) for the non-isolated vertices of a `Graph.two_way`."""
    degrees = group_and_aggregate(
        two_way_graph.edges,
        "src",
        out_degree="count_if(along)",
        in_degree="count_if(against)",
    )
    return checkpoint(degrees.withColumnRenamed("src", "id"))


def join_endpoint_values(
    edges: DataFrame, values: MeasuredFrame, how: str = "inner"
) -> DataFrame:
    """Join `values`, keyed by `id`, to both endpoints as `src_<name>` and `dst_<name>` columns."""
    value_columns = [name for name in values.frame.columns if name != "id"]
    can_broadcast = values.rows <= LIMITS.broadcast_rows
    hot_keys = (
        None
        if can_broadcast
        else frequent_keys(edges.selectExpr("stack(2, src, dst) AS id"))
    )
    for endpoint in ("src", "dst"):
        renamed = values.select(
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in value_columns),
        )
        if can_broadcast:
            edges = edges.join(renamed.for_join(), endpoint, how)
        else:
            edges = lookup_join(edges, renamed.frame, endpoint, hot_keys, how)
    return edges


def top_vertices(
    graph: Graph, count: int, score: str = "out_degree + in_degree"
) -> DataFrame:
    """Return the ids of the `count` vertices with the highest `score`, breaking ties by lowest id."""
    return (
        graph_degrees(graph)
        .orderBy(F.expr(score).desc(), "id")
        .limit(count)
        .select("id")
    )


def find_high_degree_vertex(undirected_graph: Graph, next_to: int | None = None) -> int:
    """Return the vertex with the highest degree in a sample of the edges.

    If `next_to` is given, only its neighbours are considered. At least one candidate must exist.
    """
    fraction = min(1.0, _EDGE_SAMPLE_SIZE / undirected_graph.edge_count)
    counts = (
        undirected_graph.edges.select("src")
        .sample(fraction=fraction, seed=0)
        .groupBy("src")
        .count()
    )
    if next_to is not None:
        neighbors = undirected_graph.edges.where(F.col("dst") == next_to)
        counts = neighbors.join(F.broadcast(counts), "src", "left")
    return counts.orderBy(F.desc("count"), "src").first().src


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return incoming and outgoing edge counts and degrees for each vertex.

    `*_edges` counts edge rows; `*_degree` counts distinct neighbours, excluding the vertex itself.
    """
    endpoints = count_edge_copies(edges).selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)",
        "copies",
        "src <> dst AS to_other",
    )
    return group_and_aggregate(
        endpoints,
        "id",
        out_edges="sum(if(leaves, copies, 0))",
        in_edges="sum(if(leaves, 0, copies))",
        out_degree="count_if(to_other AND leaves)",
        in_degree="count_if(to_other AND NOT leaves)",
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the vertex count per in- and out-degree, and the fraction with at least that degree."""
    degrees = vertex_degrees(edges).selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
    )
    # E edges allow at most about sqrt(2E) distinct degrees, so the window partitions stay small.
    cumulative_count = (
        "sum(vertices) OVER (PARTITION BY direction ORDER BY degree DESC)"
    )
    total_count = "sum(vertices) OVER (PARTITION BY direction)"
    counts = group_and_aggregate(degrees, "direction", "degree", vertices="count(1)")
    return counts.selectExpr(
        "*", f"{cumulative_count} / {total_count} AS share_at_least"
    )


def degree_mixing(edges: DataFrame | Graph) -> DataFrame:
    """Return one row with edge reciprocity and out-degree to in-degree assortativity."""
    graph = Graph.two_way(edges)
    src_degree = "src_out_degree"
    dst_degree = "dst_in_degree"
    has_variance = f"min({src_degree}) < max({src_degree}) AND min({dst_degree}) < max({dst_degree})"
    correlation = f"covar_pop({src_degree}, {dst_degree}) / stddev_pop({src_degree}) / stddev_pop({dst_degree})"
    return group_and_aggregate(
        join_endpoint_values(graph.edges.where("along"), two_way_degrees(graph)),
        edge_count="count(1)",
        mutual_edges="count_if(against)",
        reciprocity="try_divide(count_if(against), count(1))",
        assortativity=f"if({has_variance}, {correlation}, NULL)",
    )


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """Return one row counting null-endpoint rows, duplicates, self-loops, and source and sink vertices."""
    require_integer_columns(edges, "src", "dst")
    edge_counts = group_and_aggregate(edges, "src", "dst", copies="count(1)")
    # `is_loop` is null when either endpoint is null. Each edge's totals are counted once, under its src.
    endpoints = edge_counts.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)",
        "copies",
        "src = dst AS is_loop",
    )
    vertex_stats = group_and_aggregate(
        endpoints,
        "id",
        all_rows="sum(if(leaves, copies, 0))",
        broken="sum(if(leaves AND is_loop IS NULL, copies, 0))",
        kept="count_if(leaves AND is_loop IS NOT NULL)",
        has_loop="count_if(is_loop) > 0",
        has_out="count_if(leaves AND NOT is_loop) > 0",
        has_in="count_if(NOT leaves AND NOT is_loop) > 0",
    )
    return group_and_aggregate(
        vertex_stats,
        total_rows="coalesce(sum(all_rows), 0)",
        null_end_rows="coalesce(sum(broken), 0)",
        distinct_edges="coalesce(sum(kept), 0)",
        repeated_rows="coalesce(sum(all_rows - broken - kept), 0)",
        self_loops="count_if(has_loop)",
        vertices="count_if(has_loop OR has_out OR has_in)",
        head_only="count_if(has_in AND NOT has_out)",
        tail_only="count_if(has_out AND NOT has_in)",
        loop_only="count_if(has_loop AND NOT has_out AND NOT has_in)",
    )
