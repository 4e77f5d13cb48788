"""Triangle counts and clustering coefficients, treating edges as undirected."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.operators.degrees import link_degrees, join_endpoint_values
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_group_row_number


def clustering_coefficients(edges: DataFrame | Graph) -> DataFrame:
    """Compute exact (id, degree, triangles, clustering) for every vertex.

    Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds out-degree
    by sqrt(2m), even for hubs, and every triangle is found once by intersecting the adjacency
    lists of an edge's endpoints. Only the part of a list after that edge needs to be shuffled.
    """
    graph = Graph.undirected(edges)
    degrees = link_degrees(graph)
    endpoints_sql = "struct(src_degree AS degree, src AS id), struct(dst_degree AS degree, dst AS id)"
    oriented_edges = join_endpoint_values(graph.frame.where("src < dst"), degrees)
    oriented_edges = oriented_edges.selectExpr(
        f"least({endpoints_sql}).id AS src", f"greatest({endpoints_sql}) AS upper"
    )
    adjacency_lists = checkpoint(
        group_and_aggregate(
            oriented_edges, "src", above="sort_array(collect_list(upper)).id"
        )
    ).frame

    wedges = adjacency_lists.selectExpr(
        "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, dst)"
    )
    wedges = wedges.selectExpr(
        "src", "dst", "slice(above, place + 2, size(above)) AS higher"
    )
    # Estimate the size of the adjacency lists from the edges they contain, not their row count.
    dst_neighbors = MeasuredFrame(
        adjacency_lists.toDF("dst", "above"), graph.edge_count // 2
    )
    triangles = balanced_join(wedges, dst_neighbors, ["dst"]).selectExpr(
        "src", "dst", "explode(array_intersect(higher, above)) AS top"
    )
    vertex_rows = triangles.selectExpr(
        "stack(3, src, dst, top) AS id", "0L AS degree", "1L AS triangles"
    )
    vertex_rows = vertex_rows.union(degrees.frame.selectExpr("id", "degree", "0L"))
    counts = group_and_aggregate(
        vertex_rows, "id", degree="max(degree)", triangles="sum(triangles)"
    )
    clustering_sql = (
        "if(degree < 2, 0D, 2D * triangles / (double(degree) * (degree - 1)))"
    )
    return counts.selectExpr("*", f"{clustering_sql} AS clustering")


def approx_average_clustering(
    edges: DataFrame | Graph,
    tolerance: float = 0.01,
    failure_probability: float = 1e-6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row: the count of vertices with degree >= 2 and their estimated mean clustering.

    Uses wedge sampling: each trial samples such a vertex and two of its neighbours, and checks
    whether they are adjacent. Hoeffding's bound gives the number of trials, which does not grow
    with the graph.
    """
    graph = Graph.undirected(edges)
    eligible = checkpoint(
        link_degrees(graph).frame.where("degree >= 2").toDF("src", "degree")
    )
    required_trials = math.ceil(math.log(2 / failure_probability) / (2 * tolerance**2))
    sampled_vertices = eligible.where(
        f"pmod(xxhash64({seed}, src), {max(1, eligible.rows // required_trials)}L) = 0"
    )
    trials_per_vertex = math.ceil(required_trials / max(eligible.rows, 1))
    trials = sampled_vertices.frame.selectExpr(
        "*", f"explode(sequence(1, {trials_per_vertex})) AS trial"
    )
    trials = checkpoint(trials)

    sampled_vertices = MeasuredFrame(sampled_vertices.frame.select("src"), trials.rows)
    incident_edges = checkpoint(
        balanced_join(graph.edges, sampled_vertices, ["src"], "left_semi")
    )
    first_position_sql = f"pmod(xxhash64({seed}, src, trial), degree)"
    second_position_sql = f"({first_position_sql} + 1 + pmod(xxhash64({seed}, src, -trial), degree - 1)) % degree"
    sampled_positions = trials.frame.selectExpr(
        "src",
        "trial",
        f"stack(2, {first_position_sql}, {second_position_sql}) AS position",
    )
    sampled_neighbors = balanced_join(
        with_group_row_number(incident_edges, ["src"], ["dst"], "position"),
        MeasuredFrame(sampled_positions, 2 * trials.rows),
        ["src", "position"],
    )
    wedges = group_and_aggregate(
        sampled_neighbors, "src", "trial", low="min(dst)", high="max(dst)"
    )
    neighbor_pairs = wedges.selectExpr("low AS src", "high AS dst")
    neighbor_pairs = checkpoint(
        group_and_aggregate(neighbor_pairs, "src", "dst", trials="count(1)")
    )
    return group_and_aggregate(
        graph.edges.join(neighbor_pairs.for_join(), ["src", "dst"]),
        eligible=f"{eligible.rows}L",
        average_clustering=f"try_divide(coalesce(sum(trials), 0), {trials.rows}D)",
    )
