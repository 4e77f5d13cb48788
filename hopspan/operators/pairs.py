"""Queries on given vertex pairs. `requests` has the columns request_id, src and dst."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.degrees import link_degrees, join_endpoint_values
from hopspan.operators.graph import Graph, clean_edges
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, checkpoint_table
from hopspan.plans.joins import balanced_join

_NO_OVERLAP_DEFAULTS = {
    "follows": False,
    "followed_back": False,
    "common": 0,
    "weighted": 0.0,
    "two_step_paths": 0,
    "jaccard": 0.0,
}


def distinct_pairs(requests: DataFrame) -> MeasuredFrame:
    """Return the distinct (src, dst) pairs whose endpoints are non-null and different."""
    return checkpoint(clean_edges(requests).where("src <> dst").distinct())


def answer(requests: DataFrame, pair_results: DataFrame) -> DataFrame:
    """Left join `pair_results` to `requests` on (src, dst)."""
    return balanced_join(requests, checkpoint(pair_results), ["src", "dst"], "left")


def neighborhood_overlap(two_way_graph: Graph, pairs: MeasuredFrame) -> DataFrame:
    """Compute direct-edge and common-neighbour metrics for each pair in a `Graph.two_way`.

    `common` counts shared neighbours and `weighted` sums 1/ln(degree) over them (Adamic-Adar).
    `follows` and `followed_back` flag the direct edges, and `two_step_paths` counts the directed
    paths of length two. Only the neighbours of the lower-degree endpoint are enumerated.
    """
    degrees = link_degrees(two_way_graph)
    oriented_pairs = checkpoint(
        join_endpoint_values(pairs.frame, degrees).selectExpr(
            "*",
            "if(src_degree <= dst_degree, src, dst) AS lesser",
            "if(src_degree <= dst_degree, dst, src) AS greater",
        )
    )
    # The self-loop row makes `lesser` its own neighbour, so the same join finds direct edges.
    lesser_edges = two_way_graph.frame.toDF(
        "lesser", "middle", "from_lesser", "to_lesser"
    )
    greater_edges = two_way_graph.edges.toDF(
        "greater", "middle", "from_greater", "to_greater"
    )
    candidates = checkpoint_table(
        balanced_join(lesser_edges, oriented_pairs, ["lesser"])
    )
    common_neighbors = balanced_join(
        candidates.frame,
        MeasuredFrame(greater_edges, two_way_graph.edge_count),
        ["greater", "middle"],
    )
    common_neighbors = checkpoint(common_neighbors).frame
    candidates.release()
    common_neighbors = balanced_join(
        common_neighbors, degrees.select("id AS middle", "degree"), ["middle"]
    )

    is_directed_path = (
        "if(lesser = src, from_lesser AND to_greater, from_greater AND to_lesser)"
    )
    overlap = group_and_aggregate(
        common_neighbors,
        "src",
        "dst",
        follows="bool_or(middle = lesser AND if(lesser = src, to_greater, from_greater))",
        followed_back="bool_or(middle = lesser AND if(lesser = src, from_greater, to_greater))",
        common="count_if(middle <> lesser)",
        weighted="sum(if(middle <> lesser, 1 / ln(degree), 0D))",
        two_step_paths=f"count_if(middle <> lesser AND {is_directed_path})",
        degree_sum="max(src_degree + dst_degree)",
    ).selectExpr("* EXCEPT (degree_sum)", "common / (degree_sum - common) AS jaccard")
    return pairs.frame.join(overlap, ["src", "dst"], "left").fillna(
        _NO_OVERLAP_DEFAULTS
    )


def pair_common_neighbors(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return adjacency and common-neighbour metrics for each request with two different ids."""
    overlap = neighborhood_overlap(Graph.two_way(edges), distinct_pairs(requests))
    return answer(requests.where("src <> dst"), overlap).selectExpr(
        "request_id",
        "follows OR followed_back AS linked",
        "common",
        "jaccard",
        "weighted",
    )
