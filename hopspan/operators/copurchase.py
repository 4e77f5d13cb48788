"""Hop distances between parts, with an edge from each part on an order line to each on the next."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.operators.distribution import hop_distribution
from hopspan.operators.graph import Graph, sample_sources
from hopspan.operators.search import SearchSlots, run_searches
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.schemas import MAX_DEPTH, require_denom

# With at most this many rows per order line, joining consecutive lines keeps the graph size linear.
MAX_PAIRED_ROWS = 32


def copurchase_hop_distribution(
    lineitem: DataFrame,
    denom: int,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return the (distance, pairs) histogram, sampling one in `denom` parts as sources."""
    require_denom(denom)
    lines = lineitem.selectExpr(
        "l_orderkey AS order_id",
        "bigint(l_linenumber) AS line",
        "bigint(l_partkey) AS part",
    ).where("order_id IS NOT NULL AND line IS NOT NULL AND part IS NOT NULL")
    src_parts = lines.selectExpr("order_id", "line", "part AS src")
    dst_parts = lines.selectExpr("order_id", "line - 1 AS line", "part AS dst")

    skewed_keys = (
        lines.groupBy("order_id", "line").count().where(f"count > {MAX_PAIRED_ROWS}")
    )
    if skewed_keys.count():
        return _search_through_junctions(
            _build_junction_graph(src_parts, dst_parts), denom, seed, max_depth
        )
    return hop_distribution(
        src_parts.join(dst_parts, ["order_id", "line"]), denom, seed, max_depth
    )


def _build_junction_graph(src_parts: DataFrame, dst_parts: DataFrame) -> Graph:
    """Connect m parts on a line to n on the next via a junction vertex: m + n edges, not m * n."""
    endpoints = src_parts.unionByName(dst_parts, allowMissingColumns=True)
    endpoints = checkpoint(endpoints.distinct()).frame
    junctions = group_and_aggregate(
        endpoints, "order_id", "line", is_used="count(src) > 0 AND count(dst) > 0"
    )
    junctions = junctions.where("is_used").selectExpr(
        "order_id", "line", "monotonically_increasing_id() AS junction"
    )
    vertex_template = (
        "struct({0} IS NOT NULL AS is_part, coalesce({0}, junction) AS key) AS {0}"
    )
    edges = balanced_join(endpoints, checkpoint(junctions), ["order_id", "line"])
    return Graph.from_pairs(
        edges.selectExpr(vertex_template.format("src"), vertex_template.format("dst"))
    )


def _search_through_junctions(
    graph: Graph, denom: int, seed: int, max_depth: int
) -> DataFrame:
    parts = graph.vertices.where("id.is_part").selectExpr(
        "id.key AS id", "id AS source"
    )
    slots = SearchSlots.assign(
        checkpoint(sample_sources(parts, denom, seed).select("source"))
    )
    histogram = run_searches(graph, slots, 2 * max_depth).histogram()
    return histogram.where("distance % 2 = 0").selectExpr(
        "distance DIV 2 AS distance", "pairs"
    )
