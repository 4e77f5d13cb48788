"""Greedy routing with only local information, as in Milgram's small-world experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, clean_edges
from hopspan.operators.pairs import answer
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.joins import balanced_join
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sessions import with_partitions_for_rows, with_fixed_partitions
from hopspan.plans.sizing import partitions_for
from hopspan.schemas import MAX_DEPTH, require_integer

_ROUTING_KEYS = ["holder", "topic"]
# Walks without a topic get a sentinel that matches no vertex, so the join key is never null.
_TOPIC, _NO_TOPIC = "concat('=', min(topic))", ""


@scratch_scope()
def forwarding_chains(
    edges: DataFrame | Graph,
    labels: DataFrame,
    requests: DataFrame,
    max_hops: int = MAX_DEPTH,
) -> DataFrame:
    """Return (request_id, outcome, hops, route) for each request with non-null endpoints.

    A message is routed from `src` towards `dst`. Each vertex forwards it to an unvisited
    out-neighbour: the target if possible, otherwise preferring the target's topic in `labels`, then
    the highest out-degree, then the lowest id. The outcome is 'delivered', 'expired' after
    `max_hops` hops, or 'stuck'. `route` lists the visited vertices.

    A chain excludes fewer than `max_hops` neighbours, so only each vertex's top `max_hops` are
    needed, overall and per topic. A hub's edges are ranked once and never replicated per message.
    Until its last hop, a chain depends only on its start and the target's topic, so it is computed
    independently of the target and then truncated at the first vertex with an edge to the target.
    """
    require_integer("max_hops", max_hops, 1)
    graph = Graph.of(edges)
    topics = checkpoint(
        group_and_aggregate(labels.dropna(subset=["id", "topic"]), "id", topic=_TOPIC)
    )
    pairs = checkpoint(clean_edges(requests).distinct()).frame
    pairs = balanced_join(pairs, topics.select("id AS dst", "topic"), ["dst"], "left")
    pairs = checkpoint(pairs.fillna({"topic": _NO_TOPIC}))

    dst_attrs = group_and_aggregate(
        graph.frame, "src", reach="count(1) - 1"
    ).withColumnRenamed("src", "id")
    dst_attrs = checkpoint(
        dst_attrs.join(topics.for_join(), "id", "left").withColumnRenamed("id", "dst")
    )
    candidates = balanced_join(
        graph.edges.withColumnRenamed("src", "holder"), dst_attrs, ["dst"]
    )
    walks = _compute_greedy_walks(
        checkpoint_table(candidates),
        pairs.frame.select("src", "topic").distinct(),
        max_hops,
    )
    chains = checkpoint(
        balanced_join(pairs.frame, walks, ["src", "topic"]).drop("topic")
    )

    results = _truncate_at_delivery(graph, chains, max_hops)
    return answer(requests.dropna(subset=["src", "dst"]), results).selectExpr(
        "request_id", "outcome", "size(route) - 1L AS hops", "route"
    )


def _compute_greedy_walks(
    candidates: MeasuredFrame, starts: DataFrame, max_hops: int
) -> MeasuredFrame:
    """Return (src, topic, route): the greedy walk from each start, ignoring the target.

    The ranked next-hop lists are cached in place, and each hop shuffles only the lists it needs.
    """
    walks = checkpoint(
        starts.selectExpr("src AS holder", "topic", "array(src) AS route")
    )
    max_route_entries = walks.rows * (max_hops + 1)
    partitions = partitions_for(
        starts.sparkSession, max(candidates.rows, max_route_entries)
    )
    top_by_topic, top_overall = (
        with_fixed_partitions(top_hops, partitions).persist()
        for top_hops in (
            _top_next_hops(
                candidates.frame.dropna(), _ROUTING_KEYS, max_hops, "on_topic"
            ),
            _top_next_hops(candidates.frame, ["holder"], max_hops, "overall"),
        )
    )
    finished_walks, hops = [], 0
    try:
        while walks.rows and hops < max_hops:
            hops += 1
            frontier = walks.frame.select(*_ROUTING_KEYS).distinct()
            frontier = frontier.join(top_by_topic, _ROUTING_KEYS, "left").join(
                top_overall, "holder", "left"
            )
            ranked_expr = (
                "array_union(coalesce(on_topic, array()), coalesce(overall, array()))"
            )
            next_hops = frontier.selectExpr(
                *_ROUTING_KEYS, f"slice({ranked_expr}, 1, {hops}) AS options"
            )
            next_hops = checkpoint(
                with_fixed_partitions(next_hops, partitions), n="sum(size(options))"
            )
            next_hops = MeasuredFrame(
                next_hops.frame, max(next_hops.rows, next_hops.metrics["n"])
            )
            advanced = with_partitions_for_rows(
                _advance_walks(walks.frame, next_hops), walks.rows * hops
            )
            advanced = checkpoint_table(advanced, under_way="count(holder)")
            finished_walks.append(advanced.frame.where("holder IS NULL"))
            walks = advanced.where("holder IS NOT NULL", advanced.metrics["under_way"])
    finally:
        top_by_topic.unpersist()
        top_overall.unpersist()
    routes = union_all([*finished_walks, walks.frame]).selectExpr(
        "route[0] AS src", "topic", "route"
    )
    return MeasuredFrame(routes, max_route_entries)


def _top_next_hops(
    candidates: DataFrame, keys: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    """Collect the top `limit` next hops for each value of `keys`, in rank order.

    Spark applies the group limit before the shuffle, so a hub's edges do not skew one partition.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("reach"), "dst")
    )
    top_rows = candidates.withColumn("place", rank).where(F.col("place") <= limit)
    top_hops = group_and_aggregate(
        top_rows,
        *keys,
        **{output_col: "sort_array(collect_list(struct(place, dst))).dst"},
    )
    return top_hops.sortWithinPartitions(*keys)


def _advance_walks(walks: DataFrame, next_hops: MeasuredFrame) -> DataFrame:
    """Advance each walk by one hop. `holder` is null if there is no unvisited neighbour."""
    with_next_hop = balanced_join(walks, next_hops, _ROUTING_KEYS)
    with_next_hop = with_next_hop.selectExpr(
        "*", "get(array_except(options, route), 0) AS next"
    )
    route_expr = "if(next IS NULL, route, concat(route, array(next))) AS route"
    return with_next_hop.selectExpr("next AS holder", "topic", route_expr)


def _truncate_at_delivery(
    graph: Graph, chains: MeasuredFrame, max_hops: int
) -> DataFrame:
    """Return (src, dst, outcome, route), delivering from the first vertex with an edge to `dst`."""
    visits = f"posexplode(slice(route, 1, {max_hops})) AS (passes, holder)"
    visits = chains.frame.selectExpr("src", "dst", visits)
    edges = MeasuredFrame(graph.edges, graph.edge_count).select("src AS holder", "dst")
    adjacent_visits = balanced_join(visits, edges, ["holder", "dst"], "left_semi")
    first_deliveries = checkpoint(
        group_and_aggregate(adjacent_visits, "src", "dst", holders="min(passes) + 1")
    )
    route_expr = """CASE WHEN src = dst THEN array(src) WHEN holders IS NULL THEN route
                    ELSE concat(slice(route, 1, holders), array(dst)) END AS route"""
    outcome_expr = f"""CASE WHEN src = dst OR holders IS NOT NULL THEN 'delivered'
                       WHEN size(route) > {max_hops} THEN 'expired' ELSE 'stuck' END AS outcome"""
    with_delivery = chains.frame.join(
        first_deliveries.for_join(), ["src", "dst"], "left"
    )
    return with_delivery.selectExpr("src", "dst", outcome_expr, route_expr)
