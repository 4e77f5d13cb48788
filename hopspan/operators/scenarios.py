"""Hop histograms for graph variants: undirected, hubs removed, rewired and monthly snapshots."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.functions.time import utc_month
from hopspan.operators.degrees import graph_degrees
from hopspan.operators.events import get_latest_events, valid_events
from hopspan.operators.graph import Graph, clean_edges
from hopspan.operators.search import search, search_variants
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.ranking import with_row_number
from hopspan.schemas import MAX_DEPTH


def undirected_hop_distribution(
    edges: DataFrame,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Compute a hop histogram per link rule: an edge in `either` direction, or in `both`."""
    graph = Graph.two_way(edges).with_variants("0", "if(along AND against, 1, 0)")
    result = search_variants(graph, 2, graph.sample(denom, seed), max_depth)
    link_rule = "if(variant = 0, 'either', 'both') AS link_rule"
    return result.histogram("variant").selectExpr(link_rule, "distance", "pairs")


def hub_removal_hop_distribution(
    edges: DataFrame | Graph,
    removal_fraction: Fraction = Fraction(1, 100),
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Compute the hop histogram after removing the highest-degree vertices.

    Sources are sampled before the removal.
    """
    graph = Graph.of(edges)
    degrees = checkpoint(
        graph_degrees(graph).selectExpr("id", "out_degree + in_degree AS degree")
    )
    ranked = with_row_number(degrees, [F.desc("degree"), "id"], "place")
    hub_count = math.ceil(removal_fraction * graph.vertex_count)
    hubs = checkpoint(ranked.where(f"place < {hub_count}").select("id"))
    sources = graph.sample(denom, seed).join(hubs.for_join(), "id", "left_anti")
    return search(graph.without(hubs), sources, max_depth).histogram()


def rewire(edges: DataFrame) -> DataFrame:
    """Deterministically permute `dst` across the distinct edges, preserving all degrees."""
    distinct_edges = checkpoint(clean_edges(edges).distinct())
    hashed_edges = distinct_edges.select(
        "src", "dst", "md5(concat_ws(':', src, dst)) AS digest"
    )
    ranked_src = with_row_number(distinct_edges, ["src", "dst"], "place").select(
        "place", "src"
    )
    ranked_dst = with_row_number(
        hashed_edges, ["digest", "src", "dst"], "place"
    ).select("place", "dst")
    return ranked_src.join(ranked_dst, "place").select("src", "dst")


def monthly_hop_distribution(
    edges: DataFrame, events: DataFrame, sources: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute the hop histogram from fixed sources at the end of each UTC month with a valid event.

    The graph is stored once, with a validity interval in months on each edge, and all months are
    searched together.
    """
    events_with_month = valid_events(events).selectExpr(
        "*", f"{utc_month('event_time')} AS month_start"
    )
    latest_events = checkpoint(
        get_latest_events(events_with_month, "month_start")
    ).frame
    months = checkpoint(latest_events.select("month_start").distinct())
    months = MeasuredFrame(
        with_row_number(months, ["month_start"], "variant"), months.rows
    )

    changes = latest_events.join(months.for_join(), "month_start")
    initial_edges = (
        clean_edges(edges)
        .distinct()
        .selectExpr("*", "-1L AS variant", "true AS present")
    )
    history = initial_edges.unionByName(changes.select(*initial_edges.columns))
    # An edge has at most one row per month here.
    next_variant_sql = (
        f"lead(variant, 1, {months.rows}) OVER (PARTITION BY src, dst ORDER BY variant)"
    )
    intervals = history.selectExpr(
        "*", "variant AS first_variant", f"{next_variant_sql} - 1 AS last_variant"
    )
    graph = Graph.from_pairs(
        intervals.where("present"), ["first_variant", "last_variant"]
    )

    histograms = search_variants(graph, months.rows, sources, max_depth).histogram(
        "variant"
    )
    return histograms.join(months.for_join(), "variant").select(
        "month_start", "distance", "pairs"
    )
