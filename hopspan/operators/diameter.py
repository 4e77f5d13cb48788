"""Bounds on the diameter of the largest connected component, ignoring edge direction."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.components import largest_component, weak_components
from hopspan.operators.degrees import top_vertices
from hopspan.operators.graph import Graph
from hopspan.operators.search import (
    SearchResult,
    SearchSlots,
    edges_for_block_search,
    search,
    search_blocks,
)
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.edge_blocks import EdgeBlocks

_RESULT_SCHEMA = "component_size bigint, lower_bound bigint, upper_bound bigint, end_a bigint, end_b bigint"
_SOURCES_PER_SWEEP = 16
# Number of edge endpoints sampled to pick the first source in a large graph. Any source is valid.
_START_ENDPOINT_SAMPLE_SIZE = 200_000


def diameter_bounds(edges: DataFrame | Graph, slack: float = 1.5) -> DataFrame:
    """Return one row with diameter bounds and two vertices that are `lower_bound` hops apart.

    `upper_bound` is at most `slack` times `lower_bound`, rounded up; `slack=1` gives the exact
    diameter. A search from s bounds the eccentricity of each vertex v by eccentricity(s) +
    distance(s, v). Each sweep searches from the vertices with the highest remaining bounds, until
    the diameter bounds are within `slack`. See Takes and Kosters (2011).
    """
    if slack < 1:
        raise ValueError(f"slack must be at least 1, not {slack!r}")
    if block_edges := edges_for_block_search(edges):
        return _bounds_in_blocks(block_edges, slack)
    graph = Graph.undirected(edges)
    if not graph.vertex_count:
        return graph.frame.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return _tighten_bounds(
        _search_largest_component(graph), partial(search, graph, max_depth=None), slack
    )


def _bounds_in_blocks(edges: MeasuredFrame, slack: float) -> DataFrame:
    """Bound the diameter of a large graph, building edge blocks once and reusing them for every sweep."""
    symmetric_edges = edges.frame.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    sampled_edges = symmetric_edges.sample(
        min(1.0, _START_ENDPOINT_SAMPLE_SIZE / (2 * edges.rows)), seed=0
    )
    start_vertex = (
        sampled_edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    )
    with EdgeBlocks(MeasuredFrame(symmetric_edges, 2 * edges.rows)) as blocks:

        def run_sweep(sources: DataFrame) -> SearchResult:
            return search_blocks(blocks, SearchSlots.of(sources), max_depth=None)

        result = run_sweep(start_vertex.selectExpr("src AS id"))
        if 2 * result.levels.rows <= blocks.vertex_count:
            result = run_sweep(
                largest_component(weak_components(Graph.undirected(edges.frame)))
            )
        return _tighten_bounds(result, run_sweep, slack)


def _tighten_bounds(
    result: SearchResult, run_sweep: Callable[[DataFrame], SearchResult], slack: float
) -> DataFrame:
    """Sweep the component covered by a single-source `result` until its bounds are within `slack`."""
    spark = result.levels.frame.sparkSession
    component_size = result.levels.rows
    bounds = result.levels.frame.selectExpr("id", f"{component_size - 1}L AS bound")
    farthest_pair = (-1, None, None)
    upper = component_size - 1
    while True:
        eccentricities = group_and_aggregate(
            result.visits(), "source", hops="max(distance)", far="max_by(id, distance)"
        )
        eccentricities = checkpoint(eccentricities, least="min(hops)")
        farthest_pair = max(
            farthest_pair,
            *map(tuple, eccentricities.frame.select("hops", "source", "far").collect()),
        )
        target_upper = math.ceil(slack * farthest_pair[0])
        upper = min(upper, 2 * eccentricities.metrics["least"])
        if upper > target_upper:
            candidate_bounds = result.visits().join(eccentricities.for_join(), "source")
            candidate_bounds = candidate_bounds.selectExpr(
                "id", "hops + distance AS bound"
            )
            tightened = group_and_aggregate(
                bounds.union(candidate_bounds), "id", bound="min(bound)"
            )
            tightened = checkpoint(tightened, highest="max(bound)")
            bounds = tightened.frame
            upper = tightened.metrics["highest"]
        if upper <= target_upper:
            lower, end_a, end_b = farthest_pair
            return spark.createDataFrame(
                [(component_size, lower, upper, end_a, end_b)], _RESULT_SCHEMA
            )
        next_sources = bounds.orderBy(F.desc("bound"), F.xxhash64("id")).limit(
            _SOURCES_PER_SWEEP
        )
        result = run_sweep(next_sources)


def _search_largest_component(graph: Graph) -> SearchResult:
    """Return a single-source search that covers the largest component.

    The highest-degree vertex is tried first because it is nearly always in that component.
    """
    result = search(graph, top_vertices(graph, 1), max_depth=None)
    if 2 * result.levels.rows > graph.vertex_count:
        return result
    return search(graph, largest_component(weak_components(graph)), max_depth=None)
