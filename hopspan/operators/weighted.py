"""Weighted shortest paths. By default, edges between high-degree vertices cost more."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hopspan.functions.vectors import VectorRule
from hopspan.operators.degrees import graph_degrees, join_endpoint_values
from hopspan.operators.graph import Graph, distinct_ids
from hopspan.plans.blocks import read_blocks, spread_vectors
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.ranking import with_row_number
from hopspan.plans.scratch import scratch_scope
from hopspan.schemas import MAX_DEPTH, require_integer

DEGREE_COST = "src_out_degree + dst_in_degree"

# Maximum number of sources in a vertex's cost vector. Further sources run in separate batches.
_SOURCES_AT_ONCE = 512
# Larger than any bigint, but far enough below 2^64 that adding an edge weight never overflows.
_UNREACHED = np.uint64(2**63)


@scratch_scope()
def cheapest_paths(
    edges: DataFrame | Graph,
    sources: DataFrame,
    max_hops: int = MAX_DEPTH,
    cost: str = DEGREE_COST,
) -> DataFrame:
    """Return (source, id, cost, hops): the minimum cost over paths of at most `max_hops` edges.

    `hops` is the fewest edges among the paths of that cost. The `cost` argument is a SQL expression
    giving each edge a non-negative integer from `src`, `dst` and their degrees, such as
    `dst_in_degree`. Each iteration relaxes only the previous iteration's improvements, so iteration
    k has covered exactly the paths of up to k edges.
    """
    require_integer("max_hops", max_hops, 1)
    # Pack cost and hops into one integer, so that a plain minimum orders by cost and then by hops.
    base = max_hops + 1
    graph = Graph.of(edges)
    weighted_edges = join_endpoint_values(graph.frame, checkpoint(graph_degrees(graph)))
    weight_expr = f"if(src = dst, 0L, bigint({cost}) * {base} + 1) AS weight"
    weighted_edges = checkpoint_table(
        weighted_edges.selectExpr("src", "dst", weight_expr),
        unfit=f"count_if((weight BETWEEN 0 AND {(2**63 - 1) // max_hops}L) IS NOT TRUE)",
    )
    if weighted_edges.metrics["unfit"]:
        raise ValueError(
            "cost must not be null or negative, nor so high that a path's overflows"
        )

    indexed_sources = checkpoint(
        with_row_number(checkpoint(distinct_ids(sources)), ["id"], "slot")
    )
    cost_dfs = [indexed_sources.frame.selectExpr("id AS source", "id", "0L AS price")]
    for offset in range(0, indexed_sources.rows, _SOURCES_AT_ONCE):
        batch_size = min(_SOURCES_AT_ONCE, indexed_sources.rows - offset)
        seeds = indexed_sources.select("id", f"slot - {offset} AS seed")
        seeds = seeds.where(f"seed >= 0 AND seed < {batch_size}", batch_size)
        cost_dfs.append(
            _compute_path_costs(weighted_edges, graph.vertex_count, seeds, max_hops)
        )
    return union_all(cost_dfs).selectExpr(
        "source", "id", f"price DIV {base} AS cost", f"price % {base} AS hops"
    )


def _compute_path_costs(
    weighted_edges: MeasuredFrame,
    vertex_count: int,
    seeds: MeasuredFrame,
    max_hops: int,
) -> DataFrame:
    """Return (source, id, price) for the other vertices reached. `seed` indexes the cost vector."""

    def init_sources(costs: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
        costs[rows, columns] = 0

    def add_weights(costs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return costs + weights.view(np.uint64)[:, None]

    def extract_reached(ids: np.ndarray, state: list[np.ndarray]) -> dict:
        costs = state[0].view(np.int64)
        rows, columns = np.nonzero(costs > 0)
        return {"seed": columns, "id": ids[rows], "price": costs[rows, columns]}

    rule = VectorRule(
        np.full(seeds.rows, _UNREACHED), init_sources, np.minimum, add_weights
    )
    blocks = spread_vectors(weighted_edges, vertex_count, seeds.frame, rule, max_hops)
    costs = read_blocks(blocks, extract_reached, "seed bigint, id bigint, price bigint")
    return costs.join(seeds.select("seed", "id AS source").for_join(), "seed").drop(
        "seed"
    )
