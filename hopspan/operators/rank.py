"""Vertex importance by PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, clean_edges
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.propagation import PropagationRule, own_value
from hopspan.schemas import require_integer

# A self-loop row contributes score only if the input actually contains that self-loop.
_PAGERANK_RULE = PropagationRule(
    sends="true",
    merge={
        "inflow": "sum(if(is_edge, score / out_edges, 0D))",
        "out_edges": own_value("out_edges"),
    },
)


def vertex_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (id, score) after a fixed number of PageRank iterations. The scores sum to 1.

    Edges are deduplicated and self-loops count as ordinary edges. The score of dangling vertices
    (those without out-edges) is redistributed uniformly over all vertices.
    """
    require_integer("iterations", iterations, 0)
    rows = clean_edges(edges).selectExpr(
        "stack(3, src, dst, true, src, src, false, dst, dst, false) AS (src, dst, is_edge)"
    )
    graph = Graph.from_frame(
        group_and_aggregate(rows, "src", "dst", is_edge="bool_or(is_edge)")
    )
    uniform_score = 1 / max(graph.vertex_count, 1)
    degrees = group_and_aggregate(
        graph.frame, "src", out_edges="count_if(is_edge)"
    ).toDF("id", "out_edges")
    scores = checkpoint(degrees).frame.selectExpr("*", f"{uniform_score!r}D AS score")

    with graph.index() as index:
        for _ in range(iterations if graph.vertex_count else 0):
            result = index.advance(scores, _PAGERANK_RULE, 1, passed_on="sum(inflow)")
            # Redistribute the teleport and dangling-vertex mass uniformly.
            base_score = (1 - damping * result.metrics["passed_on"]) * uniform_score
            score_expr = f"{base_score!r}D + {damping!r}D * inflow AS score"
            scores = result.frame.selectExpr("id", "out_edges", score_expr)
    return scores.select("id", "score")
