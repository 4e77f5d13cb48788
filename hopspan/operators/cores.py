"""K-core decomposition: compute the core number of each vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.operators.degrees import link_degrees
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import union_all
from hopspan.plans.propagation import PropagationRule, own_value
from hopspan.plans.scratch import scratch_scope

# Initial and maximum number of consecutive k values peeled together in one band.
_INITIAL_BAND_WIDTH = 8
_MAX_BAND_WIDTH = 32


@scratch_scope()
def core_numbers(edges: DataFrame | Graph) -> DataFrame:
    """Return (id, core_number), the largest k for which each vertex belongs to the k-core.

    Edge direction is ignored. A band of k values is processed at once: each vertex counts its
    neighbours that may still be in the k-core and is removed when fewer than k remain. Only newly
    removed vertices send messages. The next band runs on the subgraph of remaining vertices, and
    is widened if the current band removed less than half the graph.
    """
    graph = Graph.undirected(edges)
    results = [graph.vertices.limit(0).selectExpr("id", "0L AS core_number")]
    band_width = _INITIAL_BAND_WIDTH
    while graph.vertex_count:
        degrees = link_degrees(graph)
        min_degree = degrees.metrics["lowest"]
        state = degrees.frame.selectExpr(
            "id",
            f"least(degree - {min_degree}, {band_width}L) AS level",
            f"{band_width}L AS announced",
            "true AS changed",
            *(
                f"degree - {min_degree + level} AS spare_{level}"
                for level in range(1, band_width + 1)
            ),
        )
        with graph.index() as index:
            levels = index.settle(state, _peeling_rule(band_width))
        peeled = levels.where(f"level < {band_width}").select(
            "id", f"{min_degree} + level AS core_number"
        )
        results.append(peeled.frame)
        previous_graph = graph
        graph = graph.without(peeled)
        previous_graph.release()
        if 2 * graph.size > previous_graph.size:
            band_width = min(2 * band_width, _MAX_BAND_WIDTH)
    return union_all(results)


def _peeling_rule(band_width: int) -> PropagationRule:
    """Build the propagation rule that peels one band of k values.

    `spare_i` is a vertex's number of neighbours at level i or above, minus the number level i requires.
    """
    surplus_exprs = {
        f"spare_{i}": f"sum(if(own, spare_{i}, if(level < {i} AND announced >= {i}, -1L, 0L)))"
        for i in range(1, band_width + 1)
    }
    level_expr = " + ".join(
        f"bigint({surplus} >= 0)" for surplus in surplus_exprs.values()
    )
    merge_exprs = {
        "changed": f"{level_expr} < {own_value('level')}",
        "announced": own_value("level"),
        "level": level_expr,
    }
    return PropagationRule(sends="level < announced", merge=merge_exprs | surplus_exprs)
