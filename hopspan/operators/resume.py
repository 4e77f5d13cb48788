"""Resume interrupted searches from their saved visits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph
from hopspan.operators.search import SearchSlots, run_search_passes
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from hopspan.plans.joins import balanced_join
from hopspan.schemas import MAX_DEPTH, require_integer

FOUND_VISITS_SCHEMA = "source bigint, base bigint, id bigint, distance bigint"


class ResumePlan:
    """A plan for completing searches from saved visits (source, id, distance, on_frontier).

    Saved visits keep their distance and are never revisited. The frontier of a source is
    searched once for each distinct `base` distance on it, normally one, so searches that
    stopped at different depths still advance together.
    """

    def __init__(self, saved_visits: DataFrame, max_depth: int = MAX_DEPTH):
        require_integer("max_depth", max_depth, 0)
        self._saved = saved_visits
        self._max_depth = max_depth
        frontier = saved_visits.where(f"on_frontier AND distance < {max_depth}")
        base_distances = frontier.selectExpr("source", "distance AS base").distinct()
        self._bases = checkpoint(
            base_distances, lowest="min(base)", highest="max(base)"
        )
        self._slots = SearchSlots.assign(self._bases)

    def passes(
        self,
        edges: DataFrame | Graph,
        completed_hops: int = 0,
        found_visits: DataFrame | None = None,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the completed hop count and the new `FOUND_VISITS_SCHEMA` rows after each pass.

        To resume after an interruption, pass the last hop count as `completed_hops` and all rows
        yielded so far as `found_visits`.
        """
        if not self._slots.count:
            return
        state = self._state(completed_hops, found_visits)
        max_hops = self._max_depth - self._bases.metrics["lowest"]
        passes = run_search_passes(
            Graph.of(edges), state, self._slots.lanes, completed_hops, max_hops
        )
        for hops, levels in passes:
            visits = self._slots.unpack(levels.frame)
            visits = visits.selectExpr(
                "source", "base", "id", "base + distance AS distance"
            )
            yield hops, visits.where(f"distance <= {self._max_depth}")

    def visits(self, pass_outputs: Iterable[DataFrame]) -> DataFrame:
        """Combine the saved visits and all output of `passes` into the final visits table."""
        saved_visits = self._saved.where(f"distance <= {self._max_depth}")
        visits = union_all(
            df.select("source", "id", "distance")
            for df in (saved_visits, *pass_outputs)
        )
        if self._bases.metrics["lowest"] == self._bases.metrics["highest"]:
            return visits
        return group_and_aggregate(visits, "source", "id", distance="min(distance)")

    def _state(self, completed_hops: int, found_visits: DataFrame | None) -> DataFrame:
        slots = MeasuredFrame(self._slots.frame, self._slots.count)
        visit_flags = balanced_join(self._saved, slots, ["source"]).selectExpr(
            "lane",
            "id",
            "flag",
            "if(on_frontier AND distance = base, 0L, NULL) AS hops",
        )
        if found_visits is not None:
            found_with_slots = balanced_join(found_visits, slots, ["source", "base"])
            visit_flags = visit_flags.union(
                found_with_slots.selectExpr("lane", "id", "flag", "distance - base")
            )
        frontier_sql = f"bit_or(if(hops = {completed_hops}, flag, 0L))"
        return group_and_aggregate(
            visit_flags, "lane", "id", seen="bit_or(flag)", frontier=frontier_sql
        )


def continue_searches(
    saved_visits: DataFrame, edges: DataFrame | Graph, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Complete the searches in `saved_visits` without recomputing finished hops."""
    plan = ResumePlan(saved_visits, max_depth)
    return plan.visits([found_visits for _, found_visits in plan.passes(edges)])
