"""Jobs that persist distance tables and resume or incrementally refresh their searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.operators.distribution import distance_histogram
from hopspan.operators.graph import Graph
from hopspan.operators.repair import distance_changes, apply_distance_changes
from hopspan.operators.resume import FOUND_VISITS_SCHEMA, ResumePlan
from hopspan.operators.search_state import state_edges, state_visits
from hopspan.operators.traversal import shortest_hops
from hopspan.plans.checkpoints import checkpoint_table
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import MAX_DEPTH, VISITS_SCHEMA
from hopspan.sources.results import finalize_histogram
from hopspan.sources.stored import VersionedTable


class SavedSearch:
    """A checkpointed search that can be interrupted at any point and resumed by a later run.

    `<folder>/visits` holds a complete visits table for each depth that a run has finished.
    `<folder>/progress` holds the output of each pass of an in-progress run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables = VersionedTable(spark, f"{folder}/visits", VISITS_SCHEMA)

    def visits(self) -> DataFrame:
        """Return the visits table for the greatest completed depth."""
        return self._tables.read_latest()

    def start(self, edges: DataFrame | Graph, sources: DataFrame, depth: int) -> None:
        """Search to `depth` and write the visits, unless a visits table already exists."""
        if self._tables.latest() < 0:
            self._tables.write(depth, shortest_hops(edges, sources, depth))

    def deepen(self, edges: DataFrame | Graph, max_depth: int = MAX_DEPTH) -> None:
        """Resume the search from the stored visits up to `max_depth`."""
        depth = self._tables.latest()
        if depth < 0:
            raise FileNotFoundError(f"{self._folder} holds no complete table of visits")
        if depth < max_depth:
            saved_visits = self.visits().selectExpr(
                "*", f"distance = {depth} AS on_frontier"
            )
            self._finish(saved_visits, edges, max_depth, f"{depth}-to-{max_depth}")

    def resume_state(self, state: DataFrame, max_depth: int = MAX_DEPTH) -> None:
        """Resume a saved search state up to `max_depth`. A restart must use the same state."""
        if not self._tables.has(max_depth):
            self._finish(
                state_visits(state), state_edges(state), max_depth, f"to-{max_depth}"
            )

    @scratch_scope()
    def _finish(
        self,
        saved_visits: DataFrame,
        edges: DataFrame | Graph,
        max_depth: int,
        run_id: str,
    ) -> None:
        progress = VersionedTable(
            self._spark, f"{self._folder}/progress/{run_id}", FOUND_VISITS_SCHEMA
        )
        plan = ResumePlan(saved_visits, max_depth)
        completed_hops = max(progress.latest(), 0)
        previous_visits = (
            progress.read_all().drop("version") if completed_hops else None
        )
        for hops, new_visits in plan.passes(edges, completed_hops, previous_visits):
            progress.write(hops, new_visits)
        self._tables.write(
            max_depth, plan.visits([progress.read_all().drop("version")])
        )


def resume_search(state: DataFrame, folder: str) -> DataFrame:
    """Complete the searches in a saved state and write their visits and a text `histogram`.

    Rerunning with the same folder skips work that is already complete.
    """
    search = SavedSearch(state.sparkSession, folder)
    search.resume_state(state)
    finalize_histogram(distance_histogram(search.visits()), f"{folder}/histogram")
    return search.visits()


class DistanceStore:
    """A persisted visits table, updated incrementally to match a full search as edges change."""

    def __init__(self, spark: SparkSession, folder: str, max_depth: int = MAX_DEPTH):
        self._table = VersionedTable(spark, f"{folder}/distances", VISITS_SCHEMA)
        self._max_depth = max_depth

    def create(self, edges: DataFrame | Graph, sources: DataFrame) -> None:
        """Search from `sources` and write the visits, unless the table already exists."""
        if self._table.latest() < 0:
            self._table.write(0, shortest_hops(edges, sources, self._max_depth))

    def refresh(
        self, edges: DataFrame, edits: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Update distances for `edits` (src, dst, present), which `edges` must already reflect.

        Returns (source, id, old_distance, new_distance, change) for the visits that changed.
        """
        version = self._table.latest() + 1 if version is None else version
        visits = self._table.read(version - 1)
        changes = checkpoint_table(
            distance_changes(visits, edges, edits, self._max_depth)
        )
        updates = changes.select("source", "id", "new_distance AS distance")
        if updates.rows <= LIMITS.broadcast_rows:
            self._table.merge(
                version, updates, ["source", "id"], delete_if="distance IS NULL"
            )
        else:
            self._table.write(version, apply_distance_changes(visits, updates.frame))
        return changes.frame

    def visits(self, version: int | None = None) -> DataFrame:
        """Return the visits table as of `version`, defaulting to the latest."""
        return (
            self._table.read_latest() if version is None else self._table.read(version)
        )
