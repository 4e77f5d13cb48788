"""Streaming distance jobs: incremental hop histograms and index-based pair distance estimates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.jobs.distance_tables import DistanceStore
from hopspan.operators.distance_index import DistanceIndex
from hopspan.operators.events import filter_add_events
from hopspan.operators.graph import Graph, clean_edges
from hopspan.operators.search import SearchResult, SearchSlots
from hopspan.plans.checkpoints import MeasuredFrame
from hopspan.plans.scratch import scratch_scope
from hopspan.schemas import EDGES_SCHEMA, MAX_DEPTH
from hopspan.sources.stored import VersionedTable
from hopspan.streaming.base import VersionedTableJob


class LiveHopDistribution(VersionedTableJob):
    """Maintains distances from a fixed set of sources, and their histograms, as edges are added.

    Remove events are ignored. For small batches, only the shortened distances are propagated.
    """

    def __init__(self, spark: SparkSession, folder: str, max_depth: int = MAX_DEPTH):
        super().__init__(spark, folder)
        self.distances = DistanceStore(spark, folder, max_depth)
        self._edges = VersionedTable(spark, f"{folder}/edges", EDGES_SCHEMA)
        self._histograms = VersionedTable(
            spark,
            f"{folder}/histograms",
            "source bigint, distance bigint, vertices bigint",
        )

    def create(self, edges: DataFrame, sources: DataFrame) -> LiveHopDistribution:
        """Write the initial graph and compute its distances, unless already initialized."""
        if self._histograms.latest() < 0:
            self._edges.write(0, clean_edges(edges).distinct())
            self.distances.create(self._edges.read(0), sources)
            self._count(0)
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_add_events(stream).select("src", "dst").dropDuplicates()

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        self._edges.write(version, batch.frame)
        edges = self._edges.read_all().where(f"version <= {version}").drop("version")
        self.distances.refresh(
            edges, batch.frame.selectExpr("*", "true AS present"), version
        )
        self._count(version)

    def result(self) -> DataFrame:
        return self._histograms.read_latest()

    def _count(self, version: int) -> None:
        counts = group_and_aggregate(
            self.distances.visits(version), "source", "distance", vertices="count(1)"
        )
        self._histograms.write(version, counts)


class PairDistanceEstimates(VersionedTableJob):
    """Estimates each requested distance as the shortest path via a landmark in a stored index."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._slots = VersionedTable(
            spark,
            f"{folder}/index/slots",
            "source bigint, variant int, lane bigint, flag bigint",
        )
        self._levels = VersionedTable(
            spark,
            f"{folder}/index/levels",
            "lane bigint, id bigint, distance bigint, bits bigint",
        )
        self._answers = VersionedTable(
            spark,
            f"{folder}/answers",
            "request_id bigint, upper_bound bigint, via bigint",
        )

    @scratch_scope()
    def create(
        self, edges: DataFrame, landmarks: DataFrame, max_depth: int = MAX_DEPTH
    ) -> PairDistanceEstimates:
        """Build and write the landmark index, unless it already exists."""
        if not self._levels.has(0):
            search_result = DistanceIndex.build(
                Graph.two_way(edges), landmarks, max_depth
            ).found
            self._slots.write_next(search_result.slots.frame)
            self._levels.write(0, search_result.levels.frame)
        return self

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        self._answers.write(version, self._index.estimate(batch.frame))

    def result(self) -> DataFrame:
        return self._answers.read_all().drop("version")

    @cached_property
    def _index(self) -> DistanceIndex:
        slots = self._slots.read_latest()
        levels = self._levels.read(0)
        return DistanceIndex(
            SearchResult(
                SearchSlots(slots, slots.count()), MeasuredFrame(levels, levels.count())
            )
        )
