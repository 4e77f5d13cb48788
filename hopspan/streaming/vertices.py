"""Per-vertex tables updated incrementally from a stream of edge events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED, is_sampled
from hopspan.operators.events import filter_add_events, get_latest_events
from hopspan.operators.graph import clean_edges, vertices
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.schemas import EDGES_SCHEMA
from hopspan.sources.stored import VersionedTable
from hopspan.streaming.base import VersionedTableJob

_EDGE_KEYS = ["src", "dst"]


class LiveDegrees(VersionedTableJob):
    """Maintains (id, out_degree, in_degree) for every vertex with an edge, ignoring self-loops.

    The state store holds the latest event for each edge. The initial graph is written only once;
    `differences` tracks the edges added (`step` = 1) or removed (`step` = -1) relative to it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._start = VersionedTable(spark, f"{folder}/start", EDGES_SCHEMA)
        self._differences = VersionedTable(
            spark, f"{folder}/differences", f"{EDGES_SCHEMA}, step bigint"
        )
        self._degrees = VersionedTable(
            spark, f"{folder}/degrees", "id bigint, out_degree bigint, in_degree bigint"
        )

    def create(self, edges: DataFrame) -> LiveDegrees:
        """Write the initial graph and its degrees, unless already initialized."""
        if self._degrees.latest() < 0:
            self._start.write(0, clean_edges(edges).where("src <> dst").distinct())
            added_edges = self._start.read(0).selectExpr("*", "1L AS change")
            self._degrees.write(0, _compute_degree_deltas(added_edges))
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_events(stream.where("src <> dst")).select(
            *_EDGE_KEYS, "present"
        )

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        initial_edges = _filter_by_batch_keys(
            self._start.read(0), batch, _EDGE_KEYS
        ).selectExpr("*", "1L AS started")
        previous_diffs = _filter_by_batch_keys(
            self._differences.read(version - 1), batch, _EDGE_KEYS
        )
        diff_expr = "bigint(present) - coalesce(started, 0L)"
        joined = batch.frame.join(initial_edges, _EDGE_KEYS, "left").join(
            previous_diffs, _EDGE_KEYS, "left"
        )
        edge_changes = checkpoint(
            joined.selectExpr(
                *_EDGE_KEYS,
                f"{diff_expr} - coalesce(step, 0L) AS change",
                f"{diff_expr} AS step",
            )
        )
        self._differences.merge(version, edge_changes, _EDGE_KEYS, delete_if="step = 0")

        degree_deltas = checkpoint(
            _compute_degree_deltas(edge_changes.frame.where("change <> 0"))
        )
        previous_degrees = _filter_by_batch_keys(
            self._degrees.read(version - 1), degree_deltas, ["id"]
        )
        updated_degrees = checkpoint(
            _sum_degrees(previous_degrees.union(degree_deltas.frame))
        )
        self._degrees.merge(
            version,
            updated_degrees,
            ["id"],
            delete_if="out_degree = 0 AND in_degree = 0",
        )

    def result(self) -> DataFrame:
        return self._degrees.read_latest()


class SourceDiscovery(VersionedTableJob):
    """Records new vertices from add events, with their first-seen time and whether they are sampled.

    Sampling is deterministic by id, so the sample grows with the graph without resampling.
    """

    def __init__(
        self, spark: SparkSession, folder: str, denom: int, seed: int = DEFAULT_SEED
    ):
        super().__init__(spark, folder)
        self._is_source = is_sampled("id", denom, seed)
        self._known = VersionedTable(spark, f"{folder}/known", "id bigint")
        schema = "id bigint, first_seen timestamp, is_source boolean"
        self._discovered = VersionedTable(spark, f"{folder}/discovered", schema)

    def create(self, edges: DataFrame) -> SourceDiscovery:
        """Write the vertices of the initial graph, unless already initialized."""
        self._known.write(0, vertices(edges))
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        endpoints = filter_add_events(stream).selectExpr(
            "stack(2, src, dst) AS id", "event_time"
        )
        return group_and_aggregate(endpoints, "id", first_seen="min(event_time)")

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        new_vertices = batch.frame.join(
            _filter_by_batch_keys(self._known.read(0), batch, ["id"]), "id", "left_anti"
        )
        new_vertices = checkpoint(new_vertices.withColumn("is_source", self._is_source))
        self._discovered.merge(version, new_vertices, ["id"])

    def result(self) -> DataFrame:
        return self._discovered.read_latest()


def _filter_by_batch_keys(
    table: DataFrame, batch: MeasuredFrame, keys: list[str]
) -> DataFrame:
    """Semi-join `table` to the batch on `keys`. A small batch is broadcast to avoid a shuffle."""
    return table.join(batch.select(*keys).for_join(), keys, "left_semi")


def _compute_degree_deltas(edge_changes: DataFrame) -> DataFrame:
    """Return per-vertex degree deltas for added (`change` = 1) and removed (`change` = -1) edges."""
    endpoint_deltas = (
        "stack(2, src, change, 0L, dst, 0L, change) AS (id, out_degree, in_degree)"
    )
    return _sum_degrees(edge_changes.selectExpr(endpoint_deltas))


def _sum_degrees(degrees: DataFrame) -> DataFrame:
    return group_and_aggregate(
        degrees, "id", out_degree="sum(out_degree)", in_degree="sum(in_degree)"
    )
