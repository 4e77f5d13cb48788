"""Build vertex sets, sampled sources and searchable graphs from an edge list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED, sampling_denominator, is_sampled
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint_table
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import EdgeIndex
from hopspan.plans.scratch import ScratchFolder
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import require_integer_columns


def clean_edges(edges: DataFrame) -> DataFrame:
    """Select non-null (src, dst) pairs as bigint, keeping duplicates and self-loops."""
    require_integer_columns(edges, "src", "dst")
    non_null_edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    return non_null_edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of the `id` column as bigint."""
    require_integer_columns(df, "id")
    return df.where("id IS NOT NULL").selectExpr("bigint(id) AS id").distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ids of all edge endpoints."""
    return clean_edges(edges).selectExpr("stack(2, src, dst) AS id").distinct()


def sample_sources(
    vertex_ids: DataFrame, denom: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each vertex with probability 1/denom, deterministically for a given seed."""
    return vertex_ids.where(is_sampled("id", denom, seed))


def _to_bidirectional_edges(undirected_edges: DataFrame) -> DataFrame:
    """Emit each edge from `low` to `high` (`rises` is true) and, except self-loops, in reverse."""
    directions_expr = "stack(2, low, high, true, high, low, false) AS (src, dst, rises)"
    return undirected_edges.selectExpr("*", directions_expr).where(
        "rises OR src <> dst"
    )


@dataclass(frozen=True)
class Graph:
    """A checkpointed graph of known size that can be reused across operators.

    `frame` holds the deduplicated edges between different vertices, plus one self-loop row (v, v)
    per vertex. A self-loop in the input only adds its vertex to the graph.
    """

    frame: DataFrame
    vertex_count: int
    edge_count: int
    scratch: ScratchFolder | None = None

    @classmethod
    def of(cls, edges: DataFrame | Graph) -> Graph:
        """The graph of a raw edge list with integer columns `src` and `dst`."""
        return edges if isinstance(edges, Graph) else cls.from_pairs(clean_edges(edges))

    @classmethod
    def undirected(cls, edges: DataFrame | Graph) -> Graph:
        """Build an undirected graph by storing every edge in both directions."""
        pairs = edges.frame if isinstance(edges, Graph) else clean_edges(edges)
        canonical_edges = pairs.selectExpr(
            "stack(3, least(src, dst), greatest(src, dst), src, src, dst, dst) AS (low, high)"
        )
        return cls.from_frame(
            _to_bidirectional_edges(canonical_edges.distinct()).select("src", "dst")
        )

    @classmethod
    def two_way(cls, edges: DataFrame | Graph) -> Graph:
        """Like `undirected`, with `along` and `against` flagging the input edge directions."""
        pairs = edges.frame if isinstance(edges, Graph) else clean_edges(edges)
        canonical_edges = pairs.selectExpr(
            "stack(3, least(src, dst), greatest(src, dst), src <= dst, src >= dst,"
            " src, src, true, false, dst, dst, true, false) AS (low, high, up, down)"
        )
        bidirectional = _to_bidirectional_edges(
            group_and_aggregate(
                canonical_edges, "low", "high", up="bool_or(up)", down="bool_or(down)"
            )
        )
        direction_exprs = (
            "if(rises, up, down) AS along",
            "if(rises, down, up) AS against",
        )
        return cls.from_frame(bidirectional.selectExpr("src", "dst", *direction_exprs))

    @classmethod
    def from_pairs(cls, pairs: DataFrame, attributes: Sequence[str] = ()) -> Graph:
        """Build a graph from non-null (src, dst) pairs of any type, keeping `attributes`."""
        endpoints_expr = "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
        attribute_exprs = [
            f"if(src = dst, NULL, {name}) AS {name}" for name in attributes
        ]
        rows = pairs.selectExpr(endpoints_expr, *attributes).selectExpr(
            "src", "dst", *attribute_exprs
        )
        return cls.from_frame(rows.distinct())

    @classmethod
    def from_frame(cls, df: DataFrame) -> Graph:
        """Checkpoint a DataFrame that already has the layout of `Graph.frame`."""
        table = checkpoint_table(df, loops="count_if(src = dst)")
        loop_count = table.metrics["loops"]
        return cls(table.frame, loop_count, table.rows - loop_count, table.scratch)

    def release(self) -> None:
        """Free the checkpoint now rather than when the application ends."""
        if self.scratch:
            self.scratch.release()

    @property
    def size(self) -> int:
        """The number of rows in `frame`."""
        return self.vertex_count + self.edge_count

    @property
    def is_tangled(self) -> bool:
        """Whether an undirected graph is large and significantly denser than a forest."""
        return self.edge_count > max(3 * self.vertex_count, LIMITS.min_task_rows)

    @property
    def vertices(self) -> DataFrame:
        """One `id` per vertex."""
        # With "=", Spark would propagate later filters on `src` to `dst` and run them on every edge.
        return self.frame.where("src <=> dst").selectExpr("src AS id")

    @property
    def edges(self) -> DataFrame:
        """The edges, excluding self-loops."""
        return self.frame.where("src <> dst")

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed."""
        swapped = self.frame.selectExpr(
            "dst AS src", "src AS dst", "* EXCEPT (src, dst)"
        )
        return replace(self, frame=swapped)

    def with_variants(self, first_expr: str, last_expr: str) -> Graph:
        """Derive the range that `search_variants` expects from SQL over each edge's attributes."""
        range_exprs = [f"{first_expr} AS first_variant", f"{last_expr} AS last_variant"]
        return replace(self, frame=self.frame.selectExpr("src", "dst", *range_exprs))

    def without(self, removed: MeasuredFrame) -> Graph:
        """Return the subgraph without the vertices in `removed` (column `id`) and their edges."""
        src_filtered = balanced_join(
            self.frame, removed.select("id AS src"), ["src"], "left_anti"
        )
        # A shuffle join reads its input several times, which would recompute the previous join.
        can_broadcast = removed.rows <= LIMITS.broadcast_rows
        src_filtered = (
            MeasuredFrame(src_filtered, self.size)
            if can_broadcast
            else checkpoint_table(src_filtered)
        )
        rows = balanced_join(
            src_filtered.frame, removed.select("id AS dst"), ["dst"], "left_anti"
        )
        subgraph = Graph.from_frame(rows.select(*self.frame.columns))
        src_filtered.release()
        return subgraph

    def sample(self, denom: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample vertices with probability 1/denom; by default about twenty vertices."""
        denom = sampling_denominator(self.vertex_count) if denom is None else denom
        return sample_sources(self.vertices, denom, seed)

    def index(self, copies: int = 1, state_rows: int = 0) -> EdgeIndex:
        """Build an edge index for iterative traversal."""
        return EdgeIndex(MeasuredFrame(self.frame, self.size), copies, state_rows)
