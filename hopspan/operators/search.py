"""Bit-parallel multi-source breadth-first search.

Searches are packed 64 to a *lane*, one bit each. The state has one row per lane and vertex,
however many of the lane's searches have visited it, and one message along an edge advances all
of them. The result stays packed, as *levels*: (lane, id, distance, bits), where `bits` marks
the searches that first reach `id` at `distance`. Counts are computed directly from the bitmasks;
rows per (source, vertex) are unpacked only on request.

Once most state rows are *inactive* (off the frontier), they are cached in the partitions where
later messages are merged. From then on a hop shuffles only the frontier and its recent visits.

A single lane in a large graph is searched using `EdgeBlocks`, which produces the same levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.bits import MASK_WIDTH, mask_between, explode_set_bits
from hopspan.operators.graph import Graph, clean_edges, distinct_ids
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    broadcast_if_small,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.edge_blocks import EdgeBlocks
from hopspan.plans.frontiers import block_levels
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import HOPS_PER_PASS, EdgeIndex, PropagationRule
from hopspan.plans.ranking import with_row_number
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import MAX_DEPTH, require_integer

# The state retains the frontiers of the last few hops, newest first, so that a whole pass
# needs only one checkpoint.
_RECENT_FRONTIER_COLUMNS = [
    "frontier",
    *(f"frontier_{age}" for age in range(1, HOPS_PER_PASS)),
]
_ALL_SEARCHES_MASK = "-1L"
# Inactive rows are moved out of the state when total rows / frontier rows exceeds this ratio.
_SPARSE_FRONTIER_RATIO = 4


@dataclass(frozen=True)
class SearchSlots:
    """A mapping from the key columns of each search to its `lane` and single-bit `flag`."""

    frame: DataFrame
    count: int

    @classmethod
    def assign(cls, searches: MeasuredFrame) -> SearchSlots:
        """Assign consecutive bits to the rows of `searches` in key order. Rows must be distinct."""
        keys = searches.frame.columns
        frame = with_row_number(searches, keys, "slot").selectExpr(
            *keys,
            f"slot DIV {MASK_WIDTH} AS lane",
            f"shiftleft(1L, int(slot % {MASK_WIDTH})) AS flag",
        )
        return cls(frame, searches.rows)

    @classmethod
    def of(cls, sources: DataFrame) -> SearchSlots:
        """Create a slot for each distinct non-null `id`, keyed by `source`."""
        return cls.assign(checkpoint(distinct_ids(sources).toDF("source")))

    @property
    def lanes(self) -> int:
        return math.ceil(self.count / MASK_WIDTH)

    def flags(self) -> dict[int, int]:
        """Collect the flag of each `source`. Assumes that all searches share one lane."""
        return dict(self.frame.select("source", "flag").collect())

    def mark(self, packed: DataFrame) -> DataFrame:
        """Explode `bits` into one row per search, adding that search's key columns and `flag`."""
        exploded = explode_set_bits(packed, "bits", min(self.count, MASK_WIDTH))
        return exploded.join(
            broadcast_if_small(self.frame, self.count), ["lane", "flag"]
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Return one row per search in `bits`, replacing `lane` and `bits` with its key columns."""
        columns = [*self.frame.columns, *packed.columns]
        output_columns = [
            name for name in columns if name not in ("lane", "flag", "bits")
        ]
        return self.mark(packed).selectExpr(*output_columns)


@dataclass(frozen=True)
class SearchResult:
    """The bit-packed result of a set of searches."""

    slots: SearchSlots
    levels: MeasuredFrame

    def visits(self) -> DataFrame:
        """Return (source, id, distance) for every source and each vertex that it reaches."""
        return self.slots.unpack(self.levels.frame)

    def histogram(self, *group_cols: str) -> DataFrame:
        """Return (distance, pairs), overall or grouped by the search key columns `group_cols`."""
        if not group_cols:
            return group_and_aggregate(
                self.levels.frame, "distance", pairs="sum(bit_count(bits))"
            )
        masks = group_and_aggregate(
            self.slots.frame, *group_cols, "lane", mask="bit_or(flag)"
        )
        masked_levels = self.levels.frame.join(
            broadcast_if_small(masks, self.slots.count), "lane"
        )
        masked_levels = masked_levels.where("bits & mask <> 0")
        return group_and_aggregate(
            masked_levels, *group_cols, "distance", pairs="sum(bit_count(bits & mask))"
        )


@scratch_scope()
def search(
    edges: DataFrame | Graph, sources: DataFrame, max_depth: int | None = MAX_DEPTH
) -> SearchResult:
    """Run BFS from each distinct non-null `id` in `sources`, unbounded if `max_depth` is None.

    A source with no edges still reaches itself at distance 0.
    """
    slots = SearchSlots.of(sources)
    if block_edges := edges_for_block_search(edges, slots.lanes):
        with EdgeBlocks(block_edges) as blocks:
            return search_blocks(blocks, slots, max_depth)
    return run_searches(Graph.of(edges), slots, max_depth)


def edges_for_block_search(
    edges: DataFrame | Graph, num_lanes: int = 1
) -> MeasuredFrame | None:
    """Return the edges if `EdgeBlocks` is preferable to a row-based search, otherwise None."""
    edges_df = edges.frame if isinstance(edges, Graph) else clean_edges(edges)
    if num_lanes != 1 or dict(edges_df.dtypes)["src"] != "bigint":
        return None
    row_count = edges.size if isinstance(edges, Graph) else edges_df.count()
    return (
        MeasuredFrame(edges_df, row_count)
        if row_count > LIMITS.large_graph_rows
        else None
    )


@scratch_scope()
def search_blocks(
    blocks: EdgeBlocks, slots: SearchSlots, max_depth: int | None
) -> SearchResult:
    """Run a single lane of searches over `blocks`. Each search must have a distinct `source`."""
    found_levels, remaining = block_levels(blocks, slots.flags(), max_depth)
    initial_level = slots.frame.selectExpr(
        "lane", "source AS id", "0L AS distance", "flag AS bits"
    )
    parts = [
        MeasuredFrame(initial_level, slots.count),
        found_levels.select("0L AS lane", "*"),
    ]
    if remaining:
        graph_with_state = Graph.from_frame(remaining.rows)
        graph = replace(
            graph_with_state, frame=graph_with_state.frame.select("src", "dst")
        )
        self_loops = graph_with_state.frame.where("src = dst")
        state = self_loops.selectExpr("0L AS lane", "src AS id", "seen", "frontier")
        parts += [
            part
            for _, part in run_search_passes(
                graph, state, 1, remaining.depth, max_depth
            )
        ]
    levels = MeasuredFrame(
        union_all(part.frame for part in parts), sum(part.rows for part in parts)
    )
    return SearchResult(slots, levels)


def search_variants(
    graph: Graph,
    num_variants: int,
    sources: DataFrame,
    max_depth: int | None = MAX_DEPTH,
) -> SearchResult:
    """Search several variants of one graph in a single run, using the same sources for each.

    Variants are numbered from 0, and an edge belongs to those from its `first_variant` to its
    `last_variant`, inclusive. The searches are keyed by (variant, source).
    """
    variant_sql = (
        f"explode(slice(sequence(0, {num_variants}), 1, {num_variants})) AS variant"
    )
    slots = SearchSlots.assign(
        checkpoint(distinct_ids(sources).selectExpr(variant_sql, "id AS source"))
    )
    slots_per_variant = slots.count // max(num_variants, 1)
    edge_mask_sql = mask_between(
        f"first_variant * {slots_per_variant}L - lane * {MASK_WIDTH}",
        f"(last_variant + 1) * {slots_per_variant}L - lane * {MASK_WIDTH}",
    )
    return run_searches(graph, slots, max_depth, edge_mask_sql)


@scratch_scope()
def run_searches(
    graph: Graph,
    slots: SearchSlots,
    max_depth: int | None,
    carried: str = _ALL_SEARCHES_MASK,
) -> SearchResult:
    """Run each slot's search from its `source`.

    `carried` is a SQL expression for the bitmask of searches allowed to traverse an edge.
    """
    if max_depth is not None:
        require_integer("max_depth", max_depth, 0)
    start_vertices = slots.frame.selectExpr("lane", "source AS id", "flag")
    start_vertices = group_and_aggregate(
        start_vertices, "lane", "id", bits="bit_or(flag)"
    )
    state = start_vertices.selectExpr("lane", "id", "bits AS seen", "bits AS frontier")

    parts = [
        MeasuredFrame(
            start_vertices.selectExpr("lane", "id", "0L AS distance", "bits"),
            slots.count,
        )
    ]
    parts += [
        part
        for _, part in run_search_passes(
            graph, state, slots.lanes, 0, max_depth, carried
        )
    ]
    levels = MeasuredFrame(
        union_all(part.frame for part in parts), sum(part.rows for part in parts)
    )
    return SearchResult(slots, levels)


def run_search_passes(
    graph: Graph,
    state: DataFrame,
    num_lanes: int,
    depth: int,
    max_depth: int | None,
    carried: str = _ALL_SEARCHES_MASK,
) -> Iterator[tuple[int, MeasuredFrame]]:
    """Advance searches from `depth`, yielding the depth reached and the new levels of each pass.

    `state` has one row per (lane, id): `seen` marks the searches that have visited the vertex
    and `frontier` those that have yet to expand it.
    """
    rule = _hop_rule(num_lanes, carried)
    state = state.selectExpr(
        "*", *(f"0L AS {name}" for name in _RECENT_FRONTIER_COLUMNS[1:])
    )
    depth_limit = math.inf if max_depth is None else max_depth
    state_rows = 0
    inactive = _InactiveVisits([*rule.keys, "id"])

    while num_lanes and depth < depth_limit:
        with graph.index(num_lanes, state_rows) as index:
            inactive.move_to(index)
            while index.fits(state_rows):
                hops = min(HOPS_PER_PASS, depth_limit - depth)
                pass_rule = replace(rule, then=inactive.drop_revisits)
                result = index.advance(state, pass_rule, hops, **_pass_metrics(hops))
                state, state_rows, depth = (
                    result.frame,
                    result.rows + inactive.rows,
                    depth + hops,
                )
                yield depth, _recent_levels(result, depth, hops)

                if depth == depth_limit or not result.metrics["moving"]:
                    return
                if (
                    num_lanes == 1
                    and not inactive.rows
                    and _is_mostly_finished(graph, result)
                ):
                    graph, state = _prune_finished_vertices(graph, result)
                    state_rows = 0
                    break
                if result.rows > max(
                    _SPARSE_FRONTIER_RATIO * result.metrics["moving"],
                    LIMITS.min_task_rows,
                ):
                    inactive.add(result)
                    state = state.where("frontier <> 0")


class _InactiveVisits:
    """Visits moved out of the active state, compacted so each part is about twice the next."""

    def __init__(self, keys: list[str]):
        self._keys = keys
        self._parts: list[MeasuredFrame] = []
        self._pinned: list[DataFrame] = []
        self._index: EdgeIndex | None = None

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self._parts)

    def move_to(self, index: EdgeIndex) -> None:
        self._index = index
        self._pinned = [index.pin(part.frame, self._keys) for part in self._parts]

    def add(self, state: MeasuredFrame) -> None:
        parts_to_merge = [state.select(*self._keys, "seen AS earlier")]
        while self._parts and self._parts[-1].rows < 2 * sum(
            part.rows for part in parts_to_merge
        ):
            parts_to_merge.append(self._parts.pop())
            self._pinned.pop().unpersist()
        visits = union_all(part.frame for part in parts_to_merge)
        if len(parts_to_merge) > 1:
            visits = group_and_aggregate(visits, *self._keys, earlier="bit_or(earlier)")
        self._parts.append(checkpoint_table(visits))
        self._pinned.append(self._index.pin(self._parts[-1].frame, self._keys))
        for part in parts_to_merge:
            part.release()

    def drop_revisits(self, state: DataFrame) -> DataFrame:
        """Clear the bits of searches that already visited a vertex; drop rows with none left."""
        if not self._pinned:
            return state
        columns = [
            (
                f"{name} & ~coalesce(earlier, 0L) AS {name}"
                if name in ("seen", "frontier")
                else name
            )
            for name in state.columns
        ]
        for part in self._pinned:
            state = state.join(part, self._keys, "left").selectExpr(*columns)
        return state.where("seen <> 0")


def _hop_rule(num_lanes: int, carried: str) -> PropagationRule:
    incoming_mask = f"bit_or(if(own, 0L, frontier & {carried}))"
    seen_mask = "bit_or(if(own, seen, 0L))"
    merge_exprs = {
        "seen": f"{incoming_mask} | {seen_mask}",
        "frontier": f"{incoming_mask} & ~{seen_mask}",
    }
    merge_exprs |= {
        older: f"bit_or(if(own, {newer}, 0L))"
        for newer, older in zip(_RECENT_FRONTIER_COLUMNS, _RECENT_FRONTIER_COLUMNS[1:])
    }
    send_condition = f"frontier & {carried} <> 0"
    if num_lanes > 1:
        return PropagationRule(send_condition, merge_exprs, keys=("lane",))
    # With a single lane, omit `lane` from the grouping key to save a shuffle on every hop.
    return PropagationRule(send_condition, merge_exprs | {"lane": "max(lane)"})


def _pass_metrics(hops: int) -> dict[str, str]:
    return {
        "moving": "count_if(frontier <> 0)",
        "live": "bit_or(frontier)",
        "found": " + ".join(
            f"count_if({name} <> 0)" for name in _RECENT_FRONTIER_COLUMNS[:hops]
        ),
    }


def _recent_levels(state: MeasuredFrame, depth: int, hops: int) -> MeasuredFrame:
    stack_args = ", ".join(
        f"{depth - age}L, {name}"
        for age, name in enumerate(_RECENT_FRONTIER_COLUMNS[:hops])
    )
    stacked = state.frame.selectExpr(
        "lane", "id", f"stack({hops}, {stack_args}) AS (distance, bits)"
    )
    return MeasuredFrame(stacked.where("bits <> 0"), state.metrics["found"])


def _is_finished_sql(state: MeasuredFrame) -> str:
    """Return a SQL predicate matching vertices that every active search has visited."""
    return f"({state.metrics['live']}L & ~seen = 0)"


def _is_mostly_finished(graph: Graph, state: MeasuredFrame) -> bool:
    if graph.size <= LIMITS.min_task_rows or 2 * state.metrics["moving"] > state.rows:
        return False
    half_vertex_count = graph.vertex_count / 2
    return (
        state.rows > half_vertex_count
        and state.frame.where(_is_finished_sql(state)).count() > half_vertex_count
    )


def _prune_finished_vertices(
    graph: Graph, state: MeasuredFrame
) -> tuple[Graph, DataFrame]:
    """Drop the edges into finished vertices, so that the long tail of a search is cheap."""
    finished = state.where(_is_finished_sql(state)).select("id AS dst")
    remaining_edges = balanced_join(graph.frame, finished, ["dst"], "left_anti").select(
        *graph.frame.columns
    )
    return Graph.from_frame(remaining_edges), state.frame.where(
        f"frontier <> 0 OR NOT {_is_finished_sql(state)}"
    )
