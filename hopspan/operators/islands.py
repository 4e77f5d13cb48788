"""Track how connected components (islands) merge as edges are added to a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.events import filter_add_events
from hopspan.operators.forest import boruvka_rounds
from hopspan.operators.graph import vertices
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    union_all,
)
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_row_number, with_group_prefix_sum
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sessions import with_partitions_for_rows

# Sentinel rank for a group's initial members, which sorts before the rank of any edge.
_ISLAND_CREATED = "-1L"
_GROWTH_COLUMNS = ["owner", "rank", "at_src", "gain"]


@scratch_scope()
def island_merges(events: DataFrame) -> DataFrame:
    """Return (event_id, event_time, src, dst, src_size, dst_size) for each component merge.

    Add events are ordered by event time and id, and treated as permanent undirected edges. The
    sizes are those of the two components just before the merge. Events are not replayed: the
    merging edges form the minimum spanning forest under that order, and the sizes are derived from
    its contraction.
    """
    add_events = (
        filter_add_events(events)
        .where("src <> dst")
        .select("event_id", "event_time", "src", "dst")
    )
    add_events = checkpoint(add_events.distinct())
    add_events = checkpoint_table(
        with_row_number(add_events, ["event_time", "event_id"], "rank")
    )
    growth = _compute_group_growth(add_events.select("src", "dst", "rank"))
    running_sizes = with_group_prefix_sum(
        growth, ["round", "owner"], ["rank"], "gain", "before"
    )
    size_exprs = (
        "if(at_src, gain, before) AS src_size",
        "if(at_src, before, gain) AS dst_size",
    )
    return checkpoint(
        add_events.frame.join(
            running_sizes.selectExpr("rank", *size_exprs), "rank"
        ).drop("rank")
    ).frame


def _compute_group_growth(ranked_edges: MeasuredFrame) -> MeasuredFrame:
    """Return (round, owner, rank, at_src, gain): edge `rank` adds `gain` vertices to a group.

    A group is a separate component until the edge it selects in its Boruvka round, so its earlier
    size increments are final. At that edge the whole group merges into the next round's group,
    which also inherits its later increments.
    """
    pending = vertices(ranked_edges.frame).selectExpr(
        "id AS owner", f"{_ISLAND_CREATED} AS rank", "false AS at_src", "1L AS gain"
    )
    finalized = []
    estimated_rows = 2 * ranked_edges.rows
    for merged in boruvka_rounds(ranked_edges):
        exit_edges = merged.select("id AS owner", "struct(rank, at_src, next) AS exit")
        with_exit = checkpoint_table(
            with_partitions_for_rows(
                balanced_join(pending, exit_edges, ["owner"], "left"), estimated_rows
            )
        )
        finalized.append(
            with_exit.frame.where("exit IS NULL OR rank < exit.rank").select(
                *_GROWTH_COLUMNS
            )
        )

        group_sizes = group_and_aggregate(
            with_exit.frame.where("rank < exit.rank"), "owner", "exit", gain="sum(gain)"
        )
        merge_increments = group_sizes.selectExpr(
            "exit.next",
            f"if(owner = exit.next, {_ISLAND_CREATED}, exit.rank)",
            "exit.at_src",
            "gain",
        )
        later_increments = with_exit.frame.where("rank > exit.rank").select(
            "exit.next", *_GROWTH_COLUMNS[1:]
        )
        pending = merge_increments.union(later_increments).toDF(*_GROWTH_COLUMNS)
        estimated_rows = with_exit.rows
    rounds = enumerate([*finalized, pending])
    return checkpoint(
        union_all(df.selectExpr("*", f"{round_no} AS round") for round_no, df in rounds)
    )
