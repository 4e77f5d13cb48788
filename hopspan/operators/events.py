"""Operators on logs of edge additions and removals that follow `schemas.EDGE_EVENTS_SCHEMA`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import Graph, distinct_ids
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.propagation import PropagationRule, own_value, received_value
from hopspan.schemas import MAX_DEPTH, require_integer

_IS_VALID = "op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL"
_INVALID_REASON = """CASE WHEN op IS NULL OR op NOT IN ('add', 'remove') THEN 'unknown op'
                 WHEN src IS NULL OR dst IS NULL THEN 'missing end'
                 WHEN event_time IS NULL THEN 'missing event_time' END"""


def valid_events(events: DataFrame) -> DataFrame:
    """Return events whose `op` is exactly 'add' or 'remove', with non-null endpoints and event time."""
    return events.where(_IS_VALID)


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with a `reason` column."""
    return events.selectExpr("*", f"{_INVALID_REASON} AS reason").where(
        "reason IS NOT NULL"
    )


def filter_add_events(events: DataFrame) -> DataFrame:
    """Return the valid events that add an edge."""
    return valid_events(events).where("op = 'add'")


def get_latest_events(events: DataFrame, *group_columns: str) -> DataFrame:
    """Return (src, dst, last_event_id, changed_at, present) from the latest valid event per edge.

    Events are ordered by event time, then event id, so delivery order and replays do not matter.
    """
    latest_expr = "max(struct(event_time, event_id, op))"
    return group_and_aggregate(
        valid_events(events), *group_columns, "src", "dst", latest=latest_expr
    ).selectExpr(
        *group_columns,
        "src",
        "dst",
        "latest.event_id AS last_event_id",
        "latest.event_time AS changed_at",
        "latest.op = 'add' AS present",
    )


def earliest_arrival(
    events: DataFrame, sources: DataFrame, max_hops: int = MAX_DEPTH
) -> DataFrame:
    """Return the earliest arrival time from each source to each vertex along time-respecting paths.

    Each edge on a path must be added strictly later than the previous one. `hops` is the minimum
    number of edges among the paths that arrive at the earliest time.
    """
    require_integer("max_hops", max_hops, 1)
    temporal_edges = filter_add_events(events).selectExpr(
        "src", "dst", "event_time AS added_at"
    )
    graph = Graph.from_pairs(temporal_edges, ["added_at"])
    source_ids = checkpoint(distinct_ids(sources))
    state = source_ids.frame.selectExpr(
        "id AS source",
        "id",
        "timestamp(NULL) AS arrived_at",
        "0L AS hops",
        "true AS changed",
    )

    candidate_time = f"min({received_value('added_at')})"
    is_earlier = f"coalesce({candidate_time} < {own_value('arrived_at')}, {candidate_time} IS NOT NULL)"
    rule = PropagationRule(
        sends="changed AND dst <> source AND (hops = 0 OR added_at > arrived_at)",
        merge={
            "arrived_at": f"least({candidate_time}, {own_value('arrived_at')})",
            "hops": f"if({is_earlier}, min({received_value('hops')}) + 1, {own_value('hops')})",
            "changed": is_earlier,
        },
        keys=("source",),
    )
    with graph.index(copies=source_ids.rows) as index:
        arrivals = index.settle(state, rule, max_hops).frame
    return arrivals.where("hops > 0").select("source", "id", "arrived_at", "hops")
