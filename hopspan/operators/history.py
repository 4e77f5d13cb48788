"""Edge validity periods (SCD Type 2), built from a snapshot and the subsequent change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.events import valid_events
from hopspan.operators.graph import clean_edges
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.ranking import with_group_row_number


def edge_history(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return (src, dst, period_no, valid_from, valid_to, opened_by, closed_by) per validity period.

    `valid_from` is null in the first period of a snapshot edge, and `valid_to` is null in the last
    period of an edge that is still present. Adding a present edge or removing an absent one is a
    no-op. Events are ranked over range partitions, so skew towards one edge is safe.
    """
    change_log = valid_events(events).selectExpr(
        "src", "dst", "event_time", "event_id", "op = 'add' AS present"
    )
    snapshot = clean_edges(edges).selectExpr("src", "dst", "NULL", "NULL", "true")
    # Emulate lag(): emit each event at its own position and, as the previous state, at the next.
    paired_events = _with_event_position(
        change_log.union(snapshot).distinct()
    ).selectExpr("*", "stack(2, position, true, position + 1, false) AS (place, own)")
    flagged_events = group_and_aggregate(
        paired_events,
        "src",
        "dst",
        "place",
        event_time="max(if(own, event_time, NULL))",
        event_id="max(if(own, event_id, NULL))",
        is_change="bool_or(own) AND count_if(present) = 1",
    )
    # An edge's state changes alternate between opening and closing a period.
    transitions = _with_event_position(flagged_events.where("is_change")).selectExpr(
        "*", "position DIV 2 + 1 AS period_no", "position % 2 = 0 AS opens"
    )
    return group_and_aggregate(
        transitions,
        "src",
        "dst",
        "period_no",
        valid_from="max(if(opens, event_time, NULL))",
        valid_to="max(if(opens, NULL, event_time))",
        opened_by="max(if(opens, event_id, NULL))",
        closed_by="max(if(opens, NULL, event_id))",
    )


def edges_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the (src, dst) edges present after all events up to and including `as_of`."""
    opened = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_closed = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history.where(opened & not_closed).select("src", "dst")


def _with_event_position(events: DataFrame) -> DataFrame:
    order_cols = ["event_time", "event_id"]
    return with_group_row_number(
        checkpoint(events), ["src", "dst"], order_cols, "position"
    )
