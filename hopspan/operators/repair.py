"""Incrementally update completed searches after edge insertions and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.bits import MASK_WIDTH
from hopspan.operators.resume import continue_searches
from hopspan.operators.search import SearchSlots, search
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, checkpoint_table
from hopspan.plans.joins import balanced_join
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import MAX_DEPTH

# Above this fraction of inserted edges, a bit-packed search is cheaper than edge relaxation.
MAX_RELAXED_SHARE = 0.005

_UNCHANGED = ["distance AS old_distance", "distance AS new_distance"]
_CHANGE = """CASE WHEN old_distance IS NULL THEN 'gained'
                  WHEN new_distance IS NULL THEN 'lost'
                  WHEN new_distance < old_distance THEN 'shorter'
                  ELSE 'longer' END AS change"""


def distance_changes(
    visits: DataFrame, edges: DataFrame, edits: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (source, id, old_distance, new_distance, change) for visits changed by `edits`.

    `visits` comes from the old graph, `edges` is the new graph, and `edits` has
    (src, dst, present) for every edge that differs between the two.
    """
    measured_edits = checkpoint(edits, removals="count_if(NOT present)")
    edge_count = edges.count()
    if (
        not measured_edits.metrics["removals"]
        and measured_edits.rows <= MAX_RELAXED_SHARE * edge_count
    ):
        changes = _propagate_improvements(visits, edges, measured_edits, max_depth)
    elif edge_count > LIMITS.large_graph_rows:
        changes = _diff_packed_visits(visits, edges, measured_edits, max_depth)
    else:
        changes = _recompute_affected_searches(visits, edges, measured_edits, max_depth)
    return changes.selectExpr("*", _CHANGE)


def apply_distance_changes(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` (source, id, distance) into `visits`; a null distance deletes the visit.

    The merge uses one bit-packed row per lane and vertex, because a join would shuffle and sort
    every visit.
    """
    existing = visits.selectExpr(
        "source", "id", "distance AS old", "NULL AS new", "false AS edited"
    )
    combined = existing.union(
        changes.selectExpr("source", "id", "NULL", "distance", "true")
    )
    sources = group_and_aggregate(
        combined, "source", farthest="max(coalesce(old, new))"
    )
    sources = checkpoint(sources, farthest="coalesce(max(farthest), 0)")
    slots = SearchSlots.assign(sources.select("source"))
    bit_positions = _distance_bit_positions(sources.metrics["farthest"])
    masks = _distance_bit_masks(bit_positions) | {
        "edited": "bit_or(if(edited, flag, 0L))"
    }
    packed = group_and_aggregate(_join_slots(combined, slots), "lane", "id", **masks)
    merged = packed.selectExpr(
        "lane",
        "id",
        *(f"(old_{i} & ~edited) | new_{i} AS new_{i}" for i in bit_positions),
    )
    merged = merged.selectExpr(
        "*", f"{' | '.join(f'new_{i}' for i in bit_positions)} AS bits"
    )
    return slots.mark(merged).selectExpr(
        "source", "id", f"{_decode_distance_sql('new', bit_positions)} AS distance"
    )


def _diff_packed_visits(
    visits: DataFrame, edges: DataFrame, edits: MeasuredFrame, max_depth: int
) -> DataFrame:
    """Rerun the searches, diff one packed row per lane and vertex, and unpack only the changes.

    With few edits, unaffected sources are skipped. With many, identifying those sources would
    cost more than searching from them.
    """
    has_few_edits = edits.rows * MASK_WIDTH <= LIMITS.broadcast_rows
    affected = (
        _max_valid_distances(visits, edits, max_depth) if has_few_edits else visits
    )
    result = search(edges, affected.selectExpr("source AS id"), max_depth)
    [[max_distance]] = visits.selectExpr(
        f"greatest(max(distance), {max_depth})"
    ).collect()
    bit_positions = _distance_bit_positions(max_distance)

    old = _join_slots(visits, result.slots)
    old = old.selectExpr("lane", "id", "flag", "distance AS old", "NULL AS new")
    new = result.levels.frame.selectExpr("lane", "id", "bits", "NULL", "distance")
    packed = group_and_aggregate(
        old.union(new), "lane", "id", **_distance_bit_masks(bit_positions)
    )
    diff_mask_sql = " | ".join(f"(old_{i} ^ new_{i})" for i in bit_positions)
    changed = result.slots.mark(
        packed.selectExpr("*", f"{diff_mask_sql} AS bits").where("bits <> 0")
    )
    distance_exprs = (
        f"{_decode_distance_sql(prefix, bit_positions)} AS {prefix}_distance"
        for prefix in ("old", "new")
    )
    return changed.selectExpr("source", "id", *distance_exprs)


def _join_slots(visits: DataFrame, slots: SearchSlots) -> DataFrame:
    return balanced_join(visits, MeasuredFrame(slots.frame, slots.count), ["source"])


def _distance_bit_positions(farthest: int) -> range:
    """Return the bit positions needed to encode distance + 1, reserving 0 for "unreached"."""
    return range((farthest + 1).bit_length())


def _distance_bit_masks(bit_positions: range) -> dict[str, str]:
    """Build an aggregate per encoded bit of `old` and `new`, masking the searches that set it."""
    return {
        f"{prefix}_{i}": f"bit_or(if(getbit({prefix} + 1, {i}) = 1, flag, 0L))"
        for prefix in ("old", "new")
        for i in bit_positions
    }


def _decode_distance_sql(prefix: str, bit_positions: range) -> str:
    """Return SQL that decodes the distance of search `flag` from the `prefix` masks, or null."""
    encoded_sql = " + ".join(
        f"if({prefix}_{i} & flag = 0, 0L, {1 << i}L)" for i in bit_positions
    )
    return f"nullif({encoded_sql}, 0L) - 1"


def _propagate_improvements(
    visits: DataFrame, edges: DataFrame, added_edges: MeasuredFrame, max_depth: int
) -> DataFrame:
    """Relax edges iteratively, starting from `added_edges`, until no distance improves.

    Neither the edges nor the visits are shuffled as long as the improvements are few.
    """
    expanded = balanced_join(
        visits.withColumnRenamed("id", "src"), added_edges, ["src"]
    )
    changes = MeasuredFrame(visits.limit(0).selectExpr("source", "id", *_UNCHANGED), 0)
    while True:
        expanded = expanded.where(f"distance < {max_depth}").withColumnRenamed(
            "dst", "id"
        )
        candidates = checkpoint(
            group_and_aggregate(expanded, "source", "id", offer="min(distance) + 1")
        )
        merged = _merge_improvements(candidates, visits, changes.frame.drop("is_fresh"))
        previous_changes = changes
        changes = checkpoint_table(merged, fresh="count_if(is_fresh)")
        previous_changes.release()
        if not changes.metrics["fresh"]:
            return changes.frame.drop("is_fresh")
        frontier = changes.where("is_fresh", changes.metrics["fresh"])
        frontier = frontier.select("source", "id AS src", "new_distance AS distance")
        expanded = balanced_join(edges, frontier, ["src"])


def _merge_improvements(
    candidates: MeasuredFrame, visits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge candidates that beat the best known distance into `changes`, flagged `is_fresh`."""
    matched_visits = visits.join(candidates.for_join(), ["source", "id"], "left_semi")
    known_distances = matched_visits.selectExpr("source", "id", *_UNCHANGED).union(
        changes
    )
    return group_and_aggregate(
        known_distances.unionByName(candidates.frame, allowMissingColumns=True),
        "source",
        "id",
        is_fresh="coalesce(min(offer) < min(new_distance), min(offer) IS NOT NULL)",
        old_distance="max(old_distance)",
        new_distance="least(min(offer), min(new_distance))",
    ).where("NOT old_distance <=> new_distance")


def _recompute_affected_searches(
    visits: DataFrame, edges: DataFrame, edits: MeasuredFrame, max_depth: int
) -> DataFrame:
    """Resume each affected search from the last distance that the edits cannot have changed.

    A source is affected only by an added edge that shortens a path or a removed edge on a shortest
    path, and only beyond the distance of that edge's `src`. Unaffected sources are skipped.
    """
    valid_distances = checkpoint(_max_valid_distances(visits, edits, max_depth))
    affected = balanced_join(visits, valid_distances, ["source"])
    unchanged = affected.where("distance <= horizon").selectExpr(
        "source", "id", "distance", "distance = horizon AS on_frontier"
    )
    repaired = continue_searches(checkpoint(unchanged).frame, edges, max_depth)

    old = affected.selectExpr("source", "id", "distance AS old_distance")
    new = repaired.withColumnRenamed("distance", "new_distance")
    compared = old.join(new, ["source", "id"], "full")
    return compared.where("NOT old_distance <=> new_distance")


def _max_valid_distances(
    visits: DataFrame, edits: MeasuredFrame, max_depth: int
) -> DataFrame:
    """Return (source, horizon): the distance up to which an affected source's visits stay valid."""
    src_visits = visits.where(f"distance < {max_depth}")
    src_visits = src_visits.selectExpr("source", "id AS src", "distance AS tail")
    reachable_edits = balanced_join(src_visits, edits, ["src"])
    # Many edits may share a `dst`, so deduplicate them per (source, dst, src distance) first.
    reachable_edits = checkpoint(
        reachable_edits.select("source", "dst", "tail", "present").distinct()
    )
    dst_visits = visits.selectExpr("source", "id AS dst", "distance AS head")
    dst_visits = dst_visits.join(
        reachable_edits.for_join(), ["source", "dst"], "left_semi"
    )
    affects_distance = "if(present, head IS NULL OR head > tail + 1, head = tail + 1)"
    relevant_edits = reachable_edits.frame.join(
        dst_visits, ["source", "dst"], "left"
    ).where(affects_distance)
    return group_and_aggregate(relevant_edits, "source", horizon="min(tail)")
