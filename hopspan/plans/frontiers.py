"""Breadth-first search over `EdgeBlocks` from up to 64 sources, each identified by a bit flag."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hopspan.functions.frontiers import (
    count_unfinished,
    hop,
    list_unfinished,
    offer_unfinished,
    read_levels,
    read_levels_by_id,
    resume,
)
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, union_all
from hopspan.plans.edge_blocks import EdgeBlocks
from hopspan.plans.propagation import HOPS_PER_PASS
from hopspan.schemas import require_integer

_LEVELS_SCHEMA = "id bigint, distance bigint, bits bigint"
# All of a job's messages are on disk at once, and tree searches send separate ones per source.
_TREE_HOPS_PER_PASS = 2
# A long search stops using the blocks once fewer than one in this many vertices is unfinished.
_SPARSE_UNFINISHED_RATIO = 6
_LONG_SEARCH_HOPS = 4 * HOPS_PER_PASS


@dataclass(frozen=True)
class UnfinishedSearch:
    """The subgraph that remains to be searched at `depth`.

    `rows` has the layout of `Graph.frame`, with `seen` and `frontier` set on the self-loop rows.
    """

    depth: int
    rows: DataFrame


def block_levels(
    blocks: EdgeBlocks, source_flags: dict[int, int], max_depth: int | None
) -> tuple[MeasuredFrame, UnfinishedSearch | None]:
    """Return (id, distance, bits) for distances above 0, with each vertex's rows contiguous.

    Every hop scans all blocks, so the long tail of a search is returned as a small graph instead.
    """
    seeds = {-1: list(source_flags.items())}
    passes = []
    unfinished = None
    for depth, pass_result in _run_passes(
        blocks, seeds, ["bits"], max_depth, HOPS_PER_PASS
    ):
        passes.append(pass_result)
        row_count = sum(result.metrics["found"] for result in passes)
        is_long_search = max_depth is None or max_depth - depth > _LONG_SEARCH_HOPS
        if (
            is_long_search
            and 2 * row_count > blocks.vertex_count
            and _is_nearly_done(blocks, pass_result)
        ):
            unfinished = UnfinishedSearch(depth, _unfinished_rows(blocks, pass_result))
            break
    by_block = blocks.placed(_level_records(passes)).groupBy("block")
    return (
        MeasuredFrame(
            by_block.applyInArrow(read_levels_by_id, _LEVELS_SCHEMA), row_count
        ),
        unfinished,
    )


def block_trees(
    blocks: EdgeBlocks, source_flags: dict[int, int], max_depth: int | None
) -> DataFrame:
    """Return (id, distance, bits, parent, paths) for distances above 0, with one source per row."""
    value_cols = ["bits", "parent", "paths"]
    seeds = {
        flag: [(source, flag, source, 1.0)] for source, flag in source_flags.items()
    }
    passes = _run_passes(blocks, seeds, value_cols, max_depth, _TREE_HOPS_PER_PASS)
    levels = _level_records([pass_result for _, pass_result in passes])
    return levels.mapInArrow(
        partial(read_levels, value_cols),
        f"{_LEVELS_SCHEMA}, parent bigint, paths double",
    )


def _run_passes(
    blocks: EdgeBlocks,
    seeds: dict,
    value_cols: list[str],
    max_depth: int | None,
    hops_per_pass: int,
) -> Iterator[tuple[int, MeasuredFrame]]:
    """Run `hops_per_pass` hops per job, yielding the depth and checkpointed records after each."""
    if max_depth is not None:
        require_integer("max_depth", max_depth, 0)
    depth = 0
    depth_limit = math.inf if max_depth is None else max_depth
    messages = blocks.step(
        blocks.start(), partial(hop, seeds, value_cols, 0, depth_limit > 0)
    )
    while True:
        end_depth = min(depth_limit, depth + hops_per_pass)
        while depth < end_depth:
            depth += 1
            messages = blocks.step(
                messages, partial(hop, {}, value_cols, depth, depth < end_depth)
            )
        pass_result = checkpoint(
            blocks.planned(messages),
            live="bit_or(if(kind = 'frontier', number, 0))",
            found="sum(if(kind = 'level', tag, 0))",
        )
        yield depth, pass_result
        if depth == depth_limit or not pass_result.metrics["live"]:
            return
        messages = blocks.step(
            pass_result.frame.where("kind <> 'level'"), partial(resume, value_cols)
        )


def _level_records(passes: list[MeasuredFrame]) -> DataFrame:
    return union_all(pass_result.frame for pass_result in passes).where(
        "kind = 'level'"
    )


def _is_nearly_done(blocks: EdgeBlocks, pass_result: MeasuredFrame) -> bool:
    if not (active_mask := pass_result.metrics["live"]):
        return False
    seen = pass_result.frame.where("kind = 'seen'")
    counts = seen.mapInArrow(partial(count_unfinished, active_mask), "count bigint")
    return (
        counts.selectExpr("sum(count)").first()[0] * _SPARSE_UNFINISHED_RATIO
        < blocks.vertex_count
    )


def _unfinished_rows(blocks: EdgeBlocks, pass_result: MeasuredFrame) -> DataFrame:
    active_mask = pass_result.metrics["live"]
    schema = "src bigint, dst bigint, seen bigint, frontier bigint"
    messages = blocks.step(
        pass_result.frame.where("kind <> 'level'"),
        partial(offer_unfinished, active_mask),
    )
    return blocks.planned(
        blocks.step(messages, partial(list_unfinished, active_mask), schema)
    )
