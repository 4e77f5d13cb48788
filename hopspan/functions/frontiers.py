"""Task-local execution of one breadth-first search hop for a block of vertices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from hopspan.functions.channels import (
    GraphBlock,
    compress_columns,
    read,
    find_run_starts,
    records_to_table,
    decompress_columns,
)
from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

# The (dtype, reducer, identity element) of each value that a message can carry.
VALUE_REDUCERS = {
    "bits": (np.int64, np.bitwise_or, 0),
    "parent": (np.int64, np.minimum, 2**63 - 1),
    "paths": (np.float64, np.add, 0.0),
}


def hop(
    seeds: dict,
    values: list[str],
    distance: int,
    sends: bool,
    block: GraphBlock,
    mail: pa.Table,
) -> pa.Table:
    """Merge a block's messages, record first visits as a level, and send or store the frontier.

    Messages ("parcel" records) are tagged with the flags of the searches that share them, and
    levels with their size. `seeds` maps those flags to the (id, *values) of the searches that
    start in this hop.
    """
    ids = block.ids
    seen = np.zeros(len(ids), np.int64)
    messages = defaultdict(dict)
    output = []
    for _, kind, number, tag, body in read([mail]):
        if kind == "seen":
            seen = decompress_columns(body)[1].copy()
        elif kind == "parcel":
            messages[tag][number] = body
        elif kind == "level":
            output.append((block.number, kind, number, tag, body.to_pybytes()))

    reducers = [VALUE_REDUCERS[name] for name in values]
    for flags in {*messages, *seeds}:
        merged = [np.full(len(ids), identity, dtype) for dtype, _, identity in reducers]
        for vertex, *seed_values in seeds.get(flags, ()):
            for column, value in zip(merged, seed_values):
                column[ids == vertex] = value
        # Merge in a fixed order so that every replica of a hub gets identical floating-point sums.
        for channel in sorted(messages[flags]):
            offsets, *payloads = decompress_columns(messages[flags][channel])
            rows = block.rows_at(channel, offsets)
            for column, payload, (dtype, reducer, _) in zip(merged, payloads, reducers):
                reducer.at(column, rows, payload.view(dtype))
        merged[0] &= ~seen
        seen |= merged[0]
        is_new = merged[0] != 0
        state = {
            name: column for name, column in zip(values, merged) if name != "parent"
        }
        if sends:
            output += _build_messages(block, flags, is_new, values, state)
        elif len(rows := np.flatnonzero(is_new)):
            frontier = compress_columns(
                rows, *(column[rows] for column in state.values())
            )
            live = int(np.bitwise_or.reduce(merged[0]))
            output.append((block.number, "frontier", live, flags, frontier))
        is_new[block.copies] = False
        if distance and len(rows := np.flatnonzero(is_new)):
            level = compress_columns(ids[rows], *(column[rows] for column in merged))
            output.append((block.number, "level", distance, len(rows), level))
    output.append(
        (block.number, "seen", 0, 0, compress_columns(np.arange(len(ids)), seen))
    )
    return records_to_table(output)


def resume(values: list[str], block: GraphBlock, mail: pa.Table) -> pa.Table:
    """Return a block's records with each stored frontier converted to outgoing messages."""
    output = []
    names = [name for name in values if name != "parent"]
    for _, kind, number, tag, body in read([mail]):
        if kind == "frontier":
            rows, *columns = decompress_columns(body)
            state = {
                name: np.zeros(len(block.ids), VALUE_REDUCERS[name][0])
                for name in names
            }
            for dense_column, column in zip(state.values(), columns):
                dense_column[rows] = column.view(dense_column.dtype)
            output += _build_messages(block, tag, state["bits"] != 0, values, state)
        else:
            output.append((block.number, kind, number, tag, body.to_pybytes()))
    return records_to_table(output)


def count_unfinished(
    live: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each "seen" record, count the vertices that some `live` search has not yet visited."""
    for *_, body in read(batches):
        yield pa.record_batch(
            {"count": [np.count_nonzero(live & ~decompress_columns(body)[1])]}
        )


def offer_unfinished(live: int, block: GraphBlock, mail: pa.Table) -> pa.Table:
    """Return a block's records plus the edges that a `live` search may still traverse.

    The edges are addressed to the blocks that hold their heads.
    """
    seen, frontier = _decode_seen_and_frontier(mail)
    tails, heads = block.edges_from((live & ~seen | frontier) != 0)
    output = [(*record, body.to_pybytes()) for *record, body in read([mail])]
    for receivers, channel, span, offsets in block.channels(heads):
        body = compress_columns(offsets, block.ids[tails[span]])
        output += [(receiver, "edges", channel, 0, body) for receiver in receivers]
    return records_to_table(output)


def list_unfinished(live: int, block: GraphBlock, mail: pa.Table) -> pa.Table:
    """Return the received edges into unfinished vertices, plus self-loops with the vertex state."""
    seen, frontier = _decode_seen_and_frontier(mail)
    is_unfinished = live & ~seen != 0
    is_unfinished[block.copies], frontier[block.copies] = False, 0
    parts = [
        np.array([block.ids, block.ids, seen, frontier])[
            :, is_unfinished | (frontier != 0)
        ]
    ]
    for _, kind, channel, _, body in read([mail]):
        if kind == "edges":
            offsets, tails = decompress_columns(body)
            rows = block.rows_at(channel, offsets)
            zeros = np.zeros_like(tails)
            parts.append(
                np.array([tails, block.ids[rows], zeros, zeros])[:, is_unfinished[rows]]
            )
    return pa.table(dict(zip(("src", "dst", "seen", "frontier"), np.hstack(parts))))


def read_levels(
    values: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode level records into batches of (id, distance, *values)."""
    for _, _, distance, _, body in read(batches):
        ids, *columns = decompress_columns(body)
        decoded = {
            name: column.view(VALUE_REDUCERS[name][0])
            for name, column in zip(values, columns)
        }
        yield pa.record_batch(
            {"id": ids, "distance": np.full(len(ids), distance)} | decoded
        )


def read_levels_by_id(records: pa.Table) -> pa.Table:
    """Return (id, distance, bits) for one block, sorted by vertex id."""
    levels = pa.Table.from_batches(read_levels(["bits"], [records]))
    return levels.take(np.argsort(levels["id"].to_numpy(), kind="stable"))


def _decode_seen_and_frontier(mail: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bodies = {kind: body for _, kind, _, _, body in read([mail])}
    seen = decompress_columns(bodies["seen"])[1]
    frontier = np.zeros_like(seen)
    if "frontier" in bodies:
        rows, bits = decompress_columns(bodies["frontier"])
        frontier[rows] = bits
    return seen, frontier


def _build_messages(
    block: GraphBlock, flags: int, is_new: np.ndarray, values: list[str], state: dict
) -> Iterator[tuple]:
    """Yield messages with the state of newly visited vertices, pre-aggregated per head.

    Each sender supplies its own id as the candidate parent.
    """
    tails, heads = block.edges_from(is_new)
    starts, state = find_run_starts(heads), state | {"parent": block.ids}
    payloads = [
        VALUE_REDUCERS[name][1].reduceat(state[name][tails], starts) for name in values
    ]
    for receivers, channel, span, offsets in block.channels(heads[starts]):
        body = compress_columns(offsets, *(payload[span] for payload in payloads))
        yield from (
            (receiver, "parcel", channel, flags, body) for receiver in receivers
        )
