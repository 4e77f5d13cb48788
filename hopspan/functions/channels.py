"""Task-local indexing of the edges and vertices of one graph block.

Tasks exchange *records*, each addressed to a `block`. A *channel* connects two blocks. Its head
vertex ids are sent once, so later messages can refer to a head by its offset in the channel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

RECORD_SCHEMA = "block int, kind string, number bigint, tag bigint, body binary"
_RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(",")]
_RECORD_TYPES = pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.binary()


class GraphBlock:
    """In-memory layout of one block. Vertices are identified by their row in the sorted `ids`.

    For each edge, `tails` holds the row of its tail and the sorted `heads` holds its head index.
    `copies` holds the rows of hub replicas owned by another block.
    """

    def __init__(self, layout: pa.Table):
        records = read([layout])
        arrays = {
            (kind, n): np.frombuffer(body, np.int32) for _, kind, n, _, body in records
        }
        self.number = layout["block"][0].as_py()
        self.ids = arrays["ids", 0].view(np.int64)
        self.tails = arrays["tails", 0]
        self.heads = arrays["heads", 0]
        self.copies = arrays["copies", 0]
        self._bounds = arrays["bounds", 0]
        self._arrays = arrays

    def edges_from(self, is_sender: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tails and heads of the outgoing edges of the rows selected by `is_sender`."""
        selected = (
            np.flatnonzero(is_sender.take(self.tails)) if is_sender.any() else slice(0)
        )
        return self.tails[selected].astype(np.int64), self.heads[selected].astype(
            np.int64
        )

    def channels(
        self, heads: np.ndarray
    ) -> Iterator[tuple[Iterable[int], int, slice, np.ndarray]]:
        """Split the sorted `heads` by channel, yielding (receivers, channel, span, offsets)."""
        bounds = heads.searchsorted(self._bounds)
        for receivers, channel, target, span in _spans(self.number, bounds):
            yield receivers, channel, span, heads[span] - self._bounds[target]

    def rows_at(self, channel: int, offsets: np.ndarray) -> np.ndarray:
        """Map `offsets` in an incoming channel to local vertex rows."""
        return self._arrays["channel", channel][offsets].astype(np.intp)


def number_edges(
    blocks: int, most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct edges of the single block in `batches` and the head ids of each channel.

    Edges are sorted by destination block `to` (where `blocks` means broadcast), then by head.
    A self-loop only registers its vertex. The buffer is deduplicated every `most_rows` rows.
    """
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) > most_rows:
            table = pa.Table.from_batches(buffered)
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            buffered = distinct.cast(batch.schema).to_batches()
            row_count = 0
    if not buffered:
        return
    table = pa.Table.from_batches(buffered)
    block = table["block"][0].as_py()
    src, dst, dst_block = (table[name].to_numpy() for name in ("src", "dst", "to"))
    is_edge = src != dst
    tail_ids, tails = np.unique(src, return_inverse=True)
    head_ids, heads = np.unique(dst[is_edge], return_inverse=True)
    targets = np.empty(len(head_ids), np.min_scalar_type(blocks))
    targets[heads] = dst_block[is_edge]
    order = np.argsort(targets, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    edges = np.sort(ranks[heads] << 32 | tails[is_edge])
    edges = edges[find_run_starts(edges)]
    bounds = np.searchsorted(targets[order], np.arange(blocks + 2))
    output = [
        (block, "tail_ids", 0, 0, compress_columns(tail_ids)),
        (block, "edges", 0, 0, compress_columns(edges >> 32, edges & 0xFFFFFFFF)),
        (block, "bounds", 0, 0, compress_columns(bounds)),
    ]
    for receivers, channel, _, span in _spans(block, bounds):
        body = compress_columns(head_ids[order[span]])
        output += [(receiver, "channel", channel, 0, body) for receiver in receivers]
    yield from records_to_table(output).to_batches()


def number_vertices(
    hub_blocks: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the layout of the single block in `batches`, uncompressed since every hop reads it."""
    local_columns, channels = {}, {}
    for block, kind, number, _, body in read(batches):
        if kind == "channel":
            channels[number] = decompress_columns(body)[0]
        else:
            local_columns[kind] = decompress_columns(body)
    if not local_columns and not channels:
        return
    empty = np.empty((2, 0), np.int64)
    id_arrays = [local_columns.get("tail_ids", empty)[0], *channels.values()]
    ids, rows = np.unique(np.concatenate(id_arrays), return_inverse=True)
    tail_rows, *head_rows = np.split(
        rows, np.cumsum([len(part) for part in id_arrays])[:-1]
    )
    heads, tails = local_columns.get("edges", empty)
    arrays = {("channel", number): part for number, part in zip(channels, head_rows)}
    remote_hubs = np.array(
        [hub for hub, owner in hub_blocks.items() if owner != block], np.int64
    )
    arrays["copies", 0] = np.flatnonzero(np.isin(ids, remote_hubs, assume_unique=True))
    arrays["heads", 0], arrays["tails", 0] = heads, tail_rows[tails]
    arrays["bounds", 0] = local_columns.get("bounds", empty)[0]
    output = [
        (block, *key, 0, array.astype(np.int32).tobytes())
        for key, array in arrays.items()
    ]
    output.append((block, "ids", 0, len(ids) - len(arrays["copies", 0]), ids.tobytes()))
    yield from records_to_table(output).to_batches()


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def compress_columns(sorted_column: np.ndarray, *others: np.ndarray) -> bytes:
    """Compress equal-length 64-bit columns, delta-encoding the first."""
    matrix = np.array(
        [sorted_column, *(column.view(np.int64) for column in others)], np.int64
    )
    matrix[0, 1:] -= sorted_column[:-1]
    return np.array(matrix.shape, np.int64).tobytes() + pa.compress(
        matrix, "zstd", asbytes=True
    )


def decompress_columns(body: pa.Buffer) -> list[np.ndarray]:
    column_count, row_count = np.frombuffer(body, np.int64, 2).tolist()
    raw = pa.decompress(body[16:], 8 * column_count * row_count, "zstd")
    deltas, *others = np.frombuffer(raw, np.int64).reshape(column_count, row_count)
    return [deltas.cumsum(), *others]


def read(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield records as tuples without copying their bodies."""
    for batch in batches:
        bodies = (body.as_buffer() for body in batch["body"])
        yield from zip(
            *(batch[name].to_pylist() for name in _RECORD_COLUMNS[:-1]), bodies
        )


def records_to_table(records: list[tuple]) -> pa.Table:
    columns = [
        pa.array([record[i] for record in records], dtype)
        for i, dtype in enumerate(_RECORD_TYPES)
    ]
    return pa.table(columns, names=_RECORD_COLUMNS)


def _spans(
    block: int, bounds: np.ndarray
) -> Iterator[tuple[Iterable[int], int, int, slice]]:
    """Yield (receivers, channel, target, span) for each non-empty channel.

    The last channel leads to the hubs and is broadcast to all blocks.
    """
    blocks = len(bounds) - 2
    for target in np.flatnonzero(np.diff(bounds)).tolist():
        address = (range(blocks), ~block) if target == blocks else ([target], block)
        yield *address, target, slice(bounds[target], bounds[target + 1])
