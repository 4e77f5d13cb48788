"""Validate SequenceFiles of edges and decode the uncompressed ones.

Hadoop's reader cannot validate a file, because it treats a truncated block as end of file. It also
cannot read file contents stored in a column. Decompression and input splits are left to Hadoop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

DAMAGED_REASON = "cut off or damaged"
EMPTY_REASON = "has no bytes"

GOOD = "good"
SET_ASIDE = "set aside"
UNCHECKED = "unchecked"

# Each row is either an edge or a file's single status row. The status row of a compressed file
# may also carry the file's contents in `staged`.
SCAN_SCHEMA = """path string, src bigint, dst bigint,
             status string, reason string, records bigint, compressed boolean, staged binary"""
_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "path": "string",
        "src": "int64",
        "dst": "int64",
        "status": "string",
        "reason": "string",
    }
    | {"records": "int64", "compressed": "bool", "staged": "binary"}
)

# SequenceFile format constants. Version 5 added the codec name and version 6 added metadata.
_MAGIC_BYTES = (b"SEQ\x04", b"SEQ\x05", b"SEQ\x06")
_LONG_WRITABLE_CLASS = b"org.apache.hadoop.io.LongWritable"
_SYNC_ESCAPE = b"\xff\xff\xff\xff"
_SYNC_SIZE = 16
_UNCOMPRESSED_RECORD_DTYPE = np.dtype(
    [("size", ">i4"), ("key_size", ">i4"), ("ends", ">i8", 2)]
)

_RECORDS_PER_STEP = 4096
_ROWS_PER_BATCH = 65536
_EMPTY_EDGES = np.empty((0, 2), np.int64)


class InvalidSequenceFileError(Exception):
    """Raised when a file is not a complete SequenceFile of edges. The message gives the reason."""


class Header(NamedTuple):
    sync: bytes
    is_compressed: bool
    in_blocks: bool


class _ChunkedReader:
    """Sequential reader over a file's byte chunks that buffers only the current chunk."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self._chunks = iter(chunks)
        self._held = memoryview(b"")
        self._missing = size

    def peek(self, size: int) -> memoryview:
        """Return up to `size` bytes without consuming them."""
        while len(self._held) < size and (chunk := self._next_chunk()):
            self._held = memoryview(bytes(self._held) + chunk)
        return self._held[:size]

    def skip(self, size: int) -> None:
        while size > len(self._held):
            size -= len(self._held)
            self._held = memoryview(self._next_chunk())
            if not self._held:
                raise InvalidSequenceFileError(DAMAGED_REASON)
        self._held = self._held[size:]

    def take(self, size: int) -> bytes:
        data = bytes(self.peek(size))
        self.skip(size)
        return data

    def drain(self) -> bool:
        """Consume the remaining chunks and return whether the entire file was received."""
        while self._next_chunk():
            pass
        return not self._missing

    def _next_chunk(self) -> bytes:
        chunk = next(self._chunks, b"")[: self._missing]
        self._missing -= len(chunk)
        return chunk


def _read_header(reader: _ChunkedReader) -> Header:
    magic = bytes(reader.peek(4))
    if magic not in _MAGIC_BYTES:
        raise InvalidSequenceFileError("not a SequenceFile" if magic else EMPTY_REASON)
    reader.skip(4)
    if not all([_read_is_long_writable(reader), _read_is_long_writable(reader)]):
        raise InvalidSequenceFileError("keys and values are not both 64-bit integers")
    is_compressed, is_block_compressed = map(bool, reader.take(2))
    if is_compressed and magic[3] >= 5:
        _skip_length_prefixed(reader)
    for _ in range(2 * _read_int(reader) if magic[3] >= 6 else 0):
        _skip_length_prefixed(reader)
    return Header(
        _SYNC_ESCAPE + reader.take(_SYNC_SIZE), is_compressed, is_block_compressed
    )


def _iter_records(
    reader: _ChunkedReader, header: Header
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (record count, edges) until end of file. Edges are decoded only if uncompressed."""
    while lookahead := reader.peek(len(header.sync)):
        if lookahead == header.sync:
            reader.skip(len(header.sync))
            if header.in_blocks:
                count = _read_vint(reader)
                for _ in range(4):
                    _skip_length_prefixed(reader)
                yield count, _EMPTY_EDGES
        elif header.in_blocks:
            raise InvalidSequenceFileError(DAMAGED_REASON)
        elif header.is_compressed:
            size = _read_int(reader)
            if _read_int(reader) != 8:
                raise InvalidSequenceFileError(DAMAGED_REASON)
            reader.skip(size)
            yield 1, _EMPTY_EDGES
        else:
            lookahead = reader.peek(
                _RECORDS_PER_STEP * _UNCOMPRESSED_RECORD_DTYPE.itemsize
            )
            records = np.frombuffer(
                lookahead,
                _UNCOMPRESSED_RECORD_DTYPE,
                len(lookahead) // _UNCOMPRESSED_RECORD_DTYPE.itemsize,
            )
            count = np.append(
                (records["size"] == 16) & (records["key_size"] == 8), False
            ).argmin()
            if not count:
                raise InvalidSequenceFileError(DAMAGED_REASON)
            reader.skip(count * _UNCOMPRESSED_RECORD_DTYPE.itemsize)
            yield int(count), records["ends"][:count]


def scan_files(
    batches: Iterator[pa.RecordBatch], stage: bool
) -> Iterator[pa.RecordBatch]:
    """Parse (path, content) rows into `SCAN_SCHEMA` rows, optionally staging compressed files."""
    for batch in batches:
        for path, value in zip(batch[0].to_pylist(), batch[1]):
            content = value.as_py() or b""
            yield from _scan_file(
                path,
                _ChunkedReader([content], len(content)),
                content if stage else None,
            )


def scan_pieces(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Parse (path, size, piece) rows into `SCAN_SCHEMA` rows.

    Pieces are a file's bytes split on `separator`. Each file's rows must be contiguous and in order.
    """
    for (path, size), chunks in groupby(_chunks(separator, batches), itemgetter(0, 1)):
        yield from _scan_file(path, _ChunkedReader(map(itemgetter(2), chunks), size))


def _chunks(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (path, size, bytes) per file and batch, appending `separator` to every piece."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            path, size, pieces = batch[start:end].columns
            piece_list = pa.ListArray.from_arrays([0, len(pieces)], pieces)
            [chunk] = pc.binary_join(piece_list, pa.scalar(separator, pieces.type))
            yield path[0].as_py(), size[0].as_py(), chunk.as_py() + separator


def _scan_file(
    path: str, reader: _ChunkedReader, content_to_stage: bytes | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield a file's edges in batches, then a status row with the count of `records` emitted."""
    status_row = {"path": path, "status": GOOD, "records": 0}
    edge_buffer = []
    record_count = 0
    try:
        header = _read_header(reader)
        for count, edges in _iter_records(reader, header):
            record_count += count
            edge_buffer.append(edges)
            if record_count - status_row["records"] >= _ROWS_PER_BATCH:
                yield _build_edge_batch(path, edge_buffer)
                status_row["records"], edge_buffer = record_count, []
        yield _build_edge_batch(path, edge_buffer)
        status_row |= {"records": record_count, "compressed": header.is_compressed}
        if header.is_compressed and content_to_stage:
            status_row["staged"] = _encode_for_text_writer(content_to_stage, header)
    except InvalidSequenceFileError as exc:
        status_row |= {"status": SET_ASIDE, "reason": str(exc)}
    # An incomplete read can make a valid file look corrupt, or leave its end unvalidated.
    if status_row.get("reason") in (None, DAMAGED_REASON) and not reader.drain():
        status_row["status"] = UNCHECKED
    yield pa.RecordBatch.from_pylist([status_row], _SCAN_ARROW_SCHEMA)


def _build_edge_batch(path: str, edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    src, dst = np.concatenate([_EMPTY_EDGES, *edge_arrays], dtype=np.int64).T
    null_columns = [
        pa.nulls(len(src), data_type) for data_type in _SCAN_ARROW_SCHEMA.types[3:]
    ]
    return pa.record_batch(
        [pa.repeat(path, len(src)), src, dst, *null_columns], schema=_SCAN_ARROW_SCHEMA
    )


def _encode_for_text_writer(content: bytes, header: Header) -> bytes:
    """Encode `content` so that appending a newline gives a SequenceFile with the same records.

    Only Spark's text writer stores raw bytes, but it appends a newline. To absorb it, rewrite the
    sync marker to end in a newline and append a final marker for the writer to complete.
    """
    sync_marker = header.sync[-_SYNC_SIZE:]
    return content.replace(sync_marker, sync_marker[:-1] + b"\n") + header.sync[:-1]


def _read_int(reader: _ChunkedReader) -> int:
    return int.from_bytes(reader.take(4), "big")


def _read_vint(reader: _ChunkedReader) -> int:
    """Read a Hadoop VInt: a single byte below 128, or the byte 144 - n followed by n bytes."""
    first_byte = reader.take(1)[0]
    if first_byte < 128:
        return first_byte
    if not 140 <= first_byte < 144:
        raise InvalidSequenceFileError(DAMAGED_REASON)
    return int.from_bytes(reader.take(144 - first_byte), "big")


def _skip_length_prefixed(reader: _ChunkedReader) -> None:
    reader.skip(_read_vint(reader))


def _read_is_long_writable(reader: _ChunkedReader) -> bool:
    size = _read_vint(reader)
    matches = (
        size == len(_LONG_WRITABLE_CLASS) and reader.peek(size) == _LONG_WRITABLE_CLASS
    )
    reader.skip(size)
    return matches
