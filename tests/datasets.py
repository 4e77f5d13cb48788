"""A small synthetic dataset of edge cases, including deliberately malformed records."""

from __future__ import annotations

import struct
from pathlib import Path

from hopspan import schemas
from hopspan.schemas import NO_DISTANCE
from tests.support import MAX_ID, MIN_ID, at, write_table

_SYNC_MARKER = bytes(range(16))


def build_sequence_file(
    edges: list[tuple[int, int]], class_name: bytes = b"LongWritable"
) -> bytes:
    """Build an uncompressed SequenceFile with a sync marker before every third record."""
    name = b"org.apache.hadoop.io." + class_name
    content = b"SEQ\x06" + 2 * (bytes([len(name)]) + name) + bytes(6) + _SYNC_MARKER
    for position, (src, dst) in enumerate(edges, start=1):
        if position % 3 == 0:
            content += struct.pack(">i", -1) + _SYNC_MARKER
        content += struct.pack(">iiqq", 16, 8, src, dst)
    return content


_EDGES = [
    *[
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 4),
        (3, 4),
        (4, 1),
        (2, 1),
        (2, 3),
        (4, 4),
        (7, 7),
        (8, 9),
    ],
    *[(0, 1), (4, MAX_ID), (MIN_ID, -5), (-5, MIN_ID)],
]

EVENTS = [
    (1, at(1), at(1), "add", 3, 8),
    (2, at(1), at(2), "remove", 3, 8),
    (3, at(1), at(2, micros=1), "add", 3, 8),
    (4, at(169), at(169), "add", 8, 3),
    (5, at(169, micros=1), at(170), "add", 8, 3),
    (6, at(744), at(745), "remove", 1, 2),
    (7, at(744, micros=-1), at(900), "add", 1, 2),
    (8, at(3), at(901), "add", 1, 50),
    (9, at(3), at(902), "add", 50, 51),
    (10, at(4), at(903), "add", 50, 1),
    (11, at(5), at(904), "add", 50, 52),
    (12, at(2200), at(2200), "remove", 8, 9),
    (13, at(2201), at(2200), "remove", 60, 61),
    (14, at(6), at(2202), "add", 70, 70),
    (15, None, at(2203), "add", 1, 9),
    (16, at(7), at(2204), "ADD", 1, 9),
    (17, at(7), at(2205), None, 1, 9),
    (18, at(7), at(2206), "add", None, 9),
    (19, at(3), at(2207), "add", 51, 50),
    (20, at(2202), at(2208), "remove", 4, MAX_ID),
    (1, at(1), at(1), "add", 3, 8),
    (16, at(7), at(2204), "ADD", 1, 9),
]

_ALTERNATING_EVENTS = [
    (100 + n, at(n // 2 * 50), at(0), "add", *[(5, 6), (6, 5)][n % 5 < 2])
    for n in range(20)
]

SEARCH_STATE_ROWS = [
    (1, None, NO_DISTANCE, 0, [3, 2, 2]),
    (2, None, NO_DISTANCE, 0, [4, None]),
    (3, None, NO_DISTANCE, 1, [3, 5]),
    (4, None, NO_DISTANCE, 0, [6]),
    (5, None, NO_DISTANCE, 0, [6, 1]),
    (6, None, NO_DISTANCE, 0, []),
    (7, None, 3, 0, [None]),
    (1, 1, 0, 2, [2, 3, 2]),
    (2, 1, 1, 1, [4, None]),
    (2, 2, 0, 1, [4]),
    (5, 2, 7, 1, [9]),
    (6, 3, 19, 1, [8]),
    (1, 3, 19, 1, [2]),
    (6, 4, 25, 1, [7]),
    (4, 4, 10, 1, []),
    (4, 5, NO_DISTANCE, 1, [6]),
]

_RAW_EDGE_LINES = [
    *["1 2", " +007\t\t-3 \r", f"{MIN_ID} {MAX_ID}", "0" * 40 + "1 1"],
    *[None, "", " \t", "# 1 2", "1,2", "1 2 3", "1", "1.0 2", "1 2 # note", "﻿1 2"],
    *["١ 2", "1 2", f"1 {MAX_ID + 1}", "1 2\n", "- 2"],
]

_REQUEST_PAIRS = [
    (1, 4),
    (1, 4),
    (4, 1),
    (0, MAX_ID),
    (2, 2),
    (99, 99),
    (1, 99),
    (None, 1),
    (9, 8),
]

EDGE_CASE_TABLES = {
    "graph_edges": (
        schemas.EDGES_SCHEMA,
        _EDGES + [(None, 1), (11, None), (None, None)],
    ),
    "edge_events": (schemas.EDGE_EVENTS_SCHEMA, EVENTS),
    "toggle_events": (schemas.EDGE_EVENTS_SCHEMA, EVENTS + _ALTERNATING_EVENTS),
    "search_state": (schemas.SEARCH_STATE_SCHEMA, SEARCH_STATE_ROWS),
    "pair_requests": (
        schemas.PAIR_REQUESTS_SCHEMA,
        [
            (n, at(n), *pair, [True, False, None][n % 3])
            for n, pair in enumerate(_REQUEST_PAIRS)
        ],
    ),
    "vertex_labels": (
        "id bigint, topic string",
        [
            (1, "chess"),
            (2, "Chess"),
            (3, None),
            (0, "chess"),
            (9, "o'clock"),
            (99, "unseen"),
        ],
    ),
    "landmarks": (
        "id bigint",
        [(1,), (1,), (None,), (99,), (3,), (MAX_ID,), (MIN_ID,)],
    ),
    "circle_edges": (
        "circle_id bigint, src bigint, dst bigint",
        [(1, *edge) for edge in _EDGES]
        + [(2, 1, 1), (3, 1, 2), (None, 1, 2), (4, 1, None)],
    ),
    "edge_files": (
        "file_name string, file_bytes binary",
        [
            ("good", build_sequence_file(_EDGES)),
            ("no-records", build_sequence_file([])),
            ("_attempt", build_sequence_file([(30, 31)])),
            ("cut", build_sequence_file([(32, 33), (33, 34)])[:-1]),
            ("text-keys", build_sequence_file([(35, 36)], b"Text")),
            ("no-bytes", b""),
            ("notes.txt", b"1 2\n"),
        ],
    ),
    "edge_lines": (
        "line_id bigint, file_name string, raw_line string",
        [(line_id, "dump", line) for line_id, line in enumerate(_RAW_EDGE_LINES)],
    ),
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_partkey bigint",
        [
            (1, 1, 1),
            (1, 1, 2),
            (1, 2, 3),
            (1, 2, 3),
            (1, 3, None),
            (2, None, 4),
            (3, 2**31 - 1, 5),
        ],
    ),
    "part": ("p_partkey bigint", [(1,), (2,), (3,)]),
}


def write_edge_case_dataset(output_dir: Path, empty: bool = False) -> str:
    for name, (schema, records) in EDGE_CASE_TABLES.items():
        write_table(output_dir / f"{name}.parquet", [] if empty else records, schema)
    return str(output_dir)
