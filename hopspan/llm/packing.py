"""Pack tokenized documents into fixed-length training sequences, splitting only oversized ones."""

from __future__ import annotations

import os
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopspan.llm.frames import (
    broadcast_model,
    apply_sliced_udf,
    unused_column_names,
    with_prefix_sum,
)
from hopspan.llm.packing_plan import Placement, plan_packing
from hopspan.llm.text import as_binary
from hopspan.llm.token_ids import ID_BYTES, SLICE_BYTES, WordCache, pack_ids
from hopspan.plans.checkpoints import broadcast_if_small
from hopspan.schemas import require_integer

CAPACITY = 4096
END_ID = 1

_STRINGS_PER_CALL = 4096


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). `tokenizer_path` is a JSON file in the tokenizers
    library's format. `ids` holds little-endian 32-bit integers, and `start` is the piece's token
    offset in its document. A null or empty text yields one piece containing only `end_id`. Every
    row is tokenized, including duplicates and rows with a null id.

    `by_word` is several times faster. Enable it if the tokenizer always splits at each run of
    whitespace and at punctuation after a letter, as end-of-word and byte-level BPE do.
    """
    require_integer("capacity", capacity, 1)
    tokenizer = _PieceTokenizer(
        Path(tokenizer_path).read_bytes(), capacity, end_id, by_word
    )
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    pieces_col = apply_sliced_udf(
        lambda texts: broadcast_tokenizer.value.pieces(texts),
        "array<binary>",
        F.col("text"),
        size=SLICE_BYTES,
    )
    tokenized = docs.select("doc_id", pieces_col.alias("pieces"))
    return tokenized.selectExpr(
        "doc_id", "posexplode(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a zero-based `sequence_id` and in-sequence `offset` to (doc_id, piece, length) rows.

    Packing is global: pieces longer than a third of `capacity` are paired greedily, and smaller
    ones fill the remaining space by best fit. Only the length histogram is collected to the
    driver, and the resulting plan is sent back to the executors. Pieces of equal length are
    placed in order of id and piece; duplicate rows each get their own position. Empty input gives
    empty output. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    item_col, plan_col = unused_column_names(pieces, "item", "plan")
    length = F.col("length")
    sort_keys = [length, F.col("doc_id"), F.col("piece")]
    indexed_pieces, _ = with_prefix_sum(pieces, item_col, sort_keys, F.lit(1))
    valid_length = F.when(length.between(1, capacity), length).otherwise(0)
    placements = plan_packing(
        dict(indexed_pieces.groupBy(valid_length).count().collect()), capacity
    )

    schema = pa.schema((name, pa.int64()) for name in Placement._fields)
    plan_table = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )
    plan_df = pieces.sparkSession.createDataFrame(plan_table).select(
        F.struct("*").alias(plan_col)
    )
    plan_entry = F.col(plan_col)
    relative_idx = F.col(item_col) - plan_entry["first_item"]
    join_condition = (
        (length == plan_entry["length"])
        & (relative_idx >= 0)
        & (relative_idx < plan_entry["items"])
    )
    joined = indexed_pieces.join(
        broadcast_if_small(plan_df, len(placements)), join_condition
    )
    position_cols = {
        "sequence_id": plan_entry["first_bin"]
        + F.call_function("div", relative_idx, plan_entry["per_bin"]),
        "offset": plan_entry["offset"] + relative_idx % plan_entry["per_bin"] * length,
    }
    return joined.withColumns(position_cols).drop(item_col, plan_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into unpadded (sequence_id, ids, doc_ids, offsets) rows.

    Empty input gives no sequences.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class _PieceTokenizer:
    """A lazily loaded tokenizer and optional word cache, reused across batches and tasks."""

    def __init__(
        self, tokenizer_json: bytes, capacity: int, end_id: int, by_word: bool
    ):
        self._definition = tokenizer_json
        self._end = pack_ids([end_id])
        self._piece_bytes = capacity * ID_BYTES
        self._cache = WordCache() if by_word else None
        self._tokenizer: Tokenizer | None = None

    def pieces(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            encoded = self._cache.encode_texts(texts, self._encode_all).to_pylist()
        else:
            encoded = self._encode_all(as_binary(texts).to_pylist())
        step = self._piece_bytes
        terminated = (ids + self._end for ids in encoded)
        pieces_per_text = [
            [ids[start : start + step] for start in range(0, len(ids), step)]
            for ids in terminated
        ]
        return pa.array(pieces_per_text, pa.list_(pa.binary()))

    def _encode_all(self, texts: list[bytes]) -> list[bytes]:
        self._tokenizer = self._tokenizer or self._load()
        encoded = []
        for batch in batched(texts, _STRINGS_PER_CALL):
            strings = [raw.decode(errors="replace") for raw in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded += [pack_ids(encoding.ids) for encoding in encodings]
        return encoded

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
