"""Byte-level BPE encoding and decoding from a rank file, using a bitmap priority queue for merges."""

from __future__ import annotations

import base64
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.llm.frames import broadcast_model, apply_sliced_udf
from hopspan.llm.text import binary_array, flatten_bytes
from hopspan.llm.token_ids import ID_BYTES, SLICE_BYTES, WordCache, pack_ids

# Pre-tokenisation regex for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of ranks covered by each word of the lower-level bitmap.
_WORD_BITS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line. Every byte must be a token."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary")
    return ranks


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `ids`, the full text's token ids packed as little-endian 32-bit integers, and `n_tokens`.

    There are no special tokens. Null text is treated as empty and has no tokens. Encoding is
    deterministic, and an empty DataFrame gives an empty result. Encoding time is roughly linear in
    the length of each pre-token.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, _Encoder(ranks))
    ids = apply_sliced_udf(
        lambda texts: broadcast_encoder.value.encode_texts(texts),
        "binary",
        F.col("text"),
        size=SLICE_BYTES,
    )
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.expr(f"length(ids) DIV {ID_BYTES}")
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes for `ids`. Null `ids` are treated as empty; an unknown id raises."""
    vocab: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocab[rank] = token
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        pa.array(vocab, pa.large_binary())
    )

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(packed_ids)
        tokens = broadcast_vocab.value.take(np.frombuffer(data.tobytes(), "<u4"))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        decoded, token_bounds = flatten_bytes(tokens)
        return binary_array(decoded, token_bounds[bounds // ID_BYTES]).cast(pa.binary())

    return encoded.withColumn(
        "decoded", apply_sliced_udf(decode_ids, "binary", F.col("ids"))
    )


class RankQueueMerger:
    """Applies BPE merges to a pre-token, lowest rank first, breaking ties by leftmost position.

    The parts form a linked list over byte positions. Each rank has a bucket: a min-heap of the
    positions where an adjacent pair matched its token. A two-level bitmap tracks non-empty buckets,
    with one bit per rank and one summary bit per bitmap word, so finding the next rank takes two
    find-first-set operations. Deletion is lazy: entries made stale by a merge are skipped when
    popped.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        num_words = max(ranks.values()) // _WORD_BITS + 1
        # Low ranks map to high bits so that `bit_length` acts as find-first-set. Word and bit
        # indices are 1-based to match it. Each `merge` call leaves the bitmap and buckets empty.
        self._bitmap = [0] * (num_words + 1)
        self._by_bit: list[list[tuple]] = [
            [()] * (_WORD_BITS + 1) for _ in range(num_words + 1)
        ]
        self._by_token: dict[bytes, tuple] = {}
        masks = [1 << bit >> 1 for bit in range(max(num_words, _WORD_BITS) + 1)]
        for token, rank in ranks.items():
            bucket, word, bit = (
                [],
                num_words - rank // _WORD_BITS,
                _WORD_BITS - rank % _WORD_BITS,
            )
            entry = bucket, word, masks[bit], masks[word], len(token)
            self._by_token[token] = self._by_bit[word][bit] = entry

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids for one pre-token."""
        ranks, get_entry = self._ranks, self._by_token.get
        if piece in ranks:
            return [ranks[piece]]

        size = len(piece)
        by_bit = self._by_bit
        bitmap = self._bitmap
        summary = 0
        # Positions that do not start a part link to `sentinel`, which is never a valid pair end.
        sentinel = size + 1
        next_pos = [*range(1, size + 2), sentinel]
        prev_pos = [*range(-1, size)]
        new_pairs = range(size - 1)
        while new_pairs:
            for start in new_pairs:
                end = next_pos[next_pos[start]]
                if end != sentinel and (entry := get_entry(piece[start:end])):
                    bucket, word, rank_mask, word_mask, _ = entry
                    heappush(bucket, start)
                    bitmap[word] |= rank_mask
                    summary |= word_mask

            new_pairs = ()
            while summary and not new_pairs:
                word = summary.bit_length()
                bits = bitmap[word]
                bucket, _, rank_mask, word_mask, token_length = by_bit[word][
                    bits.bit_length()
                ]
                start = heappop(bucket)
                if not bucket:
                    bitmap[word] = bits = bits ^ rank_mask
                    if not bits:
                        summary ^= word_mask
                middle = next_pos[start]
                end = next_pos[middle]
                if end - start == token_length:
                    next_pos[start], next_pos[middle], prev_pos[end] = (
                        end,
                        sentinel,
                        start,
                    )
                    new_pairs = (prev_pos[start], start) if start else (start,)

        ids, end = [], 0
        while end < size:
            start, end = end, next_pos[end]
            ids.append(ranks[piece[start:end]])
        return ids


class _Encoder:
    """Per-worker encoder state, reused across batches and tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merger = RankQueueMerger(ranks)
        self._cache = WordCache()

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode_texts(texts, self._encode_words).cast(pa.binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        split = regex.compile(SPLIT_PATTERN).findall
        merge = self._merger.merge
        encoded = []
        for word in words:
            ids = []
            for piece in split(word.decode("utf-8", "surrogateescape")):
                ids += merge(piece.encode("utf-8", "surrogateescape"))
            encoded.append(pack_ids(ids))
        return encoded
