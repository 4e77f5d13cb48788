"""Flat word and character arrays for Arrow batches of texts. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hopspan.llm.arrays import (
    GOLDEN_GAMMA,
    RangeHashes,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    bounds_to_segment_ids,
)

# Approximate bytes of text a task processes at a time. A longer text is still processed whole.
SLICE_BYTES = 1 << 20

_MAX_VECTORISED_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about `size` bytes. A longer text gets its own slice."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_bounds(
        sizes_to_bounds(lengths + 1)[:-1] // size + np.cumsum(lengths > size)
    ).tolist()
    return map(slice, bounds, bounds[1:])


def as_binary(values: pa.Array) -> pa.LargeBinaryArray:
    return values.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(
    values: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values`, each followed by `suffix`, and their offsets."""
    values = as_binary(values)
    if suffix:
        join_args = (pa.scalar(arg, values.type) for arg in (suffix, b""))
        values = pc.binary_join_element_wise(values, *join_args)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace (0x09-0x0D, 0x20) in unsigned bytes or code points."""
    return (data == 0x20) | (data - data.dtype.type(0x09) <= 0x0D - 0x09)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class TokenizedWords:
    """A batch of texts split into words on ASCII whitespace.

    Word k is `data[starts[k]:ends[k]]`. Text i spans the words `bounds[i]:bounds[i + 1]` and
    the bytes `byte_bounds[i]:byte_bounds[i + 1]`, the last of which is an appended newline.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.byte_bounds = flatten_bytes(texts, b"\n")
        if fold_case:
            is_upper = self.data - np.uint8(ord("A")) < 26
            self.data = self.data + is_upper * np.uint8(ord("a") - ord("A"))
        transitions = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = transitions[0::2].copy()
        self.ends = transitions[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of `size` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def sequence_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word range. Equal sequences hash equally at any position."""
        return self._range_hashes.of(starts, ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `size`-word shingle hashes and their offsets. A shorter text is one shingle."""
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        lengths = np.repeat(np.minimum(self.counts, size), counts)
        return self.sequence_hashes(starts, starts + lengths), sizes_to_bounds(counts)

    def spellings(self) -> pa.LargeBinaryArray:
        return binary_array(
            self.data[~is_space(self.data)], sizes_to_bounds(self.ends - self.starts)
        )

    @cached_property
    def _range_hashes(self) -> RangeHashes:
        return RangeHashes(self.hashes)


class CodePoints:
    """The code `points` of the texts, each padded with a space on both sides, and their `bounds`."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.texts = [
            raw.decode(errors="replace") for raw in as_binary(texts).to_pylist()
        ]
        padded = [f" {text.lower() if fold_case else text} " for text in self.texts]
        self.points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        self.bounds = sizes_to_bounds(np.fromiter(map(len, padded), np.int64))

    def gram_buckets(self, size: int, bits: int) -> np.ndarray:
        """Hash the `size`-gram at each position to `bits` bits, truncating at the end of a text."""
        hashes = (self.points + np.uint32(size << 21)) * _GOLDEN_RATIO_32
        for offset in range(1, size):
            shifted = np.zeros_like(self.points)
            shifted[:-offset] = self.points[offset:]
            tail_lengths = np.minimum(np.diff(self.bounds), offset)
            shifted[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = 0
            hashes ^= hashes >> np.uint32(15)
            hashes += shifted
            hashes *= _GOLDEN_RATIO_32
        return hashes >> np.uint32(32 - bits)
