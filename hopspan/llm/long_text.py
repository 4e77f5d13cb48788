"""Compute statistics over a long text in chunks, with the same results as processing it whole."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from hopspan.llm.arrays import RangeHashes
from hopspan.llm.text import CodePoints, TokenizedWords, binary_array, flatten_bytes

CHUNK_BYTES = 1 << 18

# Chunk boundary patterns that avoid splitting a character, a word or a line, respectively.
_CHARACTER = re.compile(rb"[^\x80-\xBF]")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LINE_FEED = re.compile(rb"\n")
# Overlap between character chunks, needed for n-grams and context-sensitive lowercasing.
_OVERLAP_BYTES = 256


class LongText:
    """A view of one text's bytes, which are never copied or decoded all at once."""

    def __init__(self, data: np.ndarray):
        self._data = data

    @classmethod
    def among(cls, texts: pa.Array) -> LongText | None:
        """Return a `LongText` if `texts` is a single text longer than one chunk, else None."""
        if len(texts) == 1 and len(data := flatten_bytes(texts)[0]) > CHUNK_BYTES:
            return cls(data)
        return None

    def chunks(self, boundary: re.Pattern = _CHARACTER) -> Iterator[np.ndarray]:
        return (self._data[start:end] for start, end in self._spans(boundary))

    def has_letter(self) -> bool:
        return any(
            any(map(str.isalpha, _decode_utf8(chunk))) for chunk in self.chunks()
        )

    @cached_property
    def word_count(self) -> int:
        return sum(
            len(TokenizedWords(_to_text_array(chunk))) for chunk in self.chunks(_SPACE)
        )

    def gram_counts(
        self, sizes: Sequence[int], bits: int, fold_case: bool = False
    ) -> np.ndarray:
        """Return a histogram of `CodePoints.gram_buckets` for each n-gram size in `sizes`."""

        def count_chars(start: int, end: int) -> int:
            text = _decode_utf8(self._data[start:end])
            return len(text.lower() if fold_case else text)

        counts = np.zeros((len(sizes), 1 << bits), np.int64)
        for start, end in self._spans(_CHARACTER):
            overlap_start = (
                self._next(_CHARACTER, start - _OVERLAP_BYTES) if start else 0
            )
            overlap_end = self._next(_CHARACTER, end + _OVERLAP_BYTES)
            code_points = CodePoints(
                _to_text_array(self._data[overlap_start:overlap_end]), fold_case
            )
            # Count padding spaces only at the start and end of the text, not at chunk boundaries.
            gram_start = 1 + count_chars(overlap_start, start) if start else 0
            gram_end = -1 - count_chars(end, overlap_end) if end < overlap_end else None
            for row, size in zip(counts, sizes):
                buckets = code_points.gram_buckets(size, bits)[gram_start:gram_end]
                row += np.bincount(buckets, minlength=len(row))
        return counts

    def shingle_counts(self, size: int, bits: int) -> np.ndarray:
        """Return a histogram of the leading `bits` bits of the `TokenizedWords.shingles` hashes."""
        counts = np.zeros(1 << bits, np.int64)
        for hashes in self._windows(max(1, min(size, self.word_count))):
            buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
            counts += np.bincount(buckets, minlength=len(counts))
        return counts

    def words_in_repeats(self, size: int) -> int:
        """Count the words covered by a window of `size` words that occurs more than once."""
        all_hashes = np.empty(max(self.word_count - size + 1, 0), np.uint64)
        offset = 0
        for hashes in self._windows(size):
            all_hashes[offset : offset + len(hashes)] = hashes
            offset += len(hashes)
        all_hashes.sort()

        num_covered, prev_start = 0, -size
        for hashes in self._windows(size):
            order = np.argsort(hashes)
            next_idx = np.searchsorted(all_hashes, hashes[order]) + 1
            is_duplicate = (next_idx < len(all_hashes)) & (
                all_hashes.take(next_idx, mode="clip") == hashes[order]
            )
            starts = np.concatenate([[prev_start], np.sort(order[is_duplicate])])
            num_covered += int(np.minimum(np.diff(starts), size).sum())
            prev_start = starts[-1] - len(hashes)
        return num_covered

    def duplicate_lines(self) -> int:
        """Count the non-blank lines whose 64-bit hash matches that of an earlier line."""
        chunk_hashes = []
        for chunk in self.chunks(_LINE_FEED):
            lines = (
                line
                for line in chunk.tobytes().split(b"\n")
                if line and not line.isspace()
            )
            chunk_hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64)
            )
        hashes = np.concatenate(chunk_hashes)
        hashes.sort()
        return int(np.count_nonzero(hashes[1:] == hashes[:-1]))

    def _windows(self, size: int) -> Iterator[np.ndarray]:
        """Yield the hashes of all sliding windows of `size` words, in order."""
        word_hashes = np.zeros(0, np.uint64)
        for chunk in self.chunks(_SPACE):
            word_hashes = np.concatenate(
                [word_hashes, TokenizedWords(_to_text_array(chunk)).hashes]
            )
            if len(word_hashes) >= size:
                starts = np.arange(len(word_hashes) - size + 1)
                yield RangeHashes(word_hashes).of(starts, starts + size)
                word_hashes = word_hashes[len(starts) :]

    def _spans(self, boundary: re.Pattern) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(self._data):
            end = self._next(boundary, start + CHUNK_BYTES)
            yield start, end
            start = end

    def _next(self, boundary: re.Pattern, offset: int) -> int:
        match = boundary.search(self._data.data, max(offset, 0))
        return match.start() if match else len(self._data)


def _to_text_array(data: np.ndarray) -> pa.Array:
    return binary_array(data, np.array([0, len(data)]))


def _decode_utf8(data: np.ndarray) -> str:
    return data.tobytes().decode(errors="replace")
