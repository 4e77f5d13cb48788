"""Token ids packed into binary values, four little-endian bytes per id, and cached per word.

Most tokenizers split at the start of a whitespace run and at punctuation that follows a letter.
A text's ids are therefore the concatenated ids of the *words* between those boundaries. Words
repeat, so most can be served from a cache without calling the tokenizer.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopspan.llm.text import binary_array, flatten_bytes, hash_bytes, is_space

ID_BYTES = 4
SLICE_BYTES = 1 << 21

BatchEncoder = Callable[[list[bytes]], list[bytes]]

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_IS_POSSIBLE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_TRAILING_PUNCTUATION = b".,:;!?"
_CACHE_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCache:
    """A size-bounded, per-worker cache that maps words to their packed token ids."""

    def __init__(self) -> None:
        self._clear()

    def encode_texts(
        self, texts: pa.Array, encode_batch: BatchEncoder
    ) -> pa.LargeBinaryArray:
        """Return the packed ids of each text, calling `encode_batch` for the uncached words."""
        cache_arrays = self._hashes, self._entries, self._words, self._ids
        if sum(array.nbytes for array in cache_arrays) > _CACHE_BYTES:
            self._clear()
        # The cache is copied as it grows, and Arrow would otherwise retain the old copies' memory.
        pa.default_memory_pool().release_unused()
        data, bounds = flatten_bytes(texts)
        split_points = _find_word_boundaries(data, bounds)
        words = binary_array(data, split_points).dictionary_encode()
        dictionary_ids = self._look_up(words.dictionary, encode_batch)
        ids, word_bounds = flatten_bytes(dictionary_ids.take(words.indices))
        return binary_array(ids, word_bounds[np.searchsorted(split_points, bounds)])

    def _look_up(
        self, distinct_words: pa.Array, encode_batch: BatchEncoder
    ) -> pa.LargeBinaryArray:
        data, bounds = flatten_bytes(distinct_words)
        hashes = hash_bytes(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order], "right") - 1
        entries = np.empty(len(order), np.int32)
        entries[order] = self._entries[positions]

        # The hash lookup only finds a candidate. Compare words to detect misses and collisions.
        is_mismatch = pc.not_equal(self._words.take(entries), distinct_words)
        is_miss = is_mismatch.to_numpy(zero_copy_only=False)[order]
        misses = order[is_miss]
        positions = positions[is_miss] + 1
        new_words = distinct_words.take(misses)
        new_ids = pa.array(encode_batch(new_words.to_pylist()), pa.large_binary())
        entries[misses] = len(self._ids) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._entries = np.insert(self._entries, positions, entries[misses])
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(entries)

    def _clear(self) -> None:
        # Hashes stay sorted. The first is a sentinel for the empty word that bounds every search.
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of all text boundaries and guaranteed word boundaries."""
    space_mask = is_space(data)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    may_follow_space = (data[space_starts - 1] >= 0x80) & _IS_POSSIBLE_SPACE_BYTE[
        data[space_starts - 2]
    ]
    punct_offsets = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:] == char for char in _TRAILING_PUNCTUATION])
        )
        + 1
    )
    follows_letter = (data[punct_offsets - 1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~may_follow_space]] = is_boundary[
        punct_offsets[follows_letter]
    ] = is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
