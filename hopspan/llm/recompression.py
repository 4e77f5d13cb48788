"""Recompression (Jeż, 2015) of word sequences by alternating run and pair compression.

A symbol's name is a hash of the symbols it replaces. Hashing that name with the round number
determines whether the symbol can be the left or right half of a pair. All tasks therefore produce
the same names without a shared dictionary, and identical passages parse identically except near
their boundaries.

Each symbol records its *context*: the range of words that determined it. Any other occurrence of
those words produces the same symbol at the same relative offset.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from hopspan.llm.arrays import GOLDEN_GAMMA, mix64
from hopspan.llm.text import TokenizedWords

_RUN_HASH_SALT = np.uint64(0x52554E)
# Shorter symbols repeat by chance, so they would prune few windows.
_MIN_CORE_WORDS = 4


class Symbols(NamedTuple):
    """Parallel arrays holding each symbol's name (hash), word range and context range."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def find_window_cores(
    words: TokenizedWords, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate symbol names and, per window start, the index of its *core* (-1 if none).

    The core is the longest symbol whose context fits in the window, with ties going to the last
    one. It depends only on the window's words, so identical windows have the same core name.
    """
    candidates = _recompress(words, window)
    lengths = (candidates.ends - candidates.starts).astype(np.int64)
    candidates = candidates.take(np.argsort(lengths * len(words) + candidates.starts))
    range_starts = np.maximum(candidates.context_ends - window, 0)
    range_ends = candidates.context_starts + 1

    # Range-max updates via a reverse sparse table: the windows containing a context are covered by
    # two overlapping power-of-two blocks. Write ranks to the largest blocks first, then push them
    # down to both halves at each level.
    max_ranks = np.zeros(len(words), np.int32)
    for block_size in (1 << power for power in reversed(range(window.bit_length()))):
        max_ranks[block_size:] = np.maximum(
            max_ranks[block_size:], max_ranks[:-block_size]
        )
        indices = np.flatnonzero((range_ends - range_starts) // block_size == 1)
        ranks = (indices + 1).astype(np.int32)
        np.maximum.at(max_ranks, range_starts[indices], ranks)
        np.maximum.at(max_ranks, range_ends[indices] - block_size, ranks)
    return candidates.names, max_ranks.astype(np.int64) - 1


def _recompress(words: TokenizedWords, window: int) -> Symbols:
    """Run compression rounds until no context fits in `window`, and return the candidate cores.

    Symbols never cross text boundaries. A context does when its symbol depends on the boundary.
    """
    empty = np.zeros(0, np.int32)
    level = _SymbolLevel(words)
    candidates = [Symbols(words.hashes[:0], empty, empty, empty, empty)]
    for round_number in itertools.count(1):
        if not level.has_context_within(window):
            return Symbols(*map(np.concatenate, zip(*candidates)))
        for new_symbols in (level.name_runs(), level.name_pairs(round_number)):
            fits_window = (
                new_symbols.context_ends - new_symbols.context_starts <= window
            )
            meets_min_length = new_symbols.ends - new_symbols.starts >= _MIN_CORE_WORDS
            candidates.append(
                new_symbols.take(np.flatnonzero(fits_window & meets_min_length))
            )


class _SymbolLevel:
    """The symbol sequence for all texts in a batch at the current compression level."""

    def __init__(self, words: TokenizedWords):
        self.names = words.hashes
        self._bounds = np.arange(len(words) + 1, dtype=np.int32)
        self._context_starts, self._context_ends = self._bounds[:-1], self._bounds[1:]
        # True where a symbol has a predecessor in the same text.
        self._follows = np.ones(len(words), bool)
        self._follows[words.bounds[:-1][words.counts > 0]] = False

    def has_context_within(self, size: int) -> bool:
        return bool((self._context_ends - self._context_starts <= size).any())

    def name_runs(self) -> Symbols:
        """Merge each run of identical symbols. Run boundaries depend on both neighbours."""
        merge_mask = self._follows.copy()
        merge_mask[1:] &= self.names[1:] == self.names[:-1]
        self._context_starts, self._context_ends = self._neighbours_contexts()
        merged_indices, _, run_lengths = self._join(merge_mask)
        self.names[merged_indices] = mix64(
            mix64(self.names[merged_indices] ^ _RUN_HASH_SALT)
            + run_lengths.astype(np.uint64)
        )
        return self._symbols(merged_indices)

    def name_pairs(self, round_number: int) -> Symbols:
        """Merge adjacent (left, right) pairs. Each context grows only toward the partner's side."""
        names = self.names
        is_left = (
            (names + np.uint64(round_number)) * GOLDEN_GAMMA ^ names
        ) * GOLDEN_GAMMA >= np.uint64(1 << 63)
        merge_mask = self._follows & ~is_left
        merge_mask[1:] &= is_left[:-1]
        prev_starts, next_ends = self._neighbours_contexts()
        self._context_starts = prev_starts + is_left * (
            self._context_starts - prev_starts
        )
        self._context_ends = self._context_ends + is_left * (
            next_ends - self._context_ends
        )
        merged_indices, left_indices, _ = self._join(merge_mask)
        self.names[merged_indices] = mix64(
            names[left_indices] * GOLDEN_GAMMA + names[left_indices + 1]
        )
        return self._symbols(merged_indices)

    def _neighbours_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous symbol's context start and the next symbol's context end."""
        starts = np.append(self._context_starts[0] - 1, self._context_starts[:-1])
        return starts, np.append(self._context_ends[1:], self._context_ends[-1] + 1)

    def _join(
        self, merge_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each symbol flagged in `merge_mask` into its predecessor.

        Returns each merged symbol's new index, its first child's old index and its child count.
        """
        group_bounds = np.flatnonzero(np.append(~merge_mask, True))
        group_starts = group_bounds[:-1]
        group_sizes = np.diff(group_bounds)
        self.names, self._follows = (
            self.names[group_starts],
            self._follows[group_starts],
        )
        self._context_starts = self._context_starts[group_starts]
        self._context_ends = self._context_ends[group_bounds[1:] - 1]
        self._bounds = self._bounds[group_bounds]
        merged_indices = np.flatnonzero(group_sizes > 1)
        return merged_indices, group_starts[merged_indices], group_sizes[merged_indices]

    def _symbols(self, indices: np.ndarray) -> Symbols:
        contexts = self._context_starts[indices], self._context_ends[indices]
        return Symbols(
            self.names[indices],
            self._bounds[indices],
            self._bounds[indices + 1],
            *contexts,
        )
