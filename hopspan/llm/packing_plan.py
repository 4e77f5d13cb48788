"""Bin packing on a length histogram: pair the large items, then best-fit the small ones.

Items of equal length are interchangeable, as are bins with equal free space. The plan therefore
assigns whole ranges at once, and its size depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns `items` equal-length items, `per_bin` each, to consecutive bins from `first_bin`.

    Items are indexed from 0 by ascending length. The first item in each bin starts at `offset`.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place `histogram[length]` items of each length into bins numbered from 0."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    planner = _PackingPlanner(histogram, capacity)
    lengths = sorted(length for length, count in histogram.items() if count)
    planner.match([length for length in lengths if 3 * length > capacity])
    for length in reversed(lengths):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._waiting = dict(histogram)
        self._open: list[_BinRange] = []
        self._bin_count = 0
        self._item_ends, total = {}, 0
        for length in sorted(histogram):
            self._item_ends[length] = total = total + histogram[length]

    def match(self, lengths: list[int]) -> None:
        """Pair the longest unplaced item with the longest one that fits, until all are placed.

        `lengths` must be ascending and exceed a third of the capacity, so no bin can hold three.
        """
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(lengths, self._capacity - longest)
            if num_fitting == len(lengths) and self._waiting[longest] == 1:
                num_fitting -= 1
            item_lengths = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            bins = self._new_bins(
                min(self._waiting[n] // item_lengths.count(n) for n in item_lengths)
            )
            for length in item_lengths:
                bins = self._put(length, bins, 1)
                if not self._waiting[length]:
                    lengths.remove(length)
            insort(self._open, bins)

    def best_fit(self, length: int) -> None:
        """Put each unplaced item of `length` into the bin with the least free space that fits."""
        while remaining := self._waiting[length]:
            best_fit_idx = bisect_left(self._open, (length,))
            if best_fit_idx < len(self._open):
                bins = self._open.pop(best_fit_idx)
            else:
                bins = self._new_bins(max(1, remaining // (self._capacity // length)))
            # A bin remains the best fit as long as it can hold another item of this length.
            per_bin = min(bins.gap // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            insort(
                self._open, self._put(length, bins._replace(count=bins_used), per_bin)
            )
            if bins_used < bins.count:
                insort(
                    self._open,
                    _BinRange(bins.gap, bins.first + bins_used, bins.count - bins_used),
                )

    def _new_bins(self, count: int) -> _BinRange:
        self._bin_count += count
        return _BinRange(self._capacity, self._bin_count - count, count)

    def _put(self, length: int, bins: _BinRange, per_bin: int) -> _BinRange:
        first_item = self._item_ends[length] - self._waiting[length]
        num_items = bins.count * per_bin
        offset = self._capacity - bins.gap
        self.placements.append(
            Placement(length, first_item, num_items, bins.first, per_bin, offset)
        )
        self._waiting[length] -= num_items
        return bins._replace(gap=bins.gap - length * per_bin)
