"""NumPy helpers for segmented flat arrays, where segment i is `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class RangeHashes:
    """Position-independent 64-bit polynomial hashes of ranges of already hashed `values`."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), GOLDEN_GAMMA)),
            out=self._prefixes[1:],
        )
        self._shifts = np.cumprod(np.full(len(values), _GOLDEN_INVERSE))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. The segments must cover `values`."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true within any half-open range. Ranges may overlap."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=size)[:size] for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
