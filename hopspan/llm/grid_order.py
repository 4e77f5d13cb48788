"""Task-local epsilon grid order join (Boehm et al., 2001) of two sorted ranges of vectors.

Unit vectors with cosine similarity of at least t are at most epsilon = sqrt(2 - 2t) apart, and
projecting onto orthonormal axes never increases a distance. Two ranges can therefore be pruned if
their bounding boxes on those axes are more than epsilon apart. Sorting by grid cell keeps the
bounding boxes small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_LEAF_ROWS = 512
# Exceeds the rounding error of a cosine similarity or a squared distance.
_FLOAT_TOLERANCE = 1e-9


def cosine_to_epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two so its norm cannot overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the columns of `axes`, truncating or zero-padding if dimensions differ."""
    num_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :num_dims] @ axes[:num_dims]


class SortedVectors:
    """Vectors of equal dimension sorted in grid order, joined by `range` of row indices."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float):
        self._vectors = vectors
        self._units = normalize_vectors(vectors)
        self._points = project(self._units, axes).T.copy()
        self._threshold = threshold
        self._rough = self._units.astype(np.float32)
        # Lower the prefilter threshold by more than the float32 error to avoid false negatives.
        self._rough_threshold = (
            threshold - (vectors.shape[1] + 4) * np.finfo(np.float32).eps
        )
        self._boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}

    def join(
        self, left: range, right: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield linked row pairs i < j, with i in `left` and j in `right`, in bounded-size chunks."""
        if not left or not right or left[0] >= right[-1] or self._apart(left, right):
            return
        if len(left) > max(len(right), _LEAF_ROWS):
            yield from self.join(left[: len(left) // 2], right)
            yield from self.join(left[len(left) // 2 :], right)
        elif len(right) > _LEAF_ROWS:
            yield from self.join(left, right[: len(right) // 2])
            yield from self.join(left, right[len(right) // 2 :])
        elif len((links := self._compare(left, right))[0]):
            yield links

    def _apart(self, left: range, right: range) -> bool:
        (left_low, left_high), (right_low, right_high) = self._box(left), self._box(
            right
        )
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        return gaps @ gaps > cosine_to_epsilon(self._threshold) ** 2

    def _box(self, row_range: range) -> tuple[np.ndarray, np.ndarray]:
        if row_range not in self._boxes:
            points = self._points[:, row_range.start : row_range.stop]
            self._boxes[row_range] = points.min(axis=1), points.max(axis=1)
        return self._boxes[row_range]

    def _compare(self, left: range, right: range) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter two leaf ranges in float32, then verify the candidate pairs in float64."""
        approx_cosines = (
            self._rough[left.start : left.stop]
            @ self._rough[right.start : right.stop].T
        )
        columns = np.flatnonzero(approx_cosines.max(axis=0) >= self._rough_threshold)
        rows = np.flatnonzero(
            (approx_cosines[:, columns] >= self._rough_threshold).any(axis=1)
        )
        rows = left.start + rows
        columns = right.start + columns

        cosines = self._units[rows] @ self._units[columns].T
        candidates = np.nonzero(cosines >= self._threshold - _FLOAT_TOLERANCE)
        cosines = cosines[candidates]
        i = rows[candidates[0]]
        j = columns[candidates[1]]
        # Normalization adds rounding error, so recompute borderline cosines from the original vectors.
        for pair in np.flatnonzero(
            (cosines < self._threshold + _FLOAT_TOLERANCE) & (i < j)
        ):
            a, b = rescale_vectors(self._vectors[[i[pair], j[pair]]])
            cosines[pair] = a @ b / math.sqrt((a @ a) * (b @ b))
        is_linked = (cosines >= self._threshold) & (i < j)
        return i[is_linked], j[is_linked]
