"""Embed points so that their Euclidean distances to a few anchors match target distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

_REFINEMENT_STEPS = 60
# Maximum number of (point, anchor) pairs processed at a time.
_MAX_MATRIX_CELLS = 1 << 16
_ZERO_WEIGHT_DISTANCE = 1e9


def compute_anchor_positions(
    distances: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute the anchor positions from their pairwise distance matrix."""
    positions = np.random.default_rng(seed).normal(size=(len(distances), dimensions))
    for _ in range(20 * _REFINEMENT_STEPS):
        positions = _refine_positions(positions, positions, distances)
    return positions


def place(
    batches: Iterator[pa.RecordBatch], anchors: np.ndarray, loose: bool = False
) -> Iterator[pa.RecordBatch]:
    """Map batches of (id, anchors_reached, distances, start) to (id, anchors_reached, coordinates).

    If `loose`, a point that is itself an anchor is not constrained to that anchor's position.
    """
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(anchors))
    for chunk in (
        batch.slice(i, chunk_size)
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        distances = chunk["distances"].flatten().to_numpy().reshape(-1, len(anchors))
        initial_offsets = (
            chunk["start"].flatten().to_numpy().reshape(-1, anchors.shape[1])
        )
        positions = anchors[distances.argmin(axis=1)] + initial_offsets
        if loose:
            distances = np.where(distances == 0, _ZERO_WEIGHT_DISTANCE, distances)
        for _ in range(_REFINEMENT_STEPS):
            positions = _refine_positions(positions, anchors, distances)
        coordinates = pa.FixedSizeListArray.from_arrays(
            positions.ravel(), anchors.shape[1]
        )
        yield chunk.select(["id", "anchors_reached"]).append_column(
            "coordinates", coordinates.cast(pa.list_(pa.float64()))
        )


def _refine_positions(
    positions: np.ndarray, anchors: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Run one step of stress majorization, weighting nearby anchors most heavily."""
    weights = 1 / np.maximum(distances, 0.25) ** 2
    squared_norms = (positions**2).sum(axis=1)[:, None] + (anchors**2).sum(axis=1)
    embedded_distances = np.sqrt(
        np.maximum(squared_norms - 2 * positions @ anchors.T, 1e-9)
    )
    repulsion = weights * distances / embedded_distances
    weighted_sum = (weights - repulsion) @ anchors + positions * repulsion.sum(
        axis=1, keepdims=True
    )
    return weighted_sum / weights.sum(axis=1, keepdims=True)
