"""Word shingle sets, MinHash signatures and exact pairwise Jaccard comparison within a block."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from hopspan.llm.arrays import sizes_to_bounds, mix64, run_bounds, bounds_to_segment_ids
from hopspan.llm.frames import to_struct_array
from hopspan.llm.text import TokenizedWords, slice_by_bytes

NUM_MINHASHES = 128
SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<smallint>, bits bigint"
)

_MULTIPLIERS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MATRIX_CELLS = 1 << 21


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return sorted hashes of each text's distinct `size`-word shingles, ignoring ASCII case."""
    shingle_sets = []
    for row_slice in slice_by_bytes(texts):
        hashes, bounds = TokenizedWords(texts[row_slice], fold_case=True).shingles(size)
        for shingles in np.split(hashes, bounds[1:-1]):
            shingles.sort()
            shingle_sets.append(shingles[run_bounds(shingles)[:-1]])
    return shingle_sets


def sketch(texts: pa.Array, size: int) -> pa.StructArray:
    """Compute a MinHash sketch of each text's shingle set.

    A sketch holds the set size, a 128-bit digest, a signature of `NUM_MINHASHES` values, and the
    packed low bits of the first 64 values (1-bit MinHash).
    """
    shingle_sets = build_shingle_sets(texts, size)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_bounds(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((len(shingle_sets), NUM_MINHASHES), np.uint64)
    min_hashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    signatures = mix64(min_hashes).astype(np.int16)
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signature=pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * NUM_MINHASHES, signatures.ravel()
        ),
        bits=np.packbits(signatures[:, :64] & 1, axis=1).view(np.int64).ravel(),
    )


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs i < j with Jaccard similarity >= `threshold`. Sets must be non-empty."""
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    intersections = _count_intersections(
        np.concatenate(shingle_sets),
        np.repeat(np.arange(len(shingle_sets)), sizes),
        len(shingle_sets),
    )
    unions = sizes[:, None] + sizes - intersections
    return np.nonzero(
        np.triu(
            intersections * threshold.denominator >= unions * threshold.numerator, 1
        )
    )


def _count_intersections(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only off-diagonal entries are valid. Shingles that occur in exactly the same sets, such as
    those from a shared passage, are collapsed into one weighted column.
    """
    order = np.argsort(shingles)
    set_ids = set_ids[order]
    bounds = run_bounds(shingles[order])
    membership_hashes = np.add.reduceat(
        mix64(np.arange(1, num_sets + 1, dtype=np.uint64))[set_ids], bounds[:-1]
    )
    shared_indices = np.flatnonzero(np.diff(bounds) > 1)
    _, first_indices, weights = np.unique(
        membership_hashes[shared_indices], return_index=True, return_counts=True
    )
    columns = np.full(len(membership_hashes), -1)
    columns[shared_indices[first_indices]] = np.arange(len(weights))
    columns = columns[bounds_to_segment_ids(bounds)]
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]

    intersections = np.zeros((num_sets, num_sets))
    chunk_size = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, len(weights), chunk_size):
        chunk_weights = weights[start : start + chunk_size]
        in_chunk = columns // chunk_size == start // chunk_size
        incidence = np.zeros((num_sets, len(chunk_weights)))
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence * chunk_weights) @ incidence.T
    return intersections.astype(np.int64)
