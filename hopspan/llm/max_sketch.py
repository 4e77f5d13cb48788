"""Top-k scoring of a document segment using hashed max-sketches (Bruch et al., 2023).

Each term hashes to two buckets, and a document's sketch stores the maximum term impact per
bucket. The minimum of a term's two buckets is never below its impact, so scoring a query against
the sketch gives an upper bound on the exact score. Documents are scored exactly in descending
order of that bound, until the bound falls below the query's k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hopspan.llm.arrays import sizes_to_bounds, concat_ranges, run_bounds, segment_sums

# Sketches quantize each impact to one byte, rounding up.
_QUANTIZATION_LEVELS = 255
# Approximate number of (term, document) cells looked up per batch.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Postings:
    """The impact of each term in each document of a segment, sorted by document and term."""

    ids: pa.Array
    term_hashes: np.ndarray
    documents: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


@dataclass(frozen=True)
class QueryTerms:
    """Flattened segment-local `terms` and their `weights`; query q starts at `bounds[q]`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class TopKAccumulator:
    """Tracks the top `k` documents for each query across the segments processed so far."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.zeros((num_queries, k), np.int64)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.anonymous = np.zeros((num_queries, k), bool)
        self.rescored = 0

    def consider(
        self, postings: Postings, queries: QueryTerms, sketch_width: int
    ) -> None:
        """Update the top k with a segment's documents, scored in batches that double in size."""
        score_bounds = upper_bounds(postings, queries, sketch_width)
        order = np.argsort(-score_bounds, axis=1)
        posting_keys = postings.documents * len(postings.term_hashes) + postings.terms
        ids = postings.ids.fill_null(0).to_numpy()
        is_null_id = postings.ids.is_null().to_numpy(zero_copy_only=False)

        max_batch_size = max(1, _MAX_MATRIX_CELLS // max(len(queries.terms), 1))
        offset = 0
        batch_size = min(self.scores.shape[1], max_batch_size)
        while offset < len(ids):
            doc_idx = order[:, offset : offset + batch_size]
            # A document whose bound equals the threshold may still win the tie-break on id.
            threshold = np.maximum(self.scores[:, -1:], 1)
            query_idx, col_idx = np.nonzero(
                np.take_along_axis(score_bounds, doc_idx, 1) >= threshold
            )
            if not len(query_idx):
                return
            scores = np.zeros(doc_idx.shape, np.int64)
            scores[query_idx, col_idx] = _compute_exact_scores(
                postings, posting_keys, queries, query_idx, doc_idx[query_idx, col_idx]
            )
            rows = np.unique(query_idx)
            self._admit(
                rows, scores[rows], ids[doc_idx[rows]], is_null_id[doc_idx[rows]]
            )
            self.rescored += len(query_idx)
            offset = offset + batch_size
            batch_size = min(2 * batch_size, max_batch_size)

    def _admit(self, rows: np.ndarray, *candidates: np.ndarray) -> None:
        current = self.scores, self.ids, self.anonymous
        scores, ids, is_null_id = (
            np.hstack([old[rows], new]) for old, new in zip(current, candidates)
        )
        top_k_idx = np.lexsort((ids, is_null_id, -scores))[:, : self.scores.shape[1]]
        for old, merged in zip(current, (scores, ids, is_null_id)):
            old[rows] = np.take_along_axis(merged, top_k_idx, 1)


def upper_bounds(
    postings: Postings, queries: QueryTerms, sketch_width: int
) -> np.ndarray:
    """Return an upper bound on the score of each (query, document) pair."""
    num_docs = len(postings.ids)
    scale = int(postings.impacts.max(initial=0)) // _QUANTIZATION_LEVELS + 1
    quantized = (-(-postings.impacts // scale)).astype(np.uint8)
    term_buckets = (
        postings.term_hashes.view(np.uint32).reshape(-1, 2).T % sketch_width
    ).astype(np.intp)
    sketches = np.zeros(sketch_width * num_docs, np.uint8)
    for buckets in term_buckets:
        np.maximum.at(
            sketches, buckets[postings.terms] * num_docs + postings.documents, quantized
        )
    sketches = sketches.reshape(sketch_width, num_docs)

    score_bounds = np.zeros((len(queries.bounds) - 1, num_docs), np.int64)
    query_idx = np.repeat(np.arange(len(score_bounds)), np.diff(queries.bounds))
    chunk_size = max(1, _MAX_MATRIX_CELLS // num_docs)
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        buckets_a, buckets_b = term_buckets[:, queries.terms[chunk]]
        weighted = (
            np.minimum(sketches[buckets_a], sketches[buckets_b])
            * queries.weights[chunk, None]
        )
        query_starts = run_bounds(query_idx[chunk])[:-1]
        score_bounds[query_idx[chunk][query_starts]] += np.add.reduceat(
            weighted, query_starts
        )
    return score_bounds * scale


def _compute_exact_scores(
    postings: Postings,
    posting_keys: np.ndarray,
    queries: QueryTerms,
    query_idx: np.ndarray,
    doc_idx: np.ndarray,
) -> np.ndarray:
    """Return the exact score of each (query_idx, doc_idx) pair."""
    term_counts = np.diff(queries.bounds)[query_idx]
    term_idx = concat_ranges(queries.bounds[query_idx], term_counts)
    lookup_keys = (
        np.repeat(doc_idx, term_counts) * len(postings.term_hashes)
        + queries.terms[term_idx]
    )
    positions = np.minimum(
        np.searchsorted(posting_keys, lookup_keys), len(posting_keys) - 1
    )
    impacts = np.where(
        posting_keys[positions] == lookup_keys, postings.impacts[positions], 0
    )
    return segment_sums(
        impacts * queries.weights[term_idx], sizes_to_bounds(term_counts)
    )
