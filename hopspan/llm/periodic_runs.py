"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Such runs come from looping text generators, scraped menus and padding. They are detected exactly,
for any period length, on a Re-Pair grammar of the word ids, and collapsed to their first period.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    run_bounds,
    segment_sums,
)
from hopspan.llm.frames import apply_sliced_udf, to_struct_array, with_struct_fields
from hopspan.llm.grammar import MIN_SUPPORTED_REPEATS, find_runs
from hopspan.llm.text import TokenizedWords, binary_array
from hopspan.schemas import require_integer

_RESULT_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
             n_dropped bigint, collapsed_text string"""
_SLICE_BYTES = 1 << 21
_PAIRS_PER_CHUNK = 1 << 16


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = MIN_SUPPORTED_REPEATS
) -> DataFrame:
    """Find and collapse the periodic runs in each full text, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of at least
    `min_words` words that repeats its smallest period at least `min_repeats` times. Runs with
    different periods may overlap.

    Adds `n_words`; `runs`, as (start, length, period) sorted by start and period; `n_dropped`, the
    number of words that fall after the first period of any run; and `collapsed_text`, with those
    words and their preceding whitespace removed.

    A null text has no words and stays null, and a text without runs is unchanged. Identical texts
    get identical results, and empty input gives empty output. Each text is held fully in memory,
    at 90 to 130 bytes per word regardless of how repetitive it is.
    """
    require_integer("min_words", min_words, 1)
    require_integer("min_repeats", min_repeats, MIN_SUPPORTED_REPEATS)
    kernel = partial(_collapse_runs, min_words=min_words, min_repeats=min_repeats)
    return with_struct_fields(
        docs, apply_sliced_udf(kernel, _RESULT_SCHEMA, F.col("text"), size=_SLICE_BYTES)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length / period (first on ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    words = TokenizedWords(texts)
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    positions, joins_next = _find_candidate_spans(
        word_ids, words.counts, min_words, min_repeats
    )
    detected_runs = find_runs(word_ids[positions], joins_next, min_words, min_repeats)

    starts = positions[detected_runs.starts]
    lengths = detected_runs.ends - detected_runs.starts
    relative_starts = (
        starts - words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
    )
    runs = to_struct_array(
        start=relative_starts, length=lengths, period=detected_runs.periods
    )
    drop_mask = _compact_coverage_mask(
        len(words), starts + detected_runs.periods, starts + lengths
    )
    return to_struct_array(
        n_words=words.counts,
        runs=pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
        n_dropped=segment_sums(drop_mask, words.bounds),
        collapsed_text=pc.if_else(
            texts.is_valid(), _drop_words(words, drop_mask), None
        ),
    )


def _find_candidate_spans(
    word_ids: np.ndarray, word_counts: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of words that may be in a run, and whether each joins the next.

    Each bigram in a run recurs in every period, so no run crosses a bigram that is rare in its
    text. Hash collisions only make the candidate spans longer.
    """
    row_idx = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)
    buckets = _hash_adjacent_pairs(word_ids, row_idx)
    bucket_counts = np.zeros(int(buckets.max(initial=0)) + 1, np.int32)
    np.add.at(bucket_counts, buckets, np.int32(1))
    joins_next = np.zeros(len(word_ids), bool)
    joins_next[:-1] = (bucket_counts >= min_repeats - 1)[buckets] & (
        row_idx[:-1] == row_idx[1:]
    )

    bounds = run_bounds(joins_next)
    is_candidate = joins_next[bounds[:-1]] & (np.diff(bounds) + 1 >= min_words)
    positions = np.flatnonzero(
        _compact_coverage_mask(
            len(word_ids), bounds[:-1][is_candidate], bounds[1:][is_candidate] + 1
        )
    )
    return positions.astype(np.int32), joins_next[positions[:-1]]


def _hash_adjacent_pairs(word_ids: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Hash each bigram and its row index into a table with two to four buckets per word."""
    buckets = np.empty(max(len(word_ids) - 1, 0), np.int32)
    for start in range(0, len(buckets), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK + 1)
        keys = mix64(
            word_ids[chunk].astype(np.uint64)
            + row_idx[chunk].astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes = mix64(keys[:-1] + keys[1:] * GOLDEN_GAMMA)
        buckets[start : start + len(hashes)] = hashes >> np.uint64(
            63 - len(word_ids).bit_length()
        )
    return buckets


def _compact_coverage_mask(
    size: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Mark which of `size` words fall in any of a few half-open ranges, at one byte per word."""
    endpoints = np.concatenate([starts, ends])
    order = np.argsort(endpoints)
    is_inside = np.cumsum(np.where(order < len(starts), 1, -1)) > 0
    return np.repeat(
        np.append(False, is_inside), np.diff(endpoints[order], prepend=0, append=size)
    )


def _drop_words(words: TokenizedWords, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words marked in `drop_mask`, which must not include a text's first word."""
    boundaries = words.ends[np.flatnonzero(np.diff(drop_mask, append=False))]
    span_sizes = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(span_sizes)) % 2 == 0, span_sizes)
    keep_mask[words.byte_bounds[1:] - 1] = False
    texts = binary_array(
        words.data[keep_mask],
        sizes_to_bounds(segment_sums(keep_mask, words.byte_bounds)),
    )
    return texts.cast(pa.binary()).view(pa.string())
