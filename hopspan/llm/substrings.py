"""Exact substring deduplication: use recompression to remove passages repeated in the corpus.

Identical word windows have the same *core*: the highest-level symbol that recompression produces
inside them. Two corpus-wide aggregations then identify the duplicate windows:

1. Count cores. If a core occurs once, all its windows are unique. If it repeats and always has the
   same surrounding words, all its windows are confirmed duplicates.
2. Count the remaining unconfirmed windows, mostly at the edges of repeats, by fingerprint.

Both use partial aggregation before the shuffle, so even a passage shared by a third of all texts
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.arrays import (
    sizes_to_bounds,
    range_coverage_mask,
    run_bounds,
    segment_sums,
)
from hopspan.llm.frames import (
    checkpoint_and_free_shuffle,
    skew_join_groups,
    apply_sliced_udf,
    unused_column_names,
    to_struct_array,
    with_struct_fields,
)
from hopspan.llm.recompression import find_window_cores
from hopspan.llm.text import TokenizedWords, binary_array, slice_by_bytes
from hopspan.plans.checkpoints import checkpoint_table
from hopspan.schemas import require_integer

DEFAULT_WINDOW = 35

_SLICE_BYTES = 1 << 19


def remove_repeated_passages(
    docs: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Remove repeated passages, adding `n_words`, `n_removed` and `kept_text`.

    `docs` must have `doc_id` and `text` columns. Words are split on ASCII whitespace. A word is
    removed if it belongs to a sequence of `window` words that also occurs at another position, in
    the same text or a different one. All occurrences are removed, and matching uses the original
    input. Retained words keep their trailing whitespace, so a text with no removals is unchanged.

    Null text has no words and stays null, and texts shorter than `window` words are unchanged.
    Duplicate rows count as repeats. IDs may be null or non-unique. Empty input produces empty
    output. Passages are compared using hashes of at least 96 bits.
    """
    require_integer("window", window, 1)
    key_col, spans_col, singles_col = unused_column_names(
        docs, "key", "spans", "singles"
    )
    keyed_df = docs.withColumn(key_col, F.xxhash64("doc_id", "text"))
    texts = keyed_df.select("text", F.col(key_col).alias("key"))

    candidates_df = _find_candidate_spans(texts, window)
    joined_df = keyed_df.join(candidates_df.toDF(key_col, spans_col), key_col, "left")
    joined_df = joined_df.join(
        _find_unique_windows(texts, candidates_df, window).toDF(key_col, singles_col),
        key_col,
        "left",
    )
    result_struct = apply_sliced_udf(
        partial(_remove_duplicate_windows, window),
        "n_words bigint, n_removed bigint, kept_text string",
        *map(F.col, ("text", spans_col, singles_col)),
    )
    return with_struct_fields(joined_df, result_struct).drop(
        key_col, spans_col, singles_col
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return (key, spans) with the candidate duplicate spans of each text.

    A span covers `size` consecutive windows starting at `first`. `proven` is true for confirmed
    duplicates and false for spans that still need a fingerprint check.
    """
    schema = "core bigint, around bigint, key bigint, first int, size int"
    cores_checkpoint = checkpoint_table(
        _map_slices(texts, partial(_extract_cores, window), schema)
    )
    cores_df = cores_checkpoint.frame.where("core <> 0")
    counts_df = group_and_aggregate(
        cores_df, "core", count="count(1)", proven="min(around) = max(around)"
    )
    candidates_df = skew_join_groups(cores_df, counts_df.where("count > 1"), "core")
    no_core_df = cores_checkpoint.frame.where("core = 0").withColumn(
        "proven", F.lit(False)
    )
    spans = candidates_df.unionByName(no_core_df, allowMissingColumns=True)
    spans = checkpoint_and_free_shuffle(
        group_and_aggregate(
            spans, "key", spans="collect_set(struct(first, size, proven))"
        )
    )
    cores_checkpoint.release()
    return spans


def _find_unique_windows(
    texts: DataFrame, candidates_df: DataFrame, window: int
) -> DataFrame:
    """Return (key, singles): start offsets of windows that occur only once in unconfirmed spans."""
    unconfirmed_spans_df = candidates_df.selectExpr(
        "key", "filter(spans, span -> NOT span.proven) AS spans"
    )
    unconfirmed_texts_df = texts.join(
        unconfirmed_spans_df.where("size(spans) > 0"), "key"
    ).select("text", "key", "spans")
    schema = "fingerprint bigint, check int, key bigint, first int"
    windows_df = _map_slices(
        unconfirmed_texts_df, partial(_fingerprint_windows, window), schema
    )
    counts_df = group_and_aggregate(
        windows_df,
        "fingerprint",
        "check",
        count="count(1)",
        key="min(key)",
        first="min(first)",
    )
    return checkpoint_and_free_shuffle(
        group_and_aggregate(
            counts_df.where("count = 1"), "key", singles="collect_list(first)"
        )
    )


def _map_slices(
    texts: DataFrame, kernel: Callable[..., dict], schema: str
) -> DataFrame:
    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(kernel(*batch[row_slice].columns))

    return texts.mapInArrow(apply_in_slices, schema)


def _extract_cores(
    window: int, texts: pa.Array, keys: pa.Array
) -> dict[str, np.ndarray]:
    """Return each core with its span of windows and a hash of their words. 0 means no core."""
    words = TokenizedWords(texts)
    starts = words.windows(window)
    symbol_names, core_ids = find_window_cores(words, window)
    # Group windows without a core into contiguous runs, with IDs beyond the symbol index range.
    core_ids, no_core_mask = core_ids[starts], core_ids[starts] < 0
    core_ids[no_core_mask] = len(symbol_names) + np.cumsum(
        np.diff(starts[no_core_mask], prepend=-1) > 1
    )
    core_ids[no_core_mask] += words.rows[starts[no_core_mask]]

    order = np.argsort(core_ids, kind="stable")
    bounds = run_bounds(core_ids[order])
    first_starts = starts[order[bounds[:-1]]]
    last_starts = starts[order[bounds[1:] - 1]]
    return {
        "core": np.append(symbol_names.view(np.int64), 0).take(
            core_ids[order[bounds[:-1]]], mode="clip"
        ),
        "around": words.sequence_hashes(first_starts, last_starts + window).view(
            np.int64
        ),
        **_locate_words(words, keys, first_starts),
        "size": (last_starts + 1 - first_starts).astype(np.int32),
    }


def _fingerprint_windows(
    window: int, texts: pa.Array, keys: pa.Array, spans: pa.Array
) -> dict[str, np.ndarray]:
    words = TokenizedWords(texts)
    starts = _window_starts_in_spans(words, spans, window)
    prefix_sums = sizes_to_bounds(words.hashes.view(np.int64) >> 32)
    return {
        "fingerprint": words.sequence_hashes(starts, starts + window).view(np.int64),
        "check": (prefix_sums[starts + window] - prefix_sums[starts]).astype(np.int32),
        **_locate_words(words, keys, starts),
    }


def _remove_duplicate_windows(
    window: int, texts: pa.Array, spans: pa.Array, singles: pa.Array
) -> pa.StructArray:
    """Remove the words of candidate windows that are confirmed duplicates or not in `singles`."""
    words = TokenizedWords(texts)
    unique_starts = _text_starts(words, singles) + singles.flatten().to_numpy()
    # An unconfirmed span may contain a confirmed one, whose other occurrences were not counted.
    span_starts, span_ends, is_confirmed = _span_ranges(words, spans)
    unique_starts = unique_starts[
        ~range_coverage_mask(
            len(words), span_starts[is_confirmed], span_ends[is_confirmed]
        )[unique_starts]
    ]
    duplicate_starts = np.setdiff1d(
        _window_starts_in_spans(words, spans, window), unique_starts, assume_unique=True
    )
    removed_mask = range_coverage_mask(
        len(words), duplicate_starts, duplicate_starts + window
    )

    # Split each text's bytes into segments: leading whitespace, each word with its trailing
    # whitespace, and the line feed appended by `TokenizedWords`.
    line_feeds = words.byte_bounds[1:] - 1
    segment_bounds = np.sort(
        np.concatenate([words.starts, line_feeds, words.byte_bounds])
    )
    keep_segments = np.ones(len(segment_bounds) - 1, bool)
    keep_segments[
        np.searchsorted(
            segment_bounds, np.append(words.starts[removed_mask], line_feeds), "right"
        )
        - 1
    ] = False
    keep_bytes = np.repeat(keep_segments, np.diff(segment_bounds))
    kept_text = binary_array(
        words.data[keep_bytes],
        sizes_to_bounds(segment_sums(keep_bytes, words.byte_bounds)),
    )
    kept_text = kept_text.cast(pa.binary()).view(pa.string())
    return to_struct_array(
        n_words=words.counts,
        n_removed=segment_sums(removed_mask, words.bounds),
        kept_text=pc.if_else(texts.is_valid(), kept_text, None),
    )


def _locate_words(
    words: TokenizedWords, keys: pa.Array, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map batch-level word indices to their text's `key` and the offset within it (`first`)."""
    rows = words.rows[word_indices]
    return {
        "key": keys.to_numpy()[rows],
        "first": (word_indices - words.bounds[rows]).astype(np.int32),
    }


def _text_starts(words: TokenizedWords, list_array: pa.Array) -> np.ndarray:
    """Return the index of each text's first word, repeated once per element of that text's list."""
    return np.repeat(
        words.bounds[:-1], pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def _span_ranges(
    words: TokenizedWords, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's half-open range of batch-level window starts and its `proven` flag."""
    starts, sizes, is_confirmed = map(np.asarray, spans.flatten().flatten())
    starts = starts + _text_starts(words, spans)
    return starts, starts + sizes, is_confirmed


def _window_starts_in_spans(
    words: TokenizedWords, spans: pa.Array, window: int
) -> np.ndarray:
    """Return the distinct start indices of all windows in `spans`."""
    span_starts, span_ends, _ = _span_ranges(words, spans)
    starts = words.windows(window)
    return starts[range_coverage_mask(len(words), span_starts, span_ends)[starts]]
