"""Text quality filtering: heuristic rules plus logistic regression on hashed word/char n-grams."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.llm.arrays import (
    GOLDEN_GAMMA,
    unique_with_counts,
    range_coverage_mask,
    bounds_to_segment_ids,
    segment_sums,
    sigmoid,
)
from hopspan.llm.frames import (
    broadcast_model,
    apply_sliced_udf,
    to_struct_array,
    with_struct_fields,
)
from hopspan.llm.long_text import CHUNK_BYTES, LongText
from hopspan.llm.text import (
    CodePoints,
    TokenizedWords,
    as_binary,
    is_space,
    slice_by_bytes,
)
from hopspan.llm.training import PlattCalibrator, sample_labelled_texts
from hopspan.plans.checkpoints import checkpoint

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_METRICS_SCHEMA = ", ".join(f"{name} long" for name in METRIC_COLUMNS)

# Word unigrams/bigrams and character unigrams/trigrams each hash into a separate bucket range.
_WORD_GRAMS, _CHARACTER_GRAMS = (1, 2), (1, 3)
_HASH_BITS = 15
_NUM_FEATURES = (len(_WORD_GRAMS) + len(_CHARACTER_GRAMS)) << _HASH_BITS
# One in N labelled texts is held out from training for probability calibration.
_CALIBRATION_DIVISOR = 5
_ROWS_PER_FIT = 2500
_FIT_STEPS = 8000
_SATURATED_MARGIN = 40.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. All are inclusive: a text exactly at a threshold passes."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def failed(self) -> Column:
        """Return a predicate on the metric columns that flags too short or too repetitive texts."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float
    scale: PlattCalibrator = PlattCalibrator()

    def margins(self, texts: pa.Array, words: TokenizedWords | LongText) -> np.ndarray:
        features, values, bounds = _hash_ngram_features(texts, words)
        return self.intercept + segment_sums(
            self.weights[features] * values, bounds, np.float64
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    max_rows: int = 20_000,
) -> QualityModel:
    """Train on up to `max_rows` documents labelled 0 or 1 in `labels` (doc_id, quality).

    A logistic regression is fitted to each partition of the sample and the weights are averaged;
    20% is held out for probability calibration. Texts that fail `rules` are excluded, since the
    model would otherwise penalise good short texts for their small vocabulary. With no negative
    examples the model accepts every text; with only negative examples it rejects every text.
    """
    metrics_col = _apply_text_kernel(
        lambda texts, words: to_struct_array(**_compute_metrics(texts, words)),
        _METRICS_SCHEMA,
    )
    metrics_df = with_struct_fields(
        sample_labelled_texts(docs, labels, "quality", max_rows).frame, metrics_col
    )
    valid_df = metrics_df.where(~rules.failed()).select("text", "label")
    sample = checkpoint(valid_df, positives="count_if(label = 1)")
    if sample.metrics["positives"] in (0, sample.rows):
        all_positive = sample.metrics["positives"] == sample.rows
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            _SATURATED_MARGIN if all_positive else -_SATURATED_MARGIN,
        )

    sample_df = sample.frame.withColumn("draw", F.xxhash64("text"))
    is_holdout = F.col("draw") % _CALIBRATION_DIVISOR == 0
    partition_id = F.pmod(
        F.xxhash64("draw"), F.lit(math.ceil(sample.rows / _ROWS_PER_FIT))
    )
    partitions = (
        sample_df.where(~is_holdout).withColumn("part", partition_id).groupBy("part")
    )
    partition_weights = partitions.applyInArrow(
        _fit_partition, "part bigint, weights array<double>"
    ).toArrow()
    partition_weights = (
        pc.list_flatten(partition_weights.sort_by("part")["weights"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES + 1)
    )
    weights = partition_weights.sum(axis=0) / max(len(partition_weights), 1)
    model = QualityModel(weights[:-1], weights[-1])

    margin_col = _apply_text_kernel(
        lambda texts, words: pa.array(model.margins(texts, words)), "double"
    )
    holdout_table = sample_df.where(is_holdout).select(margin_col, "label").toArrow()
    calibrator = PlattCalibrator.fit(
        *(column.to_numpy() for column in holdout_table.columns)
    )
    return QualityModel(model.weights, model.intercept, calibrator)


def assess_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a keep flag for each full text, without a shuffle.

    Words are split on ASCII whitespace. Adds the following columns:

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in five-word windows that repeat within the text.
    - `quality`: the model's predicted probability.
    - `base_failed`: whether the text is too short or too repetitive.
    - `kept`: whether the text passes both the rules and the probability threshold.

    Null text is treated as empty: its counts are 0 and it fails. Identical texts get identical
    results, and empty input produces empty output. Long texts are processed in chunks, using
    about 20 MB plus 12 bytes per word in addition to the text itself.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(
        texts: pa.Array, words: TokenizedWords | LongText
    ) -> pa.StructArray:
        quality = model_broadcast.value.scale(
            model_broadcast.value.margins(texts, words)
        )
        return to_struct_array(**_compute_metrics(texts, words), quality=quality)

    scored_df = with_struct_fields(
        docs, _apply_text_kernel(score_batch, f"{_METRICS_SCHEMA}, quality double")
    )
    flagged_df = scored_df.withColumn("base_failed", rules.failed())
    meets_threshold = F.col("quality") >= rules.min_probability
    return flagged_df.withColumn("kept", ~F.col("base_failed") & meets_threshold)


def _apply_text_kernel(kernel: Callable[..., pa.Array], result_type: str) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return kernel(texts, _read(texts))

    return apply_sliced_udf(apply, result_type, F.col("text"), size=CHUNK_BYTES)


def _read(texts: pa.Array) -> TokenizedWords | LongText:
    return LongText.among(texts) or TokenizedWords(texts)


def _compute_metrics(
    texts: pa.Array, words: TokenizedWords | LongText
) -> dict[str, np.ndarray]:
    if isinstance(words, LongText):
        char_counts = sum(
            _count_characters(chunk, np.array([0, len(chunk)]))
            for chunk in words.chunks()
        )
        word_counts = [words.word_count]
        dup_line_counts = [words.duplicate_lines()]
        repeat_counts = [words.words_in_repeats(_REPEAT_WINDOW)]
    else:
        char_counts = _count_characters(words.data, words.byte_bounds)
        word_counts = words.counts
        dup_line_counts = np.fromiter(
            map(_count_duplicate_lines, as_binary(texts).to_pylist()), np.int64
        )
        repeat_counts = segment_sums(_repeated_window_mask(words), words.bounds)
    return dict(
        zip(METRIC_COLUMNS, [word_counts, *char_counts, dup_line_counts, repeat_counts])
    )


def _count_characters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return two rows of per-text counts: non-whitespace characters and symbols."""
    is_char_start = (data & 0xC0 != 0x80) & ~is_space(data)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    return np.stack([segment_sums(mask, bounds) for mask in (is_char_start, is_symbol)])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedWords) -> np.ndarray:
    starts = words.windows(_REPEAT_WINDOW)
    keys = words.sequence_hashes(starts, starts + _REPEAT_WINDOW)
    keys += words.rows[starts].astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return range_coverage_mask(
        len(words), repeated_starts, repeated_starts + _REPEAT_WINDOW
    )


def _hash_ngram_features(
    texts: pa.Array, words: TokenizedWords | LongText
) -> tuple[np.ndarray, ...]:
    """Return hashed n-gram features in CSR form, as (feature indices, values, row bounds).

    Each value is the square root of the bucket's relative frequency within its n-gram type, so
    each type has unit L2 norm regardless of text length.
    """
    if isinstance(words, LongText):
        counts = [words.shingle_counts(size, _HASH_BITS) for size in _WORD_GRAMS]
        counts = np.vstack([*counts, words.gram_counts(_CHARACTER_GRAMS, _HASH_BITS)])
        frequencies = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ).ravel()
        features = np.flatnonzero(frequencies).astype(np.int32)
        return features, np.sqrt(frequencies[features]), np.array([0, len(features)])

    row_offsets = np.arange(len(texts) + 1) * _NUM_FEATURES
    row_offsets = row_offsets.astype(np.min_scalar_type(row_offsets[-1]))
    ngram_groups = []
    for size in _WORD_GRAMS:
        hashes, bounds = words.shingles(size)
        ngram_groups.append(
            ((hashes >> np.uint64(64 - _HASH_BITS)).astype(np.uint32), bounds)
        )
    code_points = CodePoints(texts)
    for size in _CHARACTER_GRAMS:
        ngram_groups.append(
            (code_points.gram_buckets(size, _HASH_BITS), code_points.bounds)
        )

    keys = [
        row_offsets[bounds_to_segment_ids(bounds)]
        + buckets
        + np.uint32(group_index << _HASH_BITS)
        for group_index, (buckets, bounds) in enumerate(ngram_groups)
    ]
    unique_keys, counts = unique_with_counts(np.concatenate(keys))
    totals = np.column_stack([np.diff(bounds) for _, bounds in ngram_groups]).ravel()
    values = np.sqrt(counts / totals[unique_keys >> _HASH_BITS])
    return (
        (unique_keys % _NUM_FEATURES).astype(np.int32),
        values,
        np.searchsorted(unique_keys, row_offsets),
    )


def _fit_partition(rows: pa.Table) -> pa.Table:
    """Fit logistic regression by SGD with learning rate decay. The last weight is the intercept."""
    rows = rows.sort_by("draw")
    texts = rows["text"].combine_chunks()
    labels = rows["label"].to_numpy()
    examples = []
    for row_slice in slice_by_bytes(texts, CHUNK_BYTES):
        features, values, bounds = _hash_ngram_features(
            texts[row_slice], _read(texts[row_slice])
        )
        examples += zip(
            np.split(features, bounds[1:-1]), np.split(values, bounds[1:-1])
        )

    weights = np.zeros(_NUM_FEATURES + 1)
    for step in range(_FIT_STEPS):
        (features, values), label = (
            examples[step % len(labels)],
            labels[step % len(labels)],
        )
        active_weights = weights.take(features)
        delta = (1 - step / _FIT_STEPS) * (
            label - sigmoid(active_weights @ values + weights[-1])
        )
        weights[features] = active_weights + delta * values
        weights[-1] += delta
    return pa.table({"part": rows["part"][:1], "weights": [weights]})
