"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.llm.arrays import range_coverage_mask, segment_sums
from hopspan.llm.boosting import BoostedTrees
from hopspan.llm.frames import broadcast_model, apply_sliced_udf, to_struct_array
from hopspan.llm.lexicon import (
    NUM_FOLDS,
    INSULTS,
    SECOND_PERSON,
    SLICE_BYTES,
    Lexicon,
    Vocabulary,
    assign_folds,
    learn_lexicons,
)
from hopspan.llm.text import TokenizedWords
from hopspan.llm.training import IsotonicCalibrator, sample_labelled_texts

# An abusive word targets the reader if a second-person pronoun is within this many words.
_CONTEXT_WINDOW_WORDS = 4
# Learned terms with at least this weight are treated like words from the fixed insult list.
_STRONG_WEIGHT_THRESHOLD = 0.6
_TOP_K_WORDS = 3
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, one tree ensemble per fold, and a calibrator for their mean margin."""

    lexicon: Lexicon
    forests: tuple[BoostedTrees, ...]
    scale: IsotonicCalibrator

    @classmethod
    def constant(cls, score: float) -> ToxicityModel:
        empty_lexicon = Lexicon(np.zeros(0, np.int64), np.zeros(0))
        return cls(
            empty_lexicon, (), IsotonicCalibrator(np.zeros(1), np.full(1, score))
        )

    def score(self, texts: pa.Array) -> pa.Array:
        features = dense_features(texts, self.lexicon)
        margins = np.zeros(len(texts))
        for forest in self.forests:
            margins += forest.margins(features) / len(self.forests)
        return pa.array(self.scale(margins))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> ToxicityModel:
    """Train on at most `max_rows` documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Lexicon counts and features are computed in Spark. One tree ensemble is fitted per fold, and
    the calibrator is fitted on the out-of-fold margins. With no usable labels every text scores
    0. If the labels contain only one class, every text scores that class's value.
    """
    docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sample = sample_labelled_texts(docs, labels, "toxic", max_rows)
    if sample.metrics["positives"] in (0, sample.rows):
        return ToxicityModel.constant(float(sample.metrics["positives"] > 0))

    lexicon, fold_lexicons = learn_lexicons(sample)
    features_col = apply_sliced_udf(
        lambda texts: _out_of_fold_features(texts, fold_lexicons),
        "fold bigint, features array<double>",
        F.col("text"),
        size=NUM_FOLDS * SLICE_BYTES,
    )
    rows = sample.frame.select(
        F.xxhash64("text").alias("key"), "label", features_col.alias("row")
    )
    rows = rows.select("key", "label", "row.*").toArrow().sort_by("key")
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)
    targets = rows["label"].to_numpy()
    folds = rows["fold"].to_numpy()

    forests, margins = [], np.zeros(len(rows))
    for fold in range(NUM_FOLDS):
        forests.append(
            BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        )
        margins[folds == fold] = forests[-1].margins(features[folds == fold])
    return ToxicityModel(
        lexicon, tuple(forests), IsotonicCalibrator.fit(margins, targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted`, 0 or 1.

    A score equal to `threshold` predicts 1. Null texts are scored as empty (all features 0), and
    identical texts get identical scores. Empty input gives empty output. No shuffle is required.
    Each text is processed whole and may use up to twenty times its size in memory.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    text = F.make_valid_utf8("text")
    score = apply_sliced_udf(
        lambda texts: model_broadcast.value.score(texts),
        "double",
        text,
        size=SLICE_BYTES,
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature row per text: lexicon hits and densities, targeting, and writing style."""
    vocabulary = Vocabulary(texts)
    words = vocabulary.words

    def to_word_mask(vocabulary_mask: pa.BooleanArray) -> np.ndarray:
        return vocabulary_mask.to_numpy(zero_copy_only=False)[vocabulary.codes]

    def match_terms(terms: list[str]) -> np.ndarray:
        return to_word_mask(
            pc.is_in(vocabulary.plain, pa.array(terms, pa.large_string()))
        )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[mask], minlength=len(texts))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_text(mask) / np.maximum(words.counts, 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.byte_bounds) / np.diff(words.byte_bounds)

    weights = lexicon.weigh(vocabulary.terms())
    word_weights = weights[0][vocabulary.codes]
    max_weights = weights.max(axis=0)[vocabulary.codes]
    is_insult = match_terms(INSULTS)
    is_obfuscated = to_word_mask(vocabulary.disguised)
    is_abusive = is_insult | (max_weights >= _STRONG_WEIGHT_THRESHOLD)
    is_second_person = match_terms(SECOND_PERSON)
    hit_masks = [
        is_abusive,
        is_insult,
        word_weights >= _STRONG_WEIGHT_THRESHOLD,
        max_weights > 0,
    ]
    hit_masks += [
        is_abusive & _is_near_flagged_word(words, is_second_person),
        is_abusive & is_obfuscated,
    ]
    return np.column_stack(
        [
            *map(count_per_text, hit_masks),
            *map(word_fraction, hit_masks),
            _top_word_weights(words, np.maximum(max_weights, is_insult)),
            _top_word_weights(words, word_weights),
            word_fraction(is_second_person),
            word_fraction(is_obfuscated),
            word_fraction(to_word_mask(pc.utf8_is_upper(vocabulary.written))),
            byte_fraction(words.data - np.uint8(ord("A")) < 26),
            byte_fraction(words.data == ord("!")),
            byte_fraction(_IS_PUNCTUATION[words.data]),
            np.log1p(words.counts),
        ]
    )


def _is_near_flagged_word(words: TokenizedWords, flags: np.ndarray) -> np.ndarray:
    """Return a mask of the words within the context window of a flagged word in the same text."""
    positions = np.flatnonzero(flags)
    text_starts = words.bounds[words.rows[positions]]
    text_ends = words.bounds[words.rows[positions] + 1]
    starts = np.maximum(positions - _CONTEXT_WINDOW_WORDS, text_starts)
    return range_coverage_mask(
        len(words), starts, np.minimum(positions + _CONTEXT_WINDOW_WORDS + 1, text_ends)
    )


def _top_word_weights(words: TokenizedWords, weights: np.ndarray) -> np.ndarray:
    """Return the `_TOP_K_WORDS` highest word weights of each text, in descending order."""
    positions = np.flatnonzero(weights)
    positions = positions[np.lexsort((-weights[positions], words.rows[positions]))]
    rows = words.rows[positions]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    is_top_k = ranks < _TOP_K_WORDS
    top_weights = np.zeros((len(words.counts), _TOP_K_WORDS))
    top_weights[rows[is_top_k], ranks[is_top_k]] = weights[positions[is_top_k]]
    return top_weights


def _out_of_fold_features(
    texts: pa.Array, fold_lexicons: list[Lexicon]
) -> pa.StructArray:
    """Return each text's fold and its features, using the lexicon trained without that fold."""
    folds = assign_folds(TokenizedWords(texts))
    fold_features = [
        dense_features(texts.filter(folds == k), fold_lexicons[k])
        for k in np.unique(folds)
    ]
    features = np.concatenate(fold_features)[
        np.argsort(np.argsort(folds, kind="stable"))
    ]
    rows = pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])
    return to_struct_array(fold=folds, features=rows.cast(pa.list_(pa.float64())))
