"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.llm.arrays import unique_with_counts, bounds_to_segment_ids, segment_sums
from hopspan.llm.frames import (
    broadcast_model,
    apply_sliced_udf,
    to_struct_array,
    with_struct_fields,
)
from hopspan.llm.long_text import CHUNK_BYTES, LongText
from hopspan.llm.text import CodePoints, slice_by_bytes

UNDETERMINED = "und"

_GRAM_SIZES = (1, 2, 3, 4)
_HASH_BITS = 18
_NUM_BUCKETS = 1 << _HASH_BITS
# An extra bucket after the n-gram buckets stores each language's document count.
_DOC_COUNT_INDEX = _NUM_BUCKETS
_PAGE_SIZE = 1 << 12


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter, log_joint = self._log_joint(texts)
            log_joint = log_joint[has_letter]
            label_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(label_indices), score=scores)

    def _log_joint(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of texts containing a letter, and the joint log likelihood per text and language."""
        row_keys = np.arange(len(texts) + 1) << _HASH_BITS
        row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
        if long_text := LongText.among(texts):
            has_letter = [long_text.has_letter()]
            bucket_counts = _count_long_text_ngrams(long_text)
            keys, counts = (
                np.flatnonzero(bucket_counts),
                bucket_counts[bucket_counts > 0],
            )
        else:
            code_points = CodePoints(texts, fold_case=True)
            has_letter = [any(map(str.isalpha, text)) for text in code_points.texts]
            char_row_keys = row_keys[bounds_to_segment_ids(code_points.bounds)]
            keys, counts = unique_with_counts(
                (_hash_ngrams(code_points) | char_row_keys).ravel()
            )
        buckets = (keys % _NUM_BUCKETS).astype(np.intp)
        bounds = np.searchsorted(keys, row_keys)
        weighted_log_probs = (
            log_probs[buckets] * counts for log_probs in self.log_probabilities
        )
        log_likelihoods = [
            segment_sums(values, bounds, np.float64) for values in weighted_log_probs
        ]
        return np.array(has_letter), np.column_stack(log_likelihoods) + self.log_priors


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the lowercased 1- to 4-grams of rows with non-null `text` and `lang`.

    Tasks pre-aggregate counts by language and bucket, and the driver collects 1 MB of floats per
    language regardless of corpus size. Duplicate rows are counted separately.
    """
    labelled_df = docs.select("text", F.col("lang").cast("string")).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    totals_df = partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    pages = totals_df.withColumn("page", F.expr(f"bucket DIV {_PAGE_SIZE}")).groupBy(
        "lang", "page"
    )
    pages = pages.applyInArrow(
        _to_dense_page, "lang string, page bigint, counts binary"
    ).toArrow()

    languages = sorted(pages["lang"].unique().to_pylist())
    lang_ids = pc.index_in(pages["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((len(languages), _NUM_BUCKETS + _PAGE_SIZE), np.float32)
    for lang_id, page, values in zip(
        lang_ids, pages["page"].to_numpy(), pages["counts"]
    ):
        counts[lang_id, page * _PAGE_SIZE : (page + 1) * _PAGE_SIZE] = np.frombuffer(
            values.as_buffer(), "<f4"
        )
    doc_counts = counts[:, _DOC_COUNT_INDEX].astype(float)
    log_probs = counts[:, :_NUM_BUCKETS] + smoothing
    log_probs /= log_probs.sum(axis=1, keepdims=True)
    np.log(log_probs, out=log_probs)
    return LanguageModel(
        tuple(languages), np.log(doc_counts / doc_counts.sum()), log_probs
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, using the full text and no shuffle.

    The result is `und` with score 0 if the text is null or has no letters, or if the model was
    trained on no rows. Ties go to the language that sorts first. Empty input returns an empty
    DataFrame. A long text is processed in chunks and needs about 20 MB beyond its own size.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    prediction = apply_sliced_udf(
        lambda texts: model_broadcast.value.predict(texts),
        "lang_pred string, score double",
        F.col("text"),
        size=CHUNK_BYTES,
    )
    return with_struct_fields(docs, prediction)


def _hash_ngrams(code_points: CodePoints) -> np.ndarray:
    return np.stack(
        [code_points.gram_buckets(size, _HASH_BITS) for size in _GRAM_SIZES]
    )


def _count_long_text_ngrams(text: LongText) -> np.ndarray:
    return text.gram_counts(_GRAM_SIZES, _HASH_BITS, fold_case=True).sum(axis=0)


def _to_dense_page(totals: pa.Table) -> pa.Table:
    counts = np.zeros(_PAGE_SIZE, "<f4")
    counts[totals["bucket"].to_numpy() % _PAGE_SIZE] = totals["count"].to_numpy()
    return totals.select(["lang", "page"])[:1].append_column(
        "counts", [[counts.tobytes()]]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
            counts[_DOC_COUNT_INDEX] = len(texts)
            for row_slice in slice_by_bytes(texts, CHUNK_BYTES):
                if long_text := LongText.among(texts[row_slice]):
                    counts[:_NUM_BUCKETS] += _count_long_text_ngrams(long_text)
                else:
                    buckets = _hash_ngrams(CodePoints(texts[row_slice], fold_case=True))
                    counts += np.bincount(buckets.ravel(), minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )
