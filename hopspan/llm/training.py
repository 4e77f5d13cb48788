"""Shared classifier utilities: bounded sampling of labelled texts and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.llm.arrays import sigmoid
from hopspan.plans.checkpoints import MeasuredFrame, broadcast_if_small, checkpoint


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> MeasuredFrame:
    """Return (text, label) for at most `max_rows` distinct labelled texts, sampled by hash.

    Rows with a null id, label or text are dropped. Conflicting labels for an id or a text are
    resolved by majority vote, with ties going to 1. The `positives` metric counts rows labelled 1.
    """
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").dropna()
    texts = texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
    positives_sql = "count_if(label = 1)"
    sample = checkpoint(
        texts.groupBy("text").agg(majority_label), positives=positives_sql
    )
    if sample.rows <= max_rows:
        return sample
    # Some ids map to multiple texts, so the limit must be applied again.
    return checkpoint(
        sample.frame.orderBy(F.xxhash64("text")).limit(max_rows),
        positives=positives_sql,
    )


@dataclass(frozen=True)
class PlattCalibrator:
    """Platt scaling: maps a margin to the probability `sigmoid(slope * margin + shift)`."""

    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
        """Fit on held-out margins. Use the defaults if a class is missing or the slope is <= 0."""
        positives = int(labels.sum())
        negatives = int((1 - labels).sum())
        if not positives or not negatives:
            return cls()
        # Label smoothing keeps the slope finite when the classes are separable.
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(params: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
            )

        params = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            params = min(
                (params + step / 4**exponent for exponent in range(4)), key=log_loss
            )
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist()) if params[0] > 0 else cls()

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.shift)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Maps a margin to a probability with a non-decreasing, piecewise linear function."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit on one or more held-out margins using the pool adjacent violators algorithm."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_margin = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
