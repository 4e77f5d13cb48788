"""Tests that chunked and unchunked text processing agree. All texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hopspan.llm import language, long_text, quality
from hopspan.llm.text import slice_by_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words

RNG = np.random.default_rng(1)
LANGUAGE_MODEL = language.LanguageModel(
    ("a", "b"),
    np.zeros(2),
    RNG.normal(0, 0.01, (2, language._NUM_BUCKETS)).astype(np.float32),
)
QUALITY_MODEL = quality.QualityModel(RNG.normal(size=quality._NUM_FEATURES), 0.5)


def results(text: str | None | pa.Array) -> tuple:
    texts = text if isinstance(text, pa.Array) else pa.array([text], pa.string())
    words = quality._read(texts)
    metrics = [
        int(values[0]) for values in quality._compute_metrics(texts, words).values()
    ]
    return (
        LANGUAGE_MODEL.predict(texts).to_pylist(),
        metrics,
        list(QUALITY_MODEL.margins(texts, words)),
    )


@pytest.mark.parametrize("chunk_bytes", [7, 100])
def test_chunking_preserves_results(monkeypatch, chunk_bytes):
    rng, fragments = random.Random(2), [
        "a ",
        "b ",
        "é#",
        "\n",
        "<\t",
        "ΟΣ",
        "Σ.",
        "İ",
        "漢",
        "🙂",
        "  ",
    ]
    texts = [
        "".join(rng.choices(fragments[:num_fragments], k=150))
        for num_fragments in (2, 4, 11, 11)
    ]
    texts += [text and text[:200] for text in EDGE_CASE_TEXTS] + [
        " " * 200 + "x",
        "1 " * 90,
        "\n" * 150,
    ]
    expected = list(map(results, texts))
    monkeypatch.setattr(long_text, "CHUNK_BYTES", chunk_bytes)
    assert list(map(results, texts)) == expected


def test_slice_by_bytes_isolates_oversized_texts():
    texts = pa.array(["a", "b" * 20, "c", "d", "e" * 20, "f" * 20])
    assert [text_slice.stop for text_slice in slice_by_bytes(texts, 10)] == [
        1,
        2,
        4,
        5,
        6,
    ]


def test_peak_memory_under_100mb_for_30mb_text():
    words = np.array(random_words(random.Random(3), 50_000), object)
    texts = pa.array([" ".join(RNG.choice(words, 4_700_000))])
    assert texts.nbytes > 30_000_000
    tracemalloc.start()
    try:
        _, metrics, _ = results(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert metrics[0] == 4_700_000 and peak_bytes < 100_000_000
