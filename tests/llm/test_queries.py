"""Tests for the built-in corpus queries' output columns, using sample data and synthetic edge cases."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from hopspan.llm import bpe, queries
from tests.llm.brute_force import quality_measures
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, vocabulary
from tests.support import read_records, write_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def packed(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def write_dataset(data_dir, docs, labels) -> str:
    write_table(data_dir / "documents.parquet", docs, DOCUMENTS_SCHEMA)
    write_table(data_dir / "labels.parquet", labels, LABELS_SCHEMA)
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(small_data):
    edge_cases = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2, start=-100)
    ]
    return edge_cases + sorted(read_records(small_data, "documents"))


@pytest.fixture(scope="module")
def labels(small_data):
    return read_records(small_data, "labels")


@pytest.fixture(scope="module")
def dataset(docs, labels, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("corpus"), docs, labels)


def test_held_out_language_labels_do_not_affect_predictions(
    spark, dataset, docs, tmp_path
):
    mislabeled = [
        (doc_id, text, "xx" if fold(doc_id, 4) == 2 else lang, "s", 0)
        for doc_id, text, lang, *_ in docs
    ]
    actual = collect_sorted_by_id(queries.languages(spark, dataset))
    assert actual == collect_sorted_by_id(
        queries.languages(spark, write_dataset(tmp_path, mislabeled, []))
    )
    assert [row[:2] for row in actual] == [
        (doc[0], fold(doc[0], 4) == 2) for doc in docs
    ]
    assert actual[0][2:] == ("und", 0)


def test_held_out_toxicity_labels_do_not_affect_scores(
    spark, dataset, docs, labels, tmp_path
):
    mislabeled = [
        (doc_id, quality, toxic ^ (fold(doc_id, 5) == 0))
        for doc_id, quality, toxic in labels
    ]
    actual = collect_sorted_by_id(queries.toxicity_scores(spark, dataset))
    assert actual == collect_sorted_by_id(
        queries.toxicity_scores(spark, write_dataset(tmp_path, docs, mislabeled))
    )
    assert [row[:2] for row in actual] == [
        (doc[0], fold(doc[0], 5) == 0) for doc in docs
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )


def test_packed_piece_checksums_match_token_ids(spark, dataset, docs):
    tokenizer = Tokenizer.from_file(vocabulary(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(packed(piece)))
            )
    columns = "doc_id", "piece", "start", "length", "ids_crc32"
    assert (
        sorted(queries.packed_pieces(spark, dataset).select(*columns).collect())
        == expected
    )


def test_token_round_trip_digests_match_reference(spark, dataset, docs):
    ranks = bpe.read_ranks(vocabulary(queries.BYTE_VOCABULARY))
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, doc in zip(
        collect_sorted_by_id(queries.token_round_trip(spark, dataset)),
        docs,
        strict=True,
    ):
        token_ids = encoding.encode_ordinary(text := doc[1] or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(token_ids), text.encode())
        )
        assert row == (doc[0], len(token_ids), *digests)


def test_quality_verdicts_output_columns(spark, dataset, docs):
    actual = collect_sorted_by_id(queries.quality_verdicts(spark, dataset))
    assert [row[:7] for row in actual] == [
        (doc[0], *quality_measures(doc[1])) for doc in docs
    ]
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5) for row in actual
    )


def test_shard_layout_output_columns(spark, dataset, docs):
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts
    ]
    assert [
        row[:4] for row in collect_sorted_by_id(queries.shard_layout(spark, dataset))
    ] == expected


def test_license_findings_output_columns(spark, dataset, docs):
    for row, doc in zip(
        collect_sorted_by_id(queries.license_findings(spark, dataset)),
        docs,
        strict=True,
    ):
        has_notice = any(
            phrase in (doc[1] or "") for phrase in ("icense", "All rights reserved")
        )
        assert row.doc_id == doc[0] and row.license in (
            row.licenses or "unknown"
        ).split(",")
        assert (row.license != "unknown") == (row.n_confirmed > 0) == has_notice
