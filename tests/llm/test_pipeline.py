"""Tests for the five-stage corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from hopspan.sources.datasets import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_dataset(spark, data_dir, rows, labels) -> str:
    records = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    docs = create_df(spark, records, DOCUMENTS_SCHEMA)
    user_columns = {
        name: F.lit("mine") for name in ("kept", "score", "n_words", "kept_text")
    }
    with_conflicting_columns(docs).withColumns(user_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # The low-quality and toxic texts are synthetic.
    rng = random.Random(12)
    vocabulary = random_words(rng, 400)

    def generate_text(num_words: int = 120, separator: str = " ") -> str:
        return separator.join(rng.choices(vocabulary, k=num_words))

    passage = generate_text(60)
    texts = [generate_text() for _ in range(100)]
    texts += [generate_text(separator="### ") for _ in range(20)]
    texts += [generate_text() + " you stupid idiot" for _ in range(20)]
    texts += [
        texts[0],
        texts[1] + " one more",
        f"{generate_text()}\n{passage}",
        f"{passage} {generate_text()}",
    ]
    texts += [passage, generate_text(6000), None, ""]
    labels = [(i, int(not 100 <= i < 120), int(i >= 120)) for i in range(140) if i % 10]
    data_dir = write_dataset(
        spark, tmp_path, [*enumerate(texts), (2, texts[2])], labels
    )

    docs = read_table(spark, data_dir, "documents")
    original_by_id = {row.doc_id: row for row in docs.collect()}
    remaining_ids = set(original_by_id)
    removed_ids_by_stage = [
        {*range(100, 120), 146, 147},
        set(range(120, 140)),
        {140, 141},
        {144},
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        result_df, remaining_ids = (
            spark.read.parquet(f"{data_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        assert result_df.schema == docs.schema
        assert {row.doc_id for row in result_df.collect()} == remaining_ids
        docs = result_df

    output_rows = docs.collect()
    changed = {
        row.doc_id: (row.text, row.n_chars)
        for row in output_rows
        if row != original_by_id[row.doc_id]
    }
    expected = {
        142: texts[142].removesuffix(passage),
        143: texts[143].removeprefix(passage + " "),
    }
    assert len(output_rows) == len(remaining_ids) and changed == {
        i: (text, len(text)) for i, text in expected.items()
    }

    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {row.doc_id for row in pieces} == remaining_ids
    assert max(row.offset + row.length for row in pieces) == 4096


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, " ".join(map(str, range(20))))] * 2]
    data_dir = write_dataset(spark, tmp_path, rows, [(None, 0, 1), (0, None, None)])
    docs = read_table(spark, data_dir, "documents")
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [2, len(rows), len(rows) - 1, len(rows), len(rows)]


def test_passage_deduplication_does_not_require_length_column(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "'a few words' AS text")
    assert (
        corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
        == docs.collect()
    )


def test_pipeline_runs_end_to_end(spark, tmp_path):
    text = " ".join(map(str, range(40)))
    data_dir = write_dataset(
        spark, tmp_path, [(1, "too short"), (2, text), (3, text)], []
    )
    assert [row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()] == [2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [])).count() == 0
    )
