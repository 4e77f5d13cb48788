"""Test BM25 search against brute-force scoring of every document. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hopspan.llm import queries, queries_sql
from hopspan.llm.arrays import mix64
from hopspan.llm.lexical_search import Bm25, StoredIndex, build_index, search
from hopspan.llm.max_sketch import TopKAccumulator, Postings, QueryTerms, upper_bounds
from tests.llm.brute_force import bm25_top_k
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import MAX_ID, MIN_ID, assert_rows, create_df, run_duckdb_sql

ITEMS_SCHEMA = "item bigint, text string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = random_words(rng, 400)

    def make_text(size: int) -> str:
        return " ".join(
            rng.choices(words, [1 / rank for rank in range(1, 401)], k=size)
        )

    docs = list(
        enumerate(
            [*(make_text(rng.randrange(80)) for _ in range(150)), *EDGE_CASE_TEXTS]
        )
    )
    docs += [(900 - i, "A copy, the SAME copy!") for i in range(70)]
    docs += [(doc_id, "tie") for doc_id in (None, MAX_ID, 3, 3, MIN_ID)]
    docs += [(1000, make_text(20_000)), (1001, "uxefpcphdaaadada")]
    query_texts = [
        *(make_text(rng.randint(1, 12)) for _ in range(12)),
        *EDGE_CASE_TEXTS,
        make_text(5000),
    ]
    query_texts += [
        "same-copy copy",
        "tie",
        "tie",
        "unheard",
        "ihjqcvtcztjxxdxy",
        "οδος",
    ]
    return docs, list(enumerate(query_texts))


@pytest.mark.parametrize(
    "options",
    [{}, {"sketch_width": 3, "block_terms": 500}, {"k": 200, "scoring": Bm25(12, 100)}],
    ids=["default", "narrow_sketches_in_blocks", "deep"],
)
def test_results_match_brute_force(spark, corpus, options):
    docs, query_rows = corpus
    index = build_index(
        with_conflicting_columns(create_df(spark, docs, DOCS_SCHEMA).repartition(3))
    )
    result_df = search(
        index,
        with_conflicting_columns(create_df(spark, query_rows, ITEMS_SCHEMA)),
        **options,
    )
    bm25_params = options.get("k", 10), *vars(options.get("scoring", Bm25())).values()
    expected = [
        (n, *hit)
        for n, text in query_rows
        for hit in bm25_top_k(docs, text, *bm25_params)
    ]
    assert_rows(result_df.select("item", "rank", "doc_id", "score"), expected)
    assert_conflicting_columns_preserved(result_df.collect())


def test_stored_index_appends_batches_idempotently(spark, corpus, tmp_path):
    docs, query_rows = corpus
    index = StoredIndex(spark, str(tmp_path / "index"))
    assert index.open().documents == 0
    for batch_id, batch_docs in [
        (0, docs[:90]),
        (1, []),
        (2, docs[90:]),
        (2, docs[90:]),
    ]:
        index.add(batch_id, create_df(spark, batch_docs, DOCS_SCHEMA))

    reopened = StoredIndex(spark, str(tmp_path / "index"))
    for up_to, indexed_docs in [(None, docs), (1, docs[:90])]:
        result_df = search(
            reopened.open(up_to), create_df(spark, query_rows, ITEMS_SCHEMA)
        )
        expected = [
            (n, *hit)
            for n, text in query_rows
            for hit in bm25_top_k(indexed_docs, text, 10, 8, 75)
        ]
        assert_rows(result_df.select("item", "rank", "doc_id", "score"), expected)


def test_breaks_ties_by_lowest_id_across_segments(spark):
    docs = spark.range(5000, numPartitions=2).selectExpr(
        "-id AS doc_id", "if(id % 3 = 0, 'echo', 'other') AS text"
    )
    result_df = search(
        build_index(docs), create_df(spark, [(0, "Echo")], ITEMS_SCHEMA), k=3
    )
    assert_rows(
        result_df.select("rank", "doc_id"), [(1, -4998), (2, -4995), (3, -4992)]
    )


def test_sketches_upper_bound_scores_and_prune_most_candidates():
    rng = np.random.default_rng(6)
    impacts = rng.integers(1, 10**6, (1000, 3000)) * (rng.random((1000, 3000)) < 0.05)
    weights = rng.integers(1, 9000, (20, 3000)) * (rng.random((20, 3000)) < 0.01)
    hashes = mix64(np.arange(3000, dtype=np.uint64))
    postings = Postings(
        pa.array(range(1000)), hashes, *np.nonzero(impacts), impacts[impacts > 0]
    )
    query_ids, terms = np.nonzero(weights)
    query_terms = QueryTerms(
        terms, weights[weights > 0], np.searchsorted(query_ids, np.arange(21))
    )

    scores = weights @ impacts.T
    top_k = TopKAccumulator(20, 10)
    assert all(
        (upper_bounds(postings, query_terms, width) >= scores).all()
        for width in (1, 64, 4096)
    )
    top_k.consider(postings, query_terms, 4096)
    assert (top_k.scores == -np.sort(-scores)[:, :10]).all()
    assert top_k.rescored < 0.03 * scores.size


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), ([None, "?!"], ["a"]), (["a", "b"], [])]
)
def test_returns_no_results_for_empty_index_or_queries(spark, texts, asked):
    queries_df = create_df(spark, list(enumerate(asked)), ITEMS_SCHEMA)
    assert search(build_index(create_docs_df(spark, texts)), queries_df).collect() == []


def test_benchmark_query_matches_reference_sql(spark, medium_data):
    result_df = queries.benchmark_matches(spark, medium_data)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, run_duckdb_sql(medium_data, queries_sql.BENCHMARK_MATCHES))
