"""Test passage, text and vector deduplication against brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hopspan.llm import near_duplicates, queries, queries_sql
from hopspan.llm.chosen_path import required_tree_count
from hopspan.llm.components import LINK_SCHEMA, find_component_roots
from hopspan.llm.embeddings import find_similar_vector_groups
from hopspan.llm.grid_order import SortedVectors
from hopspan.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hopspan.llm.prefix_filter import find_prefix_groups
from hopspan.llm.recompression import find_window_cores
from hopspan.llm.substrings import remove_repeated_passages
from hopspan.llm.text import TokenizedWords
from hopspan.plans.sizing import LIMITS
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LETTERS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_docs_df,
    random_words,
    connected_component_ids,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, job_group, get_shuffle_read_records

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.text_duplicates, queries_sql.TEXT_DUPLICATES),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
    ],
    ids=["passages", "texts", "embeddings"],
)
def test_queries_match_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'"
            )
        assert collect_sorted_by_id(query(spark, medium_data)) == sorted(
            connection.execute(sql).fetchall()
        )


def test_connected_components_of_path_and_star_graphs(spark, any_size):
    path = random.Random(8).sample(range(150), 150)
    edges = list(zip(path, path[1:])) + [(299, leaf) for leaf in range(150, 300)]
    expected = {
        (v, root)
        for v, root in enumerate(connected_component_ids(300, edges))
        if v != root
    }
    assert collect_sorted_by_id(
        find_component_roots(create_df(spark, edges, LINK_SCHEMA)).frame
    ) == sorted(expected)


@pytest.mark.parametrize("alphabet", [2, 3, 50, 5000])
def test_equal_windows_have_equal_cores(alphabet):
    rng = random.Random(alphabet)
    source = [str(rng.randrange(alphabet)) for _ in range(600)]
    texts = [
        rng.choices(source, k=rng.randrange(9))
        + source[start : start + rng.randint(30, 120)]
        for start in rng.choices(range(600), k=300)
    ]
    words = TokenizedWords(pa.array(map(" ".join, texts), pa.string()))
    flat_words = sum(texts, [])
    core_ids, core_indices = find_window_cores(words, 35)
    cores = np.append(core_ids, np.uint64(0))[core_indices]
    seen = {}
    for start in words.windows(35):
        assert (
            seen.setdefault(tuple(flat_words[start : start + 35]), cores[start])
            == cores[start]
        )
    assert np.mean(cores[words.windows(35)] != 0) > 0.8


def expected_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    def iter_ngrams(words: list[str]):
        return enumerate(
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    tokenized = list(map(words_of, texts))
    counts = Counter(ngram for words in tokenized for _, ngram in iter_ngrams(words))
    result = []
    for words in tokenized:
        dropped = {
            i + k
            for i, ngram in iter_ngrams(words)
            if counts[ngram] > 1
            for k in range(window)
        }
        result.append([word for i, word in enumerate(words) if i not in dropped])
    return result


@pytest.mark.parametrize("window", [1, 12, 35])
def test_repeated_passages_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(LIMITS, "max_task_rows", window // 2)
    rng = random.Random(window)
    source = random_words(rng, 3000)
    small_vocab = random_words(rng, 3)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return " ".join(
            source[start : start + rng.choice([window - 1, window, window + 1, 400])]
        )

    texts = [
        f"{random_text(rng, rng.randrange(50))}\n{sample_excerpt()}\t{sample_excerpt()}"
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices(small_vocab, [20, 2, 1], k=300)) for _ in range(5)]
    texts += ["p " * window, "q " * (window + 1), "r s t " * 90]
    for period in range(2, 40):
        periodic_words = random_words(rng, period) * 40
        texts.append(" ".join(periodic_words[: window + period - rng.randint(0, 1)]))
        texts.append(f"{random_text(rng, period)} " * 9)
    passage = random_text(rng, 300)
    texts += [
        f"{passage} {random_text(rng, 30_000)} {passage}",
        texts[0],
        texts[0],
        *EDGE_CASE_TEXTS,
    ]

    results = collect_sorted_by_id(
        remove_repeated_passages(
            with_conflicting_columns(create_docs_df(spark, texts)), window
        )
    )
    assert [words_of(row.kept_text) for row in results] == expected_deduplicated_words(
        texts, window
    )
    for row in results:
        assert row.n_words == len(words_of(row.text))
        assert row.n_words == row.n_removed + len(words_of(row.kept_text))
        assert row.n_removed or row.kept_text == row.text
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize("window", [20, 35])
def test_removes_repeated_passage_at_text_boundary_and_interior(spark, window):
    # Synthetic text. A core nested in another's span is rare, so thousands of passages are needed.
    rng, texts = random.Random(window), []
    for i in range(4000):
        passage = random_text(rng, window + rng.randrange(8))
        filler = random_text(rng, 20)
        texts.append(f"{passage} {filler}" if i % 2 else f"{filler} {passage}")
        texts.append(f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}")

    results = collect_sorted_by_id(
        remove_repeated_passages(create_docs_df(spark, texts), window)
    )
    pairs = zip(results, expected_deduplicated_words(texts, window), strict=True)
    assert [
        row.doc_id for row, expected in pairs if words_of(row.kept_text) != expected
    ] == []


def test_passage_removal_handles_null_and_duplicate_ids(spark):
    rows = [(None, " a b c\n\nx y z\tend "), (None, "x y z")]
    rows += [(1, "k l m"), (1, "k l m"), (1, "n o p")]
    docs = create_df(spark, rows, DOCS_SCHEMA)
    results = remove_repeated_passages(docs, 3).select("doc_id", "kept_text").collect()
    expected = [(None, " a b c\n\nend "), (None, ""), (1, ""), (1, ""), (1, "n o p")]
    assert Counter(results) == Counter(expected)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def expected_text_clusters(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    roots = connected_component_ids(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), roots[i], i == roots[i]) for i in range(len(texts))
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> str:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "sizes", [{}, {"leaf_size": 6, "block_sets": 12}], ids=["whole", "split"]
)
def test_text_groups_match_brute_force(spark, sizes):
    rng = random.Random(9)
    base, chain, long_text = (random_words(rng, count) for count in (200, 500, 40_000))
    # Edited copies above and below the threshold, a chain with disjoint ends, and boilerplate.
    texts = [edited(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 350, 9)]
    texts += [
        " ".join(base[:60]) + " " + random_text(rng, rng.randint(2, 40))
        for _ in range(50)
    ]
    # Pairs with exactly 85 of 100 shingles in common, and with one fewer.
    for overlap in [85] * 25 + [84] * 5:
        words = random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[: overlap + 4])]
    texts += [edited(rng, long_text, 200), edited(rng, long_text, 200)]
    texts += ["A  b", "a\nB", "É b", "é b"]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)

    docs = with_conflicting_columns(create_docs_df(spark, texts))
    assert collect_sorted_by_id(
        find_near_duplicate_groups(docs, SimilarityConfig(0.85, **sizes))
    ) == expected_text_clusters(texts, 85)


@pytest.mark.parametrize(
    "own_words", [47, 20], ids=["similarity_0.5", "similarity_0.75"]
)
def test_scales_linearly_and_finds_all_duplicates_with_boilerplate(
    spark, monkeypatch, own_words
):
    links_within = near_duplicates._links_within
    row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_links_within",
        lambda cells, *args: row_counts.append(cells.count())
        or links_within(cells, *args),
    )

    def count_shuffled_rows(count: int) -> int:
        rng = random.Random(count)
        boilerplate = random_text(rng, 144 - own_words)
        pages = [f"{boilerplate} {random_text(rng, own_words)}" for _ in range(count)]
        duplicates = [edited(rng, page.split(), 1) for page in pages[: count // 50]]
        row_counts.clear()
        with job_group(spark) as group:
            results = collect_sorted_by_id(
                find_near_duplicate_groups(
                    create_docs_df(spark, pages + duplicates), SimilarityConfig(0.85)
                )
            )
        assert [row.component_id for row in results] == [
            *range(count),
            *range(len(duplicates)),
        ]
        assert sum(row_counts) < 2 * count
        return sum(map(sum, get_shuffle_read_records(spark, group)))

    assert count_shuffled_rows(6000) <= 2.3 * count_shuffled_rows(3000)


@pytest.mark.parametrize("percent", [50, 85])
def test_prefix_filter_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    token_sets = [set(rng.sample(LETTERS[:11], rng.randint(1, 11))) for _ in range(150)]
    rows = [
        (vertex % 3, vertex, " ".join(words)) for vertex, words in enumerate(token_sets)
    ]
    texts_df = create_df(spark, rows, "node bigint, vertex bigint, text string")
    groups = [{} for _ in token_sets]
    for row in find_prefix_groups(
        texts_df, Fraction(percent, 100), words=1, leaf_size=8
    ).collect():
        groups[row.vertex][row.root, row.dense] = row.slack
    for (a, slack_a), (b, slack_b) in itertools.combinations(
        zip(token_sets, groups), 2
    ):
        if 100 * len(a & b) >= percent * len(a | b):
            assert any(
                max(slack_a[group], slack_b[group]) >= 0
                for group in slack_a.keys() & slack_b.keys()
            )


def test_keeps_one_text_per_group_with_null_and_duplicate_ids(spark):
    rows = [(2, "a b"), (2, "a b"), (2, "c d"), (None, "A b"), (None, "e"), (None, "E")]
    rows += [(3, None), (4, "")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    results = drop_near_duplicates(docs).collect()
    expected = [(2, "a b"), (2, "c d"), (None, "e"), (3, None), (4, "")]
    assert Counter(
        (row.doc_id, row.text and row.text.lower()) for row in results
    ) == Counter(expected)
    assert list(results[0].asDict()) == docs.columns
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


def test_required_tree_count_increases_with_depth_and_recall():
    assert required_tree_count(1.0, 30, 0.999) == 1
    assert (
        required_tree_count(0.85, 3, 0.99)
        < required_tree_count(0.85, 3, 0.999)
        < required_tree_count(0.85, 12, 0.999)
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3)


def expected_vector_clusters(vectors: list, threshold: float) -> list[tuple]:
    def is_valid(vector) -> bool:
        return (
            any(vector or ()) and None not in vector and all(map(math.isfinite, vector))
        )

    unit_vectors = [
        (i, np.divide(v, math.hypot(*v))) for i, v in enumerate(vectors) if is_valid(v)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(unit_vectors, 2)
        if len(a) == len(b) and a @ b >= threshold
    ]
    degrees = Counter(sum(edges, ()))
    roots = connected_component_ids(len(vectors), edges)
    return [(i, degrees[i], roots[i], i == roots[i]) for i in range(len(vectors))]


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_vector_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(12, 4)) @ rng.normal(size=(4, 20))
    vectors = (
        centroids[rng.integers(12, size=260)] + rng.normal(0, 0.4, (260, 20))
    ).tolist()
    vectors += [vectors[0]] * 30 + [
        [x * k for x in vectors[1]] for k in (1e200, 1e-200, -1)
    ]
    vectors += [None, [], [0.0] * 20, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    vectors += [[1.0, 2.0], [2.0, 4.1], vectors[2] + [0.0], vectors[2] + [0.1]]
    df = with_conflicting_columns(
        create_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    )
    assert collect_sorted_by_id(
        find_similar_vector_groups(df, 0.95, block_rows)
    ) == expected_vector_clusters(vectors, 0.95)


def test_vector_groups_handle_exact_threshold_id_edge_cases_and_empty_input(spark):
    rows = [(5, [3.0, 4.0]), (None, [0.0, 1.0]), (7, [-1.0, 0.0]), (7, [-1.0, 0.0])]
    df = create_df(spark, rows, VECTORS_SCHEMA)
    expected = [(5, 1, 5, True), (None, 1, 5, False), (7, 1, 7, True), (7, 1, 7, True)]
    assert Counter(find_similar_vector_groups(df, 0.8).collect()) == Counter(expected)
    assert find_similar_vector_groups(df.limit(0)).count() == 0


def test_similarity_join_prunes_distant_ranges(monkeypatch):
    angles = np.linspace(0, np.pi, 8192)
    vectors = SortedVectors(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.eye(2), 0.9999
    )
    comparisons = []
    monkeypatch.setattr(
        vectors, "_compare", lambda *ranges: comparisons.append(ranges) or ([], [])
    )
    list(vectors.join(range(8192), range(8192)))
    # Each of the 16 leaves is compared only with itself and the next leaf.
    assert len(comparisons) == 16 + 15


@pytest.mark.parametrize("dimensions", [2, 64, 1536])
def test_prefilter_keeps_matches_that_require_double_precision(dimensions):
    rng = np.random.default_rng(dimensions)
    for delta in [1e-12, -1e-12] * 50:
        base, orthogonal = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T
        cosine = 0.95 + delta
        pair = np.stack([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])
        vectors = SortedVectors(pair, np.eye(dimensions, 2), 0.95)
        assert len(list(vectors.join(range(2), range(2)))) == (delta > 0)


def test_vectors_are_shuffled_once_per_tile_not_per_block_pair(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(1024, 64))
    vectors = np.vstack(
        [originals, originals + rng.normal(scale=0.01, size=originals.shape)]
    ).tolist()
    df = create_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    with job_group(spark) as group:
        results = find_similar_vector_groups(df, 0.95, block_rows=32).collect()
    assert sorted(results) == [(i, 1, i % 1024, i < 1024) for i in range(2048)]
    tiles_per_side = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    assert max(map(sum, get_shuffle_read_records(spark, group))) <= max(
        tiles_per_side, 3
    ) * len(vectors)
