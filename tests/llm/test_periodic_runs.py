"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopspan.llm.grammar import find_runs, re_pair
from hopspan.llm.periodic_runs import (
    _collapse_runs,
    collapse_periodic_runs,
    most_repeated_run,
)
from tests.llm.brute_force import collapse_runs, find_periodic_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_docs_df,
    random_text,
    with_conflicting_columns,
    words_of,
)

NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    lambda children: st.lists(
        st.tuples(children, st.integers(1, 5)), min_size=1, max_size=3
    ).map(
        lambda parts: [word for part, repeats in parts for word in part * repeats][:300]
    ),
)


def detect_runs(
    words: list[int], min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    runs = find_runs(
        np.array(words), np.ones(len(words) - 1, bool), min_length, min_repeats
    )
    return list(zip(runs.starts, runs.ends - runs.starts, runs.periods))


@settings(max_examples=300, deadline=None, database=None)
@given(NESTED_REPEATS, st.integers(1, 9), st.integers(4, 6))
def test_grammar_based_detection_matches_brute_force(words, min_length, min_repeats):
    assert detect_runs(words, min_length, min_repeats) == find_periodic_runs(
        words, min_length, min_repeats
    )


def test_polynomial_hash_collisions_do_not_create_false_runs():
    block = [position.bit_count() % 2 for position in range(2048)]
    complement = [1 - word for word in block]
    assert (
        detect_runs(block + block + complement + block + complement + complement) == []
    )
    assert detect_runs(block * 4) == [(0, 8192, 2048)]


def test_re_pair_builds_consistent_compact_grammar_for_periodic_input():
    ids = np.array(random.Random(1).choices(range(40), k=50) * 2000)
    rounds = list(re_pair(ids, np.ones(len(ids) - 1, bool)))
    for rules in rounds:
        for length, starts in zip(
            rules.lengths, np.split(rules.uses, rules.bounds[1:-1])
        ):
            assert len({ids[start : start + length].tobytes() for start in starts}) == 1
    assert list(rounds[-1].lengths) == [len(ids)]
    assert len(rounds) < 40 and sum(len(rules.lengths) for rules in rounds) < 150


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    texts += [
        f"{random_text(rng, 9)} {(random_text(rng, period) + ' ') * 5}end"
        for period in (1, 2, 7, 90)
    ]
    texts += ["a a a", "a a a", "a A a A a a a", "ö\t" * 9, *EDGE_CASE_TEXTS, texts[0]]
    actual = collect_sorted_by_id(
        collapse_periodic_runs(with_conflicting_columns(create_docs_df(spark, texts)))
    )
    for row, words in zip(actual, map(words_of, texts), strict=True):
        expected_runs = find_periodic_runs(words)
        assert [tuple(run) for run in row.runs] == expected_runs
        assert words_of(row.collapsed_text) == collapse_runs(words, expected_runs)
        assert (
            row.n_words
            == len(words)
            == row.n_dropped + len(collapse_runs(words, expected_runs))
        )
        assert expected_runs or row.collapsed_text == row.text
    assert_conflicting_columns_preserved(actual)


def test_collapse_preserves_whitespace_and_ties_resolve_to_first_run(spark):
    docs = create_docs_df(
        spark, ["Title\n\nx y x y x y x y\n  z w z w z w z w.\n", "a b " * 4 + "c " * 4]
    )
    collapsed_df = collapse_periodic_runs(docs, min_words=4)
    first, second = collect_sorted_by_id(
        collapsed_df.withColumn("top", most_repeated_run(F.col("runs")))
    )
    assert first.collapsed_text == "Title\n\nx y\n  z w z w z w z w.\n"
    assert len(second.runs) == 2 and tuple(second.top) == (0, 8, 2)


def test_handles_very_long_runs_and_periods(spark):
    block = random_text(random.Random(3), 60_000)
    texts = ["go " * 1_000_000, f"{block} " * 4, ("a " * 50_000 + "b ") * 4]
    actual = collect_sorted_by_id(
        collapse_periodic_runs(create_docs_df(spark, texts)).drop("text")
    )
    assert [row.collapsed_text for row in actual] == ["go ", f"{block} ", "a b "]
    assert [len(row.runs) for row in actual] == [1, 1, 5]


@pytest.mark.parametrize("period", ["a ", "a b ", "a b c d e "])
def test_peak_memory_under_90_bytes_per_word_for_repetitive_text(period):
    texts = pa.array([period * (4_000_000 // len(period))])
    tracemalloc.start()
    try:
        [result] = _collapse_runs(texts, min_words=6, min_repeats=4).to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["collapsed_text"] == period and peak_bytes < 90 * result["n_words"]


def test_empty_input_null_text_and_invalid_min_repeats(spark):
    assert collapse_periodic_runs(create_docs_df(spark, [])).collect() == []
    assert (
        collect_sorted_by_id(collapse_periodic_runs(create_docs_df(spark, [None])))[
            0
        ].runs
        == []
    )
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_periodic_runs(create_docs_df(spark, []), min_repeats=3)
