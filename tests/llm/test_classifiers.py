"""Tests for language, toxicity and quality models: held-out accuracy, exact values, edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopspan.llm import queries
from hopspan.llm.boosting import BoostedTrees
from hopspan.llm.language import identify_language, train_language_model
from hopspan.llm.quality import QualityModel, assess_quality, train_quality_model
from hopspan.llm.text import TokenizedWords
from hopspan.llm.toxicity import (
    ToxicityModel,
    dense_features,
    score_toxicity,
    train_toxicity_model,
)
from hopspan.llm.training import (
    IsotonicCalibrator,
    PlattCalibrator,
    sample_labelled_texts,
)
from hopspan.sources.datasets import read_table
from tests.llm.brute_force import count_char_ngram_hashes, quality_measures
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_docs_df,
    random_words,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df

ALPHABETS = {"aa": "aeilnrst", "bb": "aeikmouv", "el": "αεικνοστ"}


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 40, letters), lang)
        for lang, letters in [*ALPHABETS.items()] * 20
    ]
    rows += [(None, "aa"), ("unlabelled", None), rows[0]]
    model = train_language_model(create_df(spark, rows, "text string, lang string"))
    assert model.languages == ("aa", "bb", "el")
    assert np.allclose(np.exp(model.log_probabilities).sum(axis=1), 1, atol=1e-3)

    # The last text starts in one language but is mostly written in another.
    long_text = (
        random_text(rng, 2000, ALPHABETS["aa"])
        + " "
        + random_text(rng, 100_000, ALPHABETS["bb"])
    )
    texts = [random_text(rng, 8, letters).upper() for letters in ALPHABETS.values()] + [
        long_text
    ]
    docs = with_conflicting_columns(create_docs_df(spark, texts + EDGE_CASE_TEXTS))
    results = collect_sorted_by_id(identify_language(docs, model))
    assert [row.lang_pred for row in results[:4]] == ["aa", "bb", "el", "bb"]
    for row in results:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    assert_conflicting_columns_preserved(results)


def test_language_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        return sum(
            (count_char_ngram_hashes(text.lower(), size, 18) for size in (1, 2, 3, 4)),
            Counter(),
        )

    rows = [("Abba cab", "aa"), ("bad cab", "aa"), ("Cébé dab", "bb")]
    model = train_language_model(
        create_df(spark, rows, "text string, lang string"), smoothing=0.5
    )
    for row in identify_language(
        create_docs_df(spark, ["ab", "DÉ", "z", "dab"]), model
    ).collect():
        joint = {}
        for lang, num_examples in Counter(lang for _, lang in rows).items():
            counts = sum(
                (count_ngrams(text) for text, label in rows if label == lang), Counter()
            )
            likelihoods = (
                (counts[g] + 0.5) / (counts.total() + 2**17)
                for g in count_ngrams(row.text).elements()
            )
            joint[lang] = num_examples * math.prod(likelihoods)
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_supports_three_hundred_languages(spark):
    rows = [(chr(0x4E00 + i) * 9, f"l{i}") for i in range(300)]
    model = train_language_model(create_df(spark, rows, "text string, lang string"))
    predicted = model.predict(pa.array([text for text, _ in rows])).field("lang_pred")
    assert predicted.to_pylist() == [lang for _, lang in rows]


def test_language_model_handles_ties_and_empty_input(spark):
    ambiguous_df = create_df(
        spark, [("same", "b"), ("same", "a")], "text string, lang string"
    )
    [prediction] = (
        train_language_model(ambiguous_df).predict(pa.array(["same"])).to_pylist()
    )
    assert prediction == {"lang_pred": "a", "score": 0.5}

    untrained = train_language_model(ambiguous_df.limit(0))
    assert {
        row.lang_pred for row in identify_language(ambiguous_df, untrained).collect()
    } == {"und"}
    assert identify_language(ambiguous_df.limit(0), untrained).count() == 0


def test_held_out_language_accuracy_on_sample_corpus(spark, medium_data):
    predictions_df = queries.languages(spark, medium_data).where(
        "held_out AND lang_pred <> 'und'"
    )
    eval_df = predictions_df.join(read_table(spark, medium_data, "documents"), "doc_id")
    assert eval_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.97


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_calibrators_recover_true_probabilities():
    isotonic = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert isotonic(np.array([0, 1, 2, 3, 4, 9])).tolist() == [0, 0, 0.5, 0.5, 1, 1]

    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < PlattCalibrator(0.5, -1)(margins)
    platt = PlattCalibrator.fit(margins, labels.astype(int))
    assert (platt.slope, platt.shift) == pytest.approx((0.5, -1), abs=0.06)


def test_labelled_sample_is_bounded_and_resolves_label_conflicts(spark):
    docs = create_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")],
        DOCS_SCHEMA,
    )
    labels = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 1),
        (4, None),
        (None, 1),
        (9, 1),
    ]
    labels = create_df(spark, labels, "doc_id bigint, toxic int")
    assert sorted(sample_labelled_texts(docs, labels, "toxic", 9).frame.collect()) == [
        ("a", 0),
        ("b", 1),
    ]
    assert sample_labelled_texts(docs, labels, "toxic", 1).rows <= 1


def test_toxicity_generalises_to_unseen_suffixes_and_obfuscation(spark):
    # The insults and the stem "zorgl" are synthetic test data.
    rng = random.Random(2)
    neutral_words = random_words(rng, 300)

    def make_text(*extra_words: str, length: int = 60) -> str:
        return " ".join([*rng.choices(neutral_words, k=length), *extra_words])

    toxic = [
        make_text("zorgl" + random_text(rng, 1), "zorgl" + random_text(rng, 1))
        for _ in range(40)
    ]
    toxic += [make_text("you", "stupid", "idiot!") for _ in range(20)]
    benign = [make_text("thank", "you") for _ in range(240)]
    labels = create_df(
        spark, [(i, int(i < 60)) for i in range(300)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(create_docs_df(spark, toxic + benign), labels)

    unseen = [make_text("Zorglqq,", "zorglww"), make_text("you", "$tup1d", "i.d.i.o.t")]
    unseen.append(make_text("zorglqq", "zorglww", length=200_000))
    docs = with_conflicting_columns(
        create_docs_df(spark, unseen + [benign[0]] * 2 + EDGE_CASE_TEXTS)
    )
    results = collect_sorted_by_id(
        score_toxicity(docs.withColumn("score", F.lit("replaced")), model)
    )
    assert [row.predicted for row in results] == [1] * 3 + [0] * (
        2 + len(EDGE_CASE_TEXTS)
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert results[3].score == results[4].score and results[5].score == results[6].score
    assert_conflicting_columns_preserved(results)


@pytest.mark.parametrize(
    "labels, scores", [([], {0}), ([(0, 1)], {1}), ([(0, 1), (1, 0)], {0.5})]
)
def test_toxicity_with_too_few_labels(spark, labels, scores):
    docs = create_docs_df(spark, ["first text", "second text", None])
    model = train_toxicity_model(
        docs, create_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert {row.score for row in score_toxicity(docs, model).collect()} == scores
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_toxicity_precision_and_recall_on_sample_corpus(spark, large_data):
    docs, labels = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    predictions_df = queries.toxicity_scores(spark, large_data).where("held_out")
    eval_df = (
        predictions_df.join(labels, "doc_id")
        .join(docs, "doc_id")
        .dropDuplicates(["text"])
    )
    metrics = (
        F.expr(f"sum(predicted * toxic) / sum({name})")
        for name in ("toxic", "predicted")
    )
    recall, precision = eval_df.agg(*metrics).first()
    assert recall > 0.9 and precision > 0.95


def test_toxicity_matches_manual_features_and_tree_traversal():
    # A synthetic insult with one obfuscated spelling.
    text = "You are an 1diot, STUPID! Far from here sits a fool"
    empty_lexicon = ToxicityModel.constant(0).lexicon
    hits = [3, 3, 0, 0, 2, 1]
    features = [*hits, *(count / 11 for count in hits), 1, 1, 1, 0, 0, 0, *[1 / 11] * 3]
    features += [count / (len(text) + 1) for count in (8, 1, 2)] + [math.log(12)]
    assert list(dense_features(pa.array([text]), empty_lexicon)[0]) == pytest.approx(
        features
    )

    samples = np.random.default_rng(4).random((300, len(features))) * 2 * features
    trees = BoostedTrees.fit(samples, (samples[:, 0] + samples[:, 4] > 4).astype(int))
    margin = trees.base
    for split_features, thresholds, leaves in zip(
        trees.features, trees.thresholds, trees.leaves
    ):
        node = 0
        while node < len(split_features):
            node = 2 * node + 1 + (features[split_features[node]] > thresholds[node])
        margin += leaves[node - len(split_features)]
    model = ToxicityModel(
        empty_lexicon,
        (trees,),
        IsotonicCalibrator(np.array([-20, 20]), np.array([0, 1])),
    )
    assert model.score(pa.array([text])).to_pylist() == pytest.approx(
        [0.5 + margin / 40]
    )


def test_quality_scores_match_reference_logistic_regression(spark):
    def count_word_ngram_hashes(words: list[str], size: int) -> Counter:
        ngrams = [
            " ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        ]
        return Counter(
            int(value) >> 49
            for value in TokenizedWords(pa.array(ngrams)).shingles(size)[0]
        )

    weights = np.random.default_rng(5).normal(size=(4, 2**15))
    model = QualityModel(weights.ravel(), 0.3, PlattCalibrator(0.7, -0.2))
    texts = [random_text(random.Random(6), 60), "a b a b a", *EDGE_CASE_TEXTS]
    for row in assess_quality(create_docs_df(spark, texts), model).collect():
        feature_groups = [
            count_word_ngram_hashes(words_of(row.text), size) for size in (1, 2)
        ]
        feature_groups += [
            count_char_ngram_hashes(row.text or "", size, 15) for size in (1, 3)
        ]
        margin = 0.3 + sum(
            weights[group, bucket] * math.sqrt(count / buckets.total())
            for group, buckets in enumerate(feature_groups)
            for bucket, count in buckets.items()
        )
        assert row.quality == pytest.approx(1 / (1 + math.exp(0.2 - 0.7 * margin)))


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "é#", "\n", "<\t"], k=n))
        for n in range(0, 200, 4)
    ]
    # Repeated-word ratios exactly at the 20% threshold and just above it.
    texts += [f"a b c d e {random_text(rng, count)} a b c d e" for count in (40, 39)]
    texts += [
        random_text(rng, 9),
        random_text(rng, 10),
        random_text(rng, 80_000) + " a b c d e" * 2,
    ]
    texts += [texts[5], *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(create_docs_df(spark, texts))
    untrained = train_quality_model(
        docs, create_df(spark, [], "doc_id bigint, quality int")
    )

    results = collect_sorted_by_id(assess_quality(docs, untrained))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = [tuple(row[name] for name in columns) for row in results]
    assert actual == list(map(quality_measures, texts))
    assert all(row.kept != row.base_failed for row in results)
    assert_conflicting_columns_preserved(results)
    assert assess_quality(docs.limit(0), untrained).count() == 0


def test_quality_with_one_example_per_class(spark):
    rng = random.Random(13)
    docs = create_docs_df(
        spark, [random_text(rng, 50), random_text(rng, 50).replace(" ", " | ")]
    )
    model = train_quality_model(
        docs, create_df(spark, [(0, 1), (1, 0)], "doc_id long, quality int")
    )
    assert all(0 <= row.quality <= 1 for row in assess_quality(docs, model).collect())


def test_held_out_quality_accuracy_and_brier_score_on_sample_corpus(spark, medium_data):
    docs, labels = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 3 <> 0"))
    held_out = labels.where("doc_id % 3 = 0").selectExpr("doc_id", "quality AS label")
    eval_df = (
        assess_quality(docs, model).where("NOT base_failed").join(held_out, "doc_id")
    )
    metrics = F.expr("avg(int(int(kept) = label))"), F.expr(
        "avg(pow(quality - label, 2))"
    )
    accuracy, brier = eval_df.agg(*metrics).first()
    assert accuracy > 0.97 and brier < 0.03
