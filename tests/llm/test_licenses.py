"""Tests for the license scanner. All notices, people and companies are fictional."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopspan.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    generate_examples,
)
from hopspan.llm.licenses import scan_licenses, train_license_model
from hopspan.sources.datasets import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_docs_df,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)

FIXTURE_LINES = (
    Path(__file__)
    .with_name("license_wordings.txt")
    .read_text(encoding="utf-8")
    .splitlines()
)
LICENSE_CASES = [
    (text.replace(r"\n", "\n"), set(families.replace(",", " ").split()))
    for families, _, text in (
        line.partition(" | ") for line in FIXTURE_LINES if not line.startswith("#")
    )
]


@pytest.fixture(scope="module")
def license_model(spark, small_data):
    return train_license_model(read_table(spark, small_data, "documents"))


def detect_license_families(spark, model, texts) -> list[list[str]]:
    return [
        row.licenses
        for row in collect_sorted_by_id(
            scan_licenses(create_docs_df(spark, texts), model)
        )
    ]


def test_precision_and_recall_on_free_form_notices(spark, license_model):
    texts, labels = zip(*LICENSE_CASES)
    training_texts = {
        example.text.lower()
        for example in generate_examples(LICENSE_NAMES, LICENSE_NOTICES)
    }
    assert len(texts) >= 100 and not training_texts & {
        text.lower().rstrip(".") for text in texts
    }
    predictions = list(map(set, detect_license_families(spark, license_model, texts)))
    mismatches = [
        (text, actual)
        for text, actual, expected in zip(texts, predictions, labels)
        if actual != expected
    ]
    true_positives = sum(
        len(actual & expected) for actual, expected in zip(predictions, labels)
    )
    assert true_positives >= 0.9 * max(
        sum(map(len, predictions)), sum(map(len, labels))
    ), mismatches


def test_distinguishes_creative_commons_families(spark, license_model):
    conditions = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
    variants = [[], ["sa"], ["nd"], ["nc"], ["nc", "sa"], ["nc", "nd"]]
    template = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    texts = [
        template.format("-".join(["Attribution", *map(conditions.get, v)]))
        for v in variants
    ]
    assert detect_license_families(spark, license_model, texts) == [
        ["-".join(["cc-by", *v])] for v in variants
    ]


def test_detects_dual_licenses_and_ignores_negated_mentions(spark, license_model):
    family_by_name = {
        "MIT License": "mit",
        "GNU GPL": "gpl",
        "LGPL": "lgpl",
        "CC BY 4.0": "cc-by",
    }
    pairs = [(a, b) for a in family_by_name for b in family_by_name if a != b]
    cases = {
        f"It is dual licensed under the {a} and the {b}.": [a, b] for a, b in pairs
    }
    cases |= {
        f"It is licensed under the {a}, and not under the {b}.": [a] for a, b in pairs
    }
    cases |= {
        f"This code is not licensed under the {a} or the {b}.": [] for a, b in pairs
    }
    expected = [sorted(map(family_by_name.get, names)) for names in cases.values()]
    assert detect_license_families(spark, license_model, cases) == expected


def test_scan_matches_python_reference(spark, license_model):
    model = license_model
    docs = create_docs_df(spark, [text for text, _ in LICENSE_CASES])
    docs = docs.withColumn("mentions", model.finder.mentions(F.col("text")))
    for row in scan_licenses(docs, model, min_probability=0).collect():
        for mention, notice in zip(row.mentions, row.notices, strict=True):
            weights = [
                model.weights[ngram]
                for ngram in mention.grams
                if ngram in model.weights
            ]
            *odds, unknown_odds = np.exp(np.sum([model.intercepts, *weights], axis=0))
            known_probability = model.known(np.log(sum(odds) / unknown_odds))
            template_overlaps = [
                np.isin(ngrams, mention.grams).mean() for _, ngrams in model.templates
            ]
            assert notice.family == model.families[np.argmax(odds)]
            assert notice.probability == pytest.approx(
                known_probability * max(odds) / sum(odds), abs=1e-9
            )
            assert notice.template_share == pytest.approx(max(template_overlaps))


def test_detects_licenses_in_non_template_notices(spark, license_model):
    # All notices, people and companies are fictional.
    rng = random.Random(11)
    cases = [
        (
            "Copyright 2020 Jo Example. This project is released under the MIT licence.",
            ["mit"],
        ),
        (
            '# Licensed under the Apache License,\n# Version 2.0 (the "License");',
            ["apache"],
        ),
        (
            "The tool is distributed under the terms of the GNU General Public License v3.",
            ["gpl"],
        ),
        (
            "It is licensed under the GNU Lesser General Public License, version 2.1.",
            ["lgpl"],
        ),
        (
            "Available under the Creative Commons Attribution-ShareAlike License.",
            ["cc-by-sa"],
        ),
        ("Photo by Jo, licensed under CC BY 4.0.", ["cc-by"]),
        ("// SPDX-License-Identifier: BSD-3-Clause", ["bsd"]),
        (
            "(c) Jo. ALL RIGHTS RESERVED.\nReleased under the ISC License.",
            ["isc", "proprietary"],
        ),
        (f"{random_text(rng, 50_000)}.\nLicensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("They studied at MIT and lost their driving license.", []),
        ("Licensed under the Frobnitz Community License.", []),
        ("Seats are reserved for the general public.", []),
    ]
    cases += [cases[0], *((text, []) for text in EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(create_docs_df(spark, [text for text, _ in cases]))
    actual = collect_sorted_by_id(scan_licenses(docs, license_model))
    assert [row.licenses for row in actual] == [families for _, families in cases]
    assert all(row.license in (row.licenses or ["unknown"]) for row in actual)
    assert actual[7].license == "isc"
    assert [notice.paragraph for notice in actual[7].notices] == [0, 1]
    assert all(0 < notice.probability <= 1 for row in actual for notice in row.notices)
    assert_conflicting_columns_preserved(actual)


def test_detects_licenses_in_unseen_corpus(spark, medium_data, license_model):
    phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    scanned_df = scan_licenses(
        read_table(spark, medium_data, "documents"), license_model
    )
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    rows = scanned_df.collect()
    expected = {
        (row.doc_id, family)
        for row in rows
        for family in phrases
        if phrases[family] in row.text
    }
    actual = {(row.doc_id, family) for row in rows for family in row.licenses}
    assert len(expected ^ actual) <= 0.03 * len(expected) > 0


def test_custom_templates_and_empty_input(spark):
    # Both licenses are fictional.
    notices = {
        "open": ["Shared freely under the Meadow Charter"],
        "shut": ["Vaults forbid copies"],
    }
    docs = create_docs_df(
        spark, ["These notes are shared freely under the Meadow Charter.", "A meadow."]
    )
    model = train_license_model(docs.limit(0), names={}, notices=notices)
    assert [
        row.license for row in collect_sorted_by_id(scan_licenses(docs, model))
    ] == ["open", "unknown"]
    assert scan_licenses(docs.limit(0), model).count() == 0
