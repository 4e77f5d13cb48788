"""License families supported by the scanner, and templates for its synthetic training data."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"

# Creative Commons condition abbreviations mapped to their full spellings.
_CC_CONDITIONS = {
    "nc": ["noncommercial", "non commercial"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivative works"],
    "sa": ["sharealike", "share alike"],
}


def _creative_commons_names(*conditions: str) -> list[str]:
    spellings = list(
        itertools.product(*(_CC_CONDITIONS[condition] for condition in conditions))
    )
    prefixes = ["creative commons attribution", "cc attribution"]
    prefixes += ["attribution"] if conditions else []
    long_names = [
        " ".join([prefix, *words]) for prefix in prefixes for words in spellings
    ]
    return [
        " ".join([prefix, *conditions]) for prefix in ("cc by", "creative commons by")
    ] + long_names


# Names that identify each family, in lowercase and without "license" or a version.
LICENSE_NAMES = {
    "agpl": [
        "agpl",
        "gnu agpl",
        "affero gpl",
        "affero general public",
        "gnu affero general public",
    ],
    "apache": ["apache", "apache software"],
    "artistic": ["artistic", "perl artistic"],
    "boost": ["boost", "boost software"],
    "bsd": ["bsd"],
    "cc-by": _creative_commons_names(),
    "cc-by-nc": _creative_commons_names("nc"),
    "cc-by-nc-nd": _creative_commons_names("nc", "nd"),
    "cc-by-nc-sa": _creative_commons_names("nc", "sa"),
    "cc-by-nd": _creative_commons_names("nd"),
    "cc-by-sa": _creative_commons_names("sa"),
    "epl": ["epl", "eclipse public"],
    "gfdl": ["gfdl", "gnu fdl", "gnu free documentation"],
    "gpl": ["gpl", "gnu gpl", "gnu general public", "gnu public", "general public"],
    "isc": ["isc"],
    "lgpl": [
        "lgpl",
        "gnu lgpl",
        "lesser gpl",
        "lesser general public",
        "gnu lesser general public",
        "gnu library general public",
    ],
    "mit": ["mit", "expat"],
    "mpl": ["mpl", "mozilla", "mozilla public"],
    "public-domain": ["public domain", "cc zero", "creative commons zero", "unlicense"],
    "zlib": ["zlib"],
}

# Names that also have a non-license meaning.
AMBIGUOUS_NAMES = (
    *"apache artistic boost bsd epl expat isc mit mozilla zlib".split(),
    "apache software",
    "general public",
    "public domain",
)

# Boilerplate from published licenses and rights reservations that does not name a license.
LICENSE_NOTICES = {
    "boost": [
        "Permission is hereby granted, free of charge, to any person or organization"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files"
    ],
    "proprietary": [
        "All rights reserved",
        "All rights are reserved",
        "Proprietary and confidential",
        "Confidential and proprietary",
        "No part of this publication may be reproduced",
        "May not be reproduced without written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "Unauthorized reproduction or distribution is prohibited",
    ],
}

# Formats for a license name. The first is the bare name, which does not resolve an ambiguous name.
_NAME_FORMATS = """
    {} | {} License | {} license | {} License, Version 2.0 | {} License v3 | {} 4.0 International
    {} 4.0 International License | {} 3.0 Unported License | {}-2.0 | {} 4.0 | {}-3.0-or-later
    {} 2.0 license | {}-style license | 3-Clause {} License | {}-3-Clause | {} License version 3
    {} License (§) | {} (§)
"""

# Templates that declare a license, even with a bare name. § is a placeholder for another license.
_STATEMENT_TEMPLATES = """
    Licensed under {} | Licensed under the {} | Released under the {} | Available under {}
    Distributed under the terms of the {} | This work is licensed under a {} | License: {}
    SPDX-License-Identifier: {} | license = {} | Licenses: {} | License {} | Licensing: {}
    You can redistribute it and/or modify it under the terms of the {} as published by its authors
    This Source Code Form is subject to the terms of the {} | Use is governed by the {}
    The sources are under the {} | It is under {} | Supplied on the conditions of the {}
    The code is covered by the {} | Everything here falls under {} | It comes under the {}
    Published under a {} | Provided under the conditions of the {} | Shared under {} terms
    The library is {} licensed | {} licensed | A small {}-licensed tool | The license is {}
    Its license is the {} | We license our work under {} | I release these files under the {}
    Dual licensed under {} | Licensed under either {}, at your option | Licensed as {}
    The data are made available under the {} | Offered under a permissive {} | Licensed {}
    An open access article distributed under the {}, which permits reuse in any medium
    You may copy and modify it according to the {} | Reuse is allowed in accordance with the {}
    It is not under § but under the {} | Licensed under the {}, not the § | Licensed with {}
    Formerly §, it is now under {} | Relicensed from § to {} | Open source under {}
    It has no warranty and is released under {} | Used under {} | The terms of the {} apply
    If not stated otherwise, content is available under {} | Usage rights: {}
    The owner licenses this file to you under the {} | Distribuido bajo licencia {} | Lizenz: {}
    Publié sous licence {} | Steht unter der {} Lizenz | https://example.org/licenses/{}
"""

# Sentences are also generated from these parts as affirmative/negated pairs, so that the negation
# is the only feature that separates the two.
_SUBJECTS = """
    It is | This is | The code is | This work was | The files are | Our software is | It has been
    Version 2 is | All of these pages are | The library in this folder is | The text can be
"""
_PREDICATES = """
    licensed under | released under | available under | distributed under the terms of | under
    covered by | subject to | published under | offered under | provided under | governed by
"""
_ARTICLES = ["", "the ", "the ", "a "]
_NEGATION_WORDS = ["not", "not", "never", "no longer"]

# Templates that declare a license only if the name is unambiguous.
_LABEL_TEMPLATES = """
    {} | The {} | The {} (§) | ({}) | Image by Kim Sample, {} | Picture: Kim Sample / {}
    Figure 2 (Kim Sample, {}) | Source: Sample Archive, {}, via a mirror | Copyright 2019 Kim, {}
    Copyright Kim Sample {} | {} Copyright (c) 2019 Kim Sample | {} 12 March 2001 | Sample 1.2 {}
    This project uses the {} | The package ships with a {} | It carries the {} | We chose the {}
    The {} applies to all files | See the {} for more details | We have adopted the {} for it
    You should have received a copy of the {} along with this program | The code is {}
    The {} covers this repository | Free software with the {}
"""

# Templates that negate a license or only discuss one.
_NEGATED_TEMPLATES = """
    This is not licensed under the {} | It isn't released under {} | Not available under a {}
    The files are no longer distributed under the terms of the {} | It was never under the {}
    Neither the {} nor any other applies | This is not {} licensed | We do not use the {}
    No part of it is covered by the {} | None of the images are available under {} | Not {}
    Nothing here is licensed under {} | It cannot be shared under the {} | The license is not {}
    You may not redistribute it under the {} | Licensed under the §, not the {} | Unlike the {}
    Released under § rather than the {} | We chose § instead of the {} | It comes without a {}
    The {} does not apply | The {} does not cover these files | The {} no longer applies to it
    {} is not the license of this work | The terms of the {} do not apply | {} was never used here
    Formerly licensed under the {} | It was previously released under {} | It used to be under {}
    Relicensed from {} to § | We moved away from the {} | It is not subject to the {}
    The {} is a popular choice | The {} was written long ago | What is the {} | What does {} mean
    The {} requires that changes are published | The {} allows commercial use | A history of the {}
    It is compatible with the {} | Its terms are incompatible with the {} | A talk about the {}
    They were sued for violating the {} | Critics of the {} disagree | Should I use the {}
    The difference between the {} and others | This article explains how the {} works
    The lecture compares the {} with others | Many developers prefer the {} | Similar to the {}
    The panel discussed the {} at length | Can I sell software under the {}
"""

# Templates in which a bare ambiguous name does not refer to a license.
_NON_LICENSE_TEMPLATES = """
    {} | The {} | ({}) | Kim Sample, {} | Kim studied at {} | Researchers at {} released a tool
    Copyright 2019 {} | Copyright 2019 The {} Foundation | Published by {} Press | Source: {}
    The {} server is running | Install {} first | It runs under {} on Linux | It is built with {}
    {} released version 3 | {} published its report | It is available to the {} | Open to the {}
    The {} community is large | We use {} for this | This project uses {} | A member of the {}
    Photo: {} | They gave it a {} | The {} office issues a license to drivers | Licensed to {}
    A technology licensed from {} | Licensed by {} | The code is on the {} website | An {} team
    Upgrade the server to {} 2.4 today | Tested with {} 2.4 on Linux | {} 2.4 is installed
    Under the {} director it grew | The author took some {} license with the facts
"""

# Public domain dedications, followed by negative examples that use the same phrase.
_DEDICATION_TEMPLATES = """
    Dedicated to the {} | Released into the {} | This work is in the {} | Placed in the {} | {}
    These images are in the {} | I hereby put this code into the {} | It is {} | Photo: Kim, {}
    The author has donated the text to the {} | This file belongs to the {} | Marked as {}
    We dedicate all interest in this software to the {} | Kim places these notes in the {}
"""
_NEGATED_DEDICATION_TEMPLATES = """
    This work is not in the {} | It was never released into the {} | It has not entered the {} yet
    The information was already in the {} | Details leaked into the {} | What is the {}
    Works enter the {} after many years | The facts of the case are now in the {}
"""

# Sentences that share words with the notices but do not declare a license.
_HARD_NEGATIVES = """
    All human rights are reserved for a later chapter | Some rights reserved | No rights reserved
    Not all rights reserved | All rights reserved to the states remain | They lost all rights
    The seats are reserved | The meeting was private and confidential | It is free of charge
    No part of this story is true | The result may be reproduced | Smoking is strictly prohibited
    Permission is hereby granted to park | They asked for permission to use the hall
    Keep a copy of this software | It is valid provided that the following conditions are met
    Do not leave without written permission | You may not be admitted | Served with or without ice
"""

_PREFIXES = [
    "",
    "",
    "",
    "",
    "Copyright 2021 Sample Ltd ",
    "Note: ",
    "Sample tool, version 2: ",
]
_SUFFIXES = [
    "",
    "",
    "",
    "",
    "",
    ", see the file COPYING",
    " unless otherwise noted",
    " by Kim",
]
_SUFFIXES += [", so please check", " and the manual says more", ", March 2001"]
_NAMES_PER_TEMPLATE = 16
_NOTICE_VARIANTS = 12


class TrainingExample(NamedTuple):
    """A `text` generated from the template `wording`.

    `family` labels the name mention if `by_name` is true, and the whole sentence otherwise.
    """

    wording: str
    text: str
    family: str
    by_name: bool


def generate_examples(
    names: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]
) -> Iterator[TrainingExample]:
    """Yield deterministic examples: templates filled with names, and notices with word dropout."""
    rng = random.Random(0)
    name_cycles = {
        family: itertools.cycle(spellings) for family, spellings in names.items()
    }
    ambiguous_names = [
        name
        for name in AMBIGUOUS_NAMES
        if any(name in family_names for family_names in names.values())
    ]
    # Ambiguous names also get many negative examples, so sample their families twice per cycle.
    family_order = [
        *names,
        *(family for family in names if names[family][0] in ambiguous_names),
    ]
    labelled_names = (
        (family, next(name_cycles[family])) for family in itertools.cycle(family_order)
    )
    name_formats = _split_templates(_NAME_FORMATS)

    def add_context(text: str) -> str:
        return rng.choice(_PREFIXES) + text + rng.choice(_SUFFIXES)

    for templates in (_STATEMENT_TEMPLATES, _LABEL_TEMPLATES, _NEGATED_TEMPLATES):
        for template in _split_templates(templates):
            for family, name in itertools.islice(labelled_names, _NAMES_PER_TEMPLATE):
                use_bare_name = rng.random() < 0.35 and not (
                    templates is _LABEL_TEMPLATES and name in ambiguous_names
                )
                text = add_context(
                    template.format(
                        name
                        if use_bare_name
                        else rng.choice(name_formats[1:]).format(name)
                    )
                )
                yield TrainingExample(
                    template,
                    text,
                    UNKNOWN if templates is _NEGATED_TEMPLATES else family,
                    True,
                )

    for predicate, subject in 3 * list(
        itertools.product(*map(_split_templates, (_PREDICATES, _SUBJECTS)))
    ):
        for family, name in itertools.islice(labelled_names, 1):
            license_phrase = f"{predicate} {rng.choice(_ARTICLES)}{rng.choice(name_formats).format(name)}"
            sentence = add_context(f"{subject} {{}} {license_phrase}")
            yield TrainingExample(predicate, sentence.format(""), family, True)
            yield TrainingExample(
                predicate, sentence.format(rng.choice(_NEGATION_WORDS)), UNKNOWN, True
            )

    dedications = _split_templates(_DEDICATION_TEMPLATES)
    for template, name in itertools.product(
        _split_templates(_NON_LICENSE_TEMPLATES), ambiguous_names
    ):
        if name != "public domain" or template not in dedications:
            yield TrainingExample(template, template.format(name), UNKNOWN, True)
    if "public domain" in ambiguous_names:
        for template in 4 * (
            dedications + _split_templates(_NEGATED_DEDICATION_TEMPLATES)
        ):
            family = "public-domain" if template in dedications else UNKNOWN
            yield TrainingExample(
                template, add_context(template.format("public domain")), family, True
            )

    for family, texts in {
        **notices,
        UNKNOWN: _split_templates(_HARD_NEGATIVES),
    }.items():
        for text, _ in itertools.product(texts, range(_NOTICE_VARIANTS)):
            words = text.split()
            sampled_words = [
                word for word in words if len(words) < 8 or rng.random() > 0.08
            ]
            yield TrainingExample(
                text, add_context(" ".join(sampled_words)), family, False
            )


def _split_templates(wordings: str) -> list[str]:
    return [
        part.strip()
        for line in wordings.strip().splitlines()
        for part in line.split("|")
    ]
