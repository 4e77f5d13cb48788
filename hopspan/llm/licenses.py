"""Licence scanning: a paragraph classifier whose findings are confirmed against templates.

A multinomial logistic regression over sparse words and word pairs gives a family to each mention
in a paragraph, or calls it unknown, as it does a denial or mere talk of a licence. Its chance of
`unknown` is calibrated on wordings that it has not seen. A finding counts only if the closest
template, the most specific one on a tie, is of the same family.

Scanning is a single projection of SQL functions: no shuffle, and no Python on the executors.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.llm.license_mentions import (
    MentionFinder,
    bind_once,
    name_ngrams,
    notice_ngrams,
)
from hopspan.llm.license_templates import (
    AMBIGUOUS_NAMES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    UNKNOWN,
    generate_examples,
)
from hopspan.llm.training import PlattCalibrator
from hopspan.plans.checkpoints import checkpoint

_CALIBRATION_DIVISOR = 5
_MIN_TEMPLATE_OVERLAP = 0.65
_MAX_NEGATIVE_MENTIONS = 500
# A map is searched entry by entry, so the weights are dealt into so many small ones.
_NUM_WEIGHT_MAPS = 1024
_PROPRIETARY_FAMILY = "proprietary"


@dataclass(frozen=True)
class LicenseModel:
    """Weights by n-gram for `families` and then for unknown, and each template's n-grams."""

    finder: MentionFinder
    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[tuple[str, list[str]]]
    known: PlattCalibrator


def train_license_model(
    docs: DataFrame,
    names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    max_texts: int = 1000,
) -> LicenseModel:
    """Learn families from their `names`, as words in lower case, and their standard `notices`.

    The names are put into built-in wordings that state, deny or discuss a licence. More examples of
    `unknown` are everyday uses of the names in at most `max_texts` of `docs`. A first fit leaves
    out a fifth of the wordings, each with all its examples, and is calibrated on those.
    """
    families = sorted({*names, *notices})
    finder = MentionFinder(
        tuple(chain(*names.values())), tuple(chain(*notices.values())), AMBIGUOUS_NAMES
    )
    mentions = _build_synthetic_mentions(docs, finder, names, notices)
    mentions = mentions.unionByName(_sample_negative_mentions(docs, finder, max_texts))
    label = F.array_position(F.lit([*families, UNKNOWN]), F.col("family")) - 1
    mentions = (
        mentions.withColumn("label", label).repartition(1).sortWithinPartitions("grams")
    )
    mentions = checkpoint(mentions).frame

    vectoriser = CountVectorizer(inputCol="grams", outputCol="features", minDF=2).fit(
        mentions
    )
    mentions = vectoriser.transform(mentions)
    vocabulary = vectoriser.vocabulary
    regression = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    )
    templates = [
        (family, name_ngrams(name)) for family in names for name in names[family]
    ]
    templates += [
        (family, notice_ngrams(text)) for family in notices for text in notices[family]
    ]

    def fit(rows: DataFrame, known: PlattCalibrator) -> LicenseModel:
        fitted = regression.fit(rows)
        weights = fitted.coefficientMatrix.toArray().T.round(3).tolist()
        intercepts = fitted.interceptVector.toArray().tolist()
        by_gram = dict(zip(vocabulary, weights))
        return LicenseModel(finder, families, intercepts, by_gram, templates, known)

    logits = _compute_logits(
        F.col("grams"), fit(mentions.where("NOT held_out"), PlattCalibrator())
    )
    margin = bind_once(
        logits, lambda values: _known_family_log_odds(values, len(families))
    )
    tried = mentions.where("held_out").select(
        margin, (F.col("family") != UNKNOWN).cast("int")
    )
    return fit(
        mentions, PlattCalibrator.fit(*np.array(tried.collect()).reshape(-1, 2).T)
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_probability: float = 0.5
) -> DataFrame:
    """Classify every paragraph of every text, and add what was found.

    `notices` has a struct for each mention that is at least `min_probability` likely to state a
    known family: the `name` as found, if any; the number of its `paragraph`; the likeliest `family`
    and its `probability`; the `template_share` of the closest template; and whether that
    `confirmed` it. `licenses` lists the confirmed families in order. `license` is the likeliest of
    them, any grant coming before a mere reservation of rights, or else `unknown`.

    A null or empty text has no notices. A tie goes to the family that sorts first. Equal texts
    get equal results, and an empty table gives an empty table. The words of one paragraph are held
    at a time, in about twenty times its size.
    """
    count = len(model.families)
    templates = [
        {"family": family, "grams": grams} for family, grams in model.templates
    ]
    templates = _nested_literal(
        templates, "array<struct<family: string, grams: array<string>>>"
    )

    def classify(mention: Column) -> Column:
        return bind_once(
            _compute_logits(mention["grams"], model),
            lambda logits: finding(mention, logits),
        )

    def finding(mention: Column, logits: Column) -> Column:
        named = F.slice(logits, 1, count)
        best = F.array_max(named)
        log_odds = (
            model.known.slope * _known_family_log_odds(logits, count)
            + model.known.shift
        )
        known = 1 / (1 + F.exp(-log_odds))
        family = F.get(
            F.lit(model.families), F.array_position(named, best).cast("int") - 1
        )
        return (
            mention.withField("known", known)
            .withField("family", family)
            .withField("probability", known * F.exp(best - _log_sum_exp(named)))
        )

    def confirm(found: Column) -> Column:
        def compared(template: Column) -> Column:
            size = F.size(template["grams"])
            share = F.try_divide(
                F.size(F.array_intersect(template["grams"], found["grams"])), size
            )
            agrees = template["family"] == found["family"]
            return F.struct(
                share.alias("share"), size.alias("size"), agrees.alias("agrees")
            )

        return bind_once(
            F.array_max(F.transform(templates, compared)),
            lambda closest: found.dropFields("grams", "known")
            .withField("template_share", closest["share"])
            .withField(
                "confirmed",
                closest["agrees"] & (closest["share"] >= _MIN_TEMPLATE_OVERLAP),
            ),
        )

    findings = F.transform(model.finder.mentions(F.col("text")), classify)
    likely = F.filter(findings, lambda found: found["known"] >= min_probability)
    confirmed = "filter(notices, notice -> notice.confirmed)"
    order = f"struct(n.family = '{_PROPRIETARY_FAMILY}', -n.probability, n.family)"
    likeliest = f"array_min(transform({confirmed}, n -> {order})).family"
    return docs.withColumn("notices", F.transform(likely, confirm)).withColumns(
        {
            "licenses": F.expr(f"array_sort(array_distinct({confirmed}.family))"),
            "license": F.coalesce(F.expr(likeliest), F.lit(UNKNOWN)),
        }
    )


def _compute_logits(grams: Column, model: LicenseModel) -> Column:
    maps: list[dict] = [{} for _ in range(_NUM_WEIGHT_MAPS)]
    for gram, row in model.weights.items():
        maps[zlib.crc32(gram.encode()) % _NUM_WEIGHT_MAPS][gram] = row
    weights = _nested_literal(maps, "array<map<string, array<double>>>")
    rows = F.transform(
        grams, lambda g: F.get(weights, (F.crc32(g) % len(maps)).cast("int"))[g]
    )
    return F.aggregate(
        F.array_compact(rows),
        _nested_literal(model.intercepts, "array<double>"),
        lambda sums, row: F.zip_with(sums, row, lambda sum, weight: sum + weight),
    )


def _known_family_log_odds(logits: Column, families: int) -> Column:
    """The log odds of any known family against unknown."""
    return _log_sum_exp(F.slice(logits, 1, families)) - logits[families]


def _log_sum_exp(values: Column) -> Column:
    def around(top: Column) -> Column:
        return top + F.log(
            F.aggregate(values, F.lit(0.0), lambda sum, x: sum + F.exp(x - top))
        )

    return bind_once(F.array_max(values), around)


def _build_synthetic_mentions(
    docs: DataFrame, finder: MentionFinder, names: Mapping, notices: Mapping
) -> DataFrame:
    """(family, held_out, grams) for the mentions in the built-in examples."""
    rows = [example._asdict() for example in generate_examples(names, notices)]
    fields = "wording: string, text: string, family: string, by_name: boolean"
    one = docs.sparkSession.range(1, numPartitions=1)
    written = one.select(F.inline(_nested_literal(rows, f"array<struct<{fields}>>")))
    written = written.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    mentions = written.select("*", F.inline(finder.mentions(F.col("text"))))
    # A standard notice is the only one of its kind, so it cannot be learned from the others.
    spared = f"(by_name OR family = '{UNKNOWN}') AND xxhash64(wording) % {_CALIBRATION_DIVISOR} = 0"
    family = f"if(by_name = (name IS NOT NULL), family, '{UNKNOWN}') AS family"
    nothing = one.selectExpr(f"'{UNKNOWN}'", "false", "array()")
    return mentions.selectExpr(family, f"{spared} AS held_out", "grams").union(nothing)


def _sample_negative_mentions(
    docs: DataFrame, finder: MentionFinder, max_texts: int
) -> DataFrame:
    """(family, held_out, grams) for everyday names in sampled texts that never speak of rights."""
    draw = F.xxhash64("text")
    sample = (
        docs.select("text")
        .where(draw % (docs.count() // max_texts + 1) == 0)
        .distinct()
    )
    sample = sample.where(~F.col("text").rlike("(?i)licen[cs]|copyright|public domain"))
    found = (
        sample.orderBy(draw)
        .limit(max_texts)
        .select(F.inline(finder.mentions(F.col("text"))))
    )
    found = found.where(F.col("name").isin(*AMBIGUOUS_NAMES))
    found = found.orderBy(F.xxhash64("grams")).limit(_MAX_NEGATIVE_MENTIONS)
    held_out = f"xxhash64(grams) % {_CALIBRATION_DIVISOR} = 0 AS held_out"
    return found.selectExpr(f"'{UNKNOWN}' AS family", held_out, "grams")


def _nested_literal(value: object, data_type: str) -> Column:
    """A nested constant, in one call to the JVM however large it is."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
