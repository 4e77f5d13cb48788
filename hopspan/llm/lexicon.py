"""Lexicons for the toxicity model: static word lists and a learned lexicon of words and stems."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopspan.llm.arrays import GOLDEN_GAMMA, unique_with_counts, mix64
from hopspan.llm.text import TokenizedWords, flatten_bytes, hash_bytes, slice_by_bytes
from hopspan.plans.checkpoints import MeasuredFrame

NUM_FOLDS = 5
SLICE_BYTES = 1 << 21

# Common English insults.
INSULTS = """
    asshole bastard bitch cretin dimwit dumb dumbass fool idiot idiotic idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted
    ustedes vosotros
""".split()

# Map leetspeak digits and symbols back to letters, and drop separators inserted between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_OBFUSCATED_PATTERN = r"\pL[013457@$!*]+\pL|^[1@$]\pL{3}|^(\pL[._-]){2,}\pL"
_SURROUNDING_PUNCTUATION = "!\"#%&'()*,.:;<>?[]{|}¡«»¿‘’“”„…"

# Prefix lengths, in bytes, used as the stems of a word.
_STEM_BYTES = (4, 5, 6, 7, 8, 10)
_CONFIDENCE_Z = 2.0
# A stem repeated within a text is stronger evidence, but its count per text is capped.
_MAX_USES_PER_TEXT = 3


class Vocabulary:
    """Dictionary encoding of the words in a batch. Word k maps to vocabulary entry `codes[k]`."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedWords(texts)
        encoded = self.words.spellings().dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.written = encoded.dictionary.cast(pa.large_string())

        normalized = pc.utf8_trim(pc.utf8_lower(self.written), _SURROUNDING_PUNCTUATION)
        self.disguised = pc.match_substring_regex(normalized, _OBFUSCATED_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in normalized.filter(self.disguised).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.disguised, pa.array(deobfuscated, normalized.type)
        )

    def terms(self) -> np.ndarray:
        """Return term hashes: one row for whole words, then one row per stem length.

        The hash is 0 where the word is shorter than the stem length.
        """
        data, offsets = flatten_bytes(self.plain)
        starts, ends = offsets[:-1], offsets[1:]
        terms = np.zeros((1 + len(_STEM_BYTES), len(starts)), np.uint64)
        terms[0] = hash_bytes(data, starts, ends) ^ GOLDEN_GAMMA
        for row, stem_length in zip(terms[1:], _STEM_BYTES):
            eligible = np.flatnonzero(ends - starts >= stem_length)
            row[eligible] = hash_bytes(
                data, starts[eligible], starts[eligible] + stem_length
            )
        return terms.view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Term hashes, each weighted by a lower bound on the fraction of its uses that are toxic."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, returning 0 for terms not in the lexicon."""
        indices = pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(
            len(self.terms)
        )
        return np.append(self.weights, 0.0)[indices.to_numpy()].reshape(terms.shape)


def assign_folds(words: TokenizedWords) -> np.ndarray:
    """Assign each text a fold by minimum shingle hash, so near-duplicates usually share a fold."""
    shingles, offsets = words.shingles(5)
    min_hashes = np.zeros(len(words.counts), np.uint64)
    min_hashes[words.counts > 0] = np.minimum.reduceat(
        shingles, offsets[:-1][words.counts > 0]
    )
    return (mix64(min_hashes) % np.uint64(NUM_FOLDS)).astype(np.int64)


def learn_lexicons(sample: MeasuredFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Learn a lexicon of the terms that indicate toxicity in a labelled sample.

    Also returns one lexicon per fold, learned from the other folds only. These give a classifier
    out-of-fold features, which reflect how the lexicon performs on unseen texts.
    """
    counts_df = sample.frame.mapInArrow(
        _count_terms, "term long, fold long, toxic long, uses long"
    )
    prior = sample.metrics["positives"] / sample.rows
    threshold = prior + (1 - prior) / 4

    def weight_excluding(held_out_fold: int) -> Column:
        toxic, uses = (
            F.expr(f"sum(if(fold = {held_out_fold}, 0, {col_name}))")
            for col_name in ("toxic", "uses")
        )
        lower_bound = _wilson_lower_bound(toxic, uses)
        return (
            F.when(lower_bound > threshold, lower_bound)
            .otherwise(0.0)
            .alias(f"without_{held_out_fold}")
        )

    weights_df = counts_df.groupBy("term").agg(
        *map(weight_excluding, range(NUM_FOLDS + 1))
    )
    max_weight = F.greatest(*weights_df.columns[1:])
    table = weights_df.where(max_weight > 0).toArrow()
    terms, *weight_columns = (
        column.to_numpy() for column in table.sort_by("term").columns
    )
    *fold_lexicons, full_lexicon = (
        Lexicon(terms[weights > 0], weights[weights > 0]) for weights in weight_columns
    )
    return full_lexicon, fold_lexicons


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `successes / trials`."""
    z = _CONFIDENCE_Z
    margin = z * F.sqrt(
        successes * (trials - successes) / F.greatest(trials, F.lit(1)) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            yield _count_term_uses_by_fold(
                Vocabulary(batch["text"][row_slice]),
                batch["label"][row_slice].to_numpy(),
            )


def _count_term_uses_by_fold(
    vocabulary: Vocabulary, labels: np.ndarray
) -> pa.RecordBatch:
    """Count total uses and uses in toxic texts for each (term, fold) pair."""
    entry_terms = vocabulary.terms()
    terms, term_ids = np.unique(entry_terms, return_inverse=True)
    folds = assign_folds(vocabulary.words)
    keys = []
    toxic_keys = []
    for row in term_ids.reshape(entry_terms.shape):
        pairs, pair_counts = unique_with_counts(
            row[vocabulary.codes] * len(labels) + vocabulary.words.rows
        )
        term_idx, text_idx = np.divmod(
            np.repeat(pairs, np.minimum(pair_counts, _MAX_USES_PER_TEXT)), len(labels)
        )
        keys.append(term_idx * NUM_FOLDS + folds[text_idx])
        toxic_keys.append(keys[-1][labels[text_idx] == 1])
    unique_keys, uses = unique_with_counts(np.concatenate(keys))
    toxic_uses = np.bincount(
        np.searchsorted(unique_keys, np.concatenate(toxic_keys)),
        minlength=len(unique_keys),
    )
    columns = {
        "term": terms[unique_keys // NUM_FOLDS],
        "fold": unique_keys % NUM_FOLDS,
        "toxic": toxic_uses,
        "uses": uses,
    }
    return pa.record_batch(columns).filter(columns["term"] != 0)
