"""Periodic run detection using Re-Pair grammars over word ids.

Re-Pair (Larsson and Moffat, 2000) repeatedly replaces the most frequent pair of adjacent symbols
with a new symbol. A pair conflicts only with the two pairs that overlap it, so each round here
replaces every pair that is more frequent than those two, shrinking the text by a constant factor.

The lowest derivation tree node that contains a run has its split point inside that run. Each
rule's split point therefore needs checking only once, wherever and however often the rule is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hopspan.llm.arrays import RangeHashes, mix64, concat_ranges, run_bounds

# A run with this many periods has two full periods on one side of any split point inside it.
MIN_SUPPORTED_REPEATS = 4
# Approximate number of words compared per step when extending long repeats.
_WORDS_PER_CHUNK = 1 << 18


class PeriodicRuns(NamedTuple):
    """Half-open position ranges, each with its smallest period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    @classmethod
    def joined(cls, parts: list[PeriodicRuns]) -> PeriodicRuns:
        return cls(
            *np.concatenate([np.zeros((3, 0), np.int64), *map(np.stack, parts)], axis=1)
        )

    def take(self, indices: np.ndarray) -> PeriodicRuns:
        return PeriodicRuns(*(column[indices] for column in self))


class GrammarRules(NamedTuple):
    """The rules created in one Re-Pair round.

    Rule r expands to `lengths[r]` words, the first `splits[r]` of which come from its left symbol.
    It occurs at the positions `uses[bounds[r]:bounds[r + 1]]`.
    """

    splits: np.ndarray
    lengths: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray


def find_runs(
    ids: np.ndarray, same_text: np.ndarray, min_length: int, min_repeats: int
) -> PeriodicRuns:
    """Return the maximal runs in `ids` with at least `min_length` words and `min_repeats` periods.

    `same_text[i]` is true if words i and i + 1 belong to the same text.
    """
    hashes = RangeHashes(mix64(ids.astype(np.uint64) + np.uint64(1)))
    partial_runs = []
    for rules in re_pair(ids, same_text):
        for rule_ids, runs in _find_crossing_runs(
            ids, hashes, rules, min_length, min_repeats
        ):
            counts = np.diff(rules.bounds)[rule_ids]
            positions = rules.uses[concat_ranges(rules.bounds[rule_ids], counts)]
            starts, ends, periods = (np.repeat(column, counts) for column in runs)
            partial_runs.append(
                PeriodicRuns(positions + starts, positions + ends, periods)
            )
    return _merge_into_maximal_runs(PeriodicRuns.joined(partial_runs), len(ids))


def re_pair(ids: np.ndarray, same_text: np.ndarray) -> Iterator[GrammarRules]:
    """Replace pairs until each text is a single symbol, yielding the rules from each round."""
    symbols = ids.astype(np.int32)
    positions = np.arange(len(ids) + 1, dtype=np.int32)
    next_symbol = int(symbols.max(initial=0)) + 1
    while same_text.any():
        ranks = _rank_pairs(symbols, same_text)
        selected = _select_top_ranked_pairs(ranks)
        selected = selected[np.argsort(ranks[selected])]
        bounds = run_bounds(ranks[selected])
        start, middle, end = positions[
            selected[bounds[:-1]] + np.arange(3)[:, None]
        ].astype(np.int64)
        yield GrammarRules(middle - start, end - start, positions[selected], bounds)

        symbols[selected] = next_symbol + np.repeat(
            np.arange(len(start)), np.diff(bounds)
        )
        next_symbol += len(start)
        symbols = np.delete(symbols, selected + 1)
        positions = np.delete(positions, selected + 1)
        same_text = np.delete(same_text, selected)


def _rank_pairs(symbols: np.ndarray, same_text: np.ndarray) -> np.ndarray:
    """Rank adjacent pairs by frequency, breaking ties by hash. Pairs spanning two texts get -1."""
    pairs = symbols[:-1].astype(np.int64)
    pairs <<= 32
    pairs |= symbols[1:]
    pairs[~same_text] = -1
    encoded = pa.array(pairs).dictionary_encode()
    pair_ids = encoded.indices.to_numpy()
    distinct_pairs = encoded.dictionary.to_numpy()
    tie_breakers = (mix64(distinct_pairs.view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    )
    ranks = np.empty(len(distinct_pairs), np.int32)
    ranks[np.argsort(np.bincount(pair_ids) << 32 | tie_breakers)] = np.arange(
        len(distinct_pairs)
    )
    ranks[distinct_pairs < 0] = -1
    return ranks[pair_ids]


def _select_top_ranked_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the indices of the pairs whose rank is a local maximum."""
    # Equal adjacent ranks come from a repeated symbol. Treat them as one peak and select alternate pairs.
    slopes = np.sign(np.diff(ranks, prepend=np.int32(-1), append=np.int32(-1))).astype(
        np.int8
    )
    bounds = np.flatnonzero(slopes).astype(np.int32)
    is_peak = np.diff(slopes[slopes != 0]) < 0
    peak_starts = bounds[:-1][is_peak]
    pair_counts = (bounds[1:][is_peak] - peak_starts + 1) // 2
    offsets = np.cumsum(pair_counts, dtype=np.int32) - pair_counts
    return np.repeat(peak_starts - 2 * offsets, pair_counts) + np.arange(
        0, 2 * pair_counts.sum(), 2, np.int32
    )


def _find_crossing_runs(
    ids: np.ndarray,
    hashes: RangeHashes,
    rules: GrammarRules,
    min_length: int,
    min_repeats: int,
) -> Iterator[tuple[np.ndarray, PeriodicRuns]]:
    """Yield (rule ids, runs) at the split points, clipped and relative to each rule's expansion.

    Each such run contains a square (tandem repeat) that starts or ends at the split point.
    Candidate squares are found by hash, then verified and extended by comparing the word ids.
    """
    long_rules = np.flatnonzero(rules.lengths >= min_length)
    rule_starts = rules.uses[rules.bounds[:-1]].astype(np.int64)
    for step, side_lengths in ((1, rules.lengths - rules.splits), (-1, rules.splits)):
        max_periods = np.minimum(
            side_lengths[long_rules] // 2, rules.lengths[long_rules] // min_repeats
        )
        rule_ids = np.repeat(long_rules, max_periods)
        periods = concat_ranges(np.ones_like(max_periods), max_periods)
        centres = rule_starts[rule_ids] + rules.splits[rule_ids] + step * periods
        hashes_match = hashes.of(centres - periods, centres) == hashes.of(
            centres, centres + periods
        )
        rule_ids = rule_ids[hashes_match]
        periods = periods[hashes_match]

        while len(rule_ids):
            bounds = run_bounds(rule_ids)
            rule = rule_ids[bounds[:-1]]
            period = periods[bounds[:-1]]
            split = rules.splits[rule]
            anchor = rule_starts[rule] + split - (step < 0)
            shifted = anchor + step * period
            forward = period + _common_extension_lengths(
                ids, anchor, shifted, side_lengths[rule] - period, step
            )
            opposite_length = rules.lengths[rule] - side_lengths[rule]
            backward = _common_extension_lengths(
                ids, anchor - step, shifted - step, opposite_length, -step
            )

            is_square = forward >= 2 * period
            is_run = is_square & (
                forward + backward >= np.maximum(min_length, min_repeats * period)
            )
            left, right = (backward, forward)[::step]
            yield rule[is_run], PeriodicRuns(split - left, split + right, period).take(
                is_run
            )

            # Skip longer periods that fit inside a periodic range: they are multiples of the shorter one.
            max_covered_period = np.where(is_square, forward - period, period)
            is_remaining = periods > np.repeat(max_covered_period, np.diff(bounds))
            rule_ids = rule_ids[is_remaining]
            periods = periods[is_remaining]


def _common_extension_lengths(
    ids: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return each position pair's longest common extension in direction `step`, capped at `limits`."""
    lengths = limits.copy()
    active = np.flatnonzero(limits > 0)
    num_compared, stride = 0, 4
    while len(active):
        sizes = np.minimum(limits[active] - num_compared, stride)
        pair_ids = np.repeat(active, sizes)
        offsets = concat_ranges(np.full(len(sizes), num_compared), sizes)
        is_mismatch = (
            ids[starts_a[pair_ids] + step * offsets]
            != ids[starts_b[pair_ids] + step * offsets]
        )
        np.minimum.at(lengths, pair_ids[is_mismatch], offsets[is_mismatch])
        num_compared = num_compared + stride
        stride = min(4 * stride, 4 + _WORDS_PER_CHUNK // len(active))
        active = active[lengths[active] > num_compared]
    return lengths


def _merge_into_maximal_runs(runs: PeriodicRuns, size: int) -> PeriodicRuns:
    """Merge each run with its sub-runs found by lower-level rules, then sort by start and period."""
    runs = runs.take(np.lexsort((-runs.ends, runs.starts, runs.periods)))
    running_max_end = np.maximum.accumulate(runs.periods * (size + 1) + runs.ends)
    runs = runs.take(run_bounds(running_max_end)[:-1])
    return runs.take(np.lexsort((runs.periods, runs.starts)))
