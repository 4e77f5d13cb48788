"""Single-machine reference implementations of the corpus operators, written for clarity."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

from tests.llm.corpus import words_of


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def quality_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def count_char_ngram_hashes(text: str, size: int, bits: int) -> Counter:
    """Count hashed character n-grams of length `size`, padding the text with a space each side."""
    code_points = [*map(ord, f" {text} "), *[0] * (size - 1)]
    buckets = Counter()
    for start in range(len(text) + 2):
        hash_value = (code_points[start] + (size << 21)) * 0x9E3779B1 % 2**32
        for code_point in code_points[start + 1 : start + size]:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + code_point) * 0x9E3779B1 % 2**32
            )
        buckets[hash_value >> 32 - bits] += 1
    return buckets


def find_periodic_runs(
    words: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each periodic run, sorted by start and period."""
    periods: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for equal, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            count = len(list(group))
            if equal and count + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapse_runs(words: list, runs: list[tuple]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def bm25_top_k(
    docs: list[tuple],
    query: str | None,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
) -> list[tuple]:
    """Rank (doc_id, text) pairs by integer BM25 and return the top `k` as (rank, doc_id, score)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text)
        )

    doc_terms = [
        (doc_id, tf) for doc_id, text in docs if (tf := Counter(tokenize(text)))
    ]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    total, query_tf, hits = (
        sum(tf.total() for _, tf in doc_terms),
        Counter(tokenize(query)),
        [],
    )
    for doc_id, tf in doc_terms:
        length_norm = 100 - b_percent + b_percent * tf.total() * len(doc_terms) // total
        score = sum(
            query_tf[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in query_tf.keys() & tf.keys()
        )
        hits += [(doc_id, score)] * (score > 0)
    hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
    return [(rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]


def split_host_and_path(url: str | None) -> tuple[str, str]:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = address.partition("/")
    return lowercase_ascii(host), slash + path


def longest_matching_rule(url: str | None, rules: dict[str, str]) -> str | None:
    host, path = split_host_and_path(url)

    def matches(rule: str) -> bool:
        domain, slash, prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix)

    return max(
        filter(matches, rules),
        key=lambda rule: (len(rule), rules[rule], rule),
        default=None,
    )
