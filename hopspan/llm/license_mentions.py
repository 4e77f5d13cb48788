"""Cutting paragraphs into *mentions* of licences, each with its word n-grams, in SQL functions.

A paragraph may name several licences, and state one while it denies another. So each name is a
mention of its own, described by its words and those around it. A sentence that shares a word pair
with a standard notice is one more. An n-gram is marked by where it stands:

    gnu gpl      in the name
    <under the   before the name
    >@ license   after the name, for which @ stands
    =all rights  anywhere in the sentence

Two more features tell that a name is `negated`, and that it is an `everyday` word on its own.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A blank line, or a line feed after the end of a sentence. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n|[.!?]\r\n))"
_SENTENCE_END = r"[.!?;](?=\s|$)"
_TOKEN = r"\p{L}+|[0,:/()§]"
_TOKEN_IN_PYTHON = r"[^\W\d_]+|[0,:/()§]"

# Spellings that mean the same, as patterns over lower case and their replacements, in order.
_NORMALIZATION_RULES = [
    (r"(?m)^[\s/#*;-]+", " "),
    (r"licenc", "licens"),
    (r"licenses", "license"),
    (r"n['’]t\b|(?<=\bcan)not\b", " not"),
    (r"©|\(c\)", " copyright "),
    (r"creativecommons\.org/(?:license|publicdomain)/", " cc "),
    (r"\bcc[ -]?0", "cc zero "),
    (r"(?:v\.? ?)?\d[\d.]*(?<!\.)", " 0 "),
]
# Words too common to tell that a paragraph is worth a closer look.
_STOP_WORDS = frozenset(
    "a all and any are be for in is may no not of or that the this to use with without".split()
)

# In a list of names, each is given the words before the first and after the last.
_NAME_SUFFIX = r"(?: (?:license|version|clause|international|0|, version)){0,5}(?: \( §(?: 0)? \))?"
_CONJUNCTION = r"(?: (?:,|/|and|or|nor)){1,3}(?: under)?(?: the| a)?(?: 0 clause)?"
_PRECEDING_NAMES = rf"(?: §{_NAME_SUFFIX}{_CONJUNCTION}){{1,4}} $"
_FOLLOWING_NAMES = rf"^(?:{_NAME_SUFFIX}{_CONJUNCTION} §){{1,4}}"
_ABBREVIATED_NAME = rf" §{_NAME_SUFFIX} \( $"
_CONTEXT_TOKENS = 4

_NEGATIONS = (
    "not(?! only)|never|neither|nor|no|none|nothing|without|unlike|instead of|rather than"
    "|formerly|previously|used to"
)
_NEGATION_TERMINATORS = "but|however|except|and|so|now|because|although|[,:()]"
_NEGATED = rf"(?:^| )(?:{_NEGATIONS})(?: (?!(?:{_NEGATION_TERMINATORS}) )\S+){{0,12}} $"
_NEXT_CLAUSE = " (?:,|and|but|so|while|because|although|unless) .*"
_FOLLOWED_BY_LICENSE = "^@(?: (?:0|clause|style)){0,3} licensed? "
_WORDS_BEFORE, _WORDS_AFTER = 6, 5
_CONTEXT_CHARACTERS = 240


@dataclass(frozen=True)
class MentionFinder:
    """Finds the given `names`, in lower case, and sentences that resemble the `notices`."""

    names: tuple[str, ...]
    notices: tuple[str, ...]
    everyday_names: tuple[str, ...]

    def mentions(self, text: Column) -> Column:
        """An array of (paragraph, name, grams). The name is null for a whole sentence."""
        cues = self._cues()

        def is_cued(passage: Column) -> Column:
            return F.exists(F.split(passage, r"\P{L}+"), lambda word: word.isin(cues))

        def in_paragraph(paragraph: Column, number: Column) -> Column:
            sentences = F.transform(
                F.filter(F.split(paragraph, _SENTENCE_END), is_cued), _tokenize_sentence
            )
            found = F.flatten(F.transform(sentences, self._in_sentence))
            numbered = F.transform(
                found, lambda mention: mention.withField("paragraph", number)
            )
            return F.when(is_cued(paragraph), numbered)

        paragraphs = F.split(F.lower(F.coalesce(text, F.lit(""))), _PARAGRAPH_BREAK)
        return F.flatten(F.array_compact(F.transform(paragraphs, in_paragraph)))

    def _in_sentence(self, sentence: Column) -> Column:
        pattern = self._name_pattern()
        names = F.regexp_extract_all(sentence, F.lit(pattern), 0)

        def between(gaps: Column) -> Column:
            return F.transform(
                names,
                lambda n, i: _build_mention_features(n, i, gaps, self.everyday_names),
            )

        named = bind_once(F.split(sentence, pattern), between)
        pairs = {pair[1:] for notice in self.notices for pair in notice_ngrams(notice)}
        telling = sorted(pair for pair in pairs if _content_words(pair))
        grams = _build_ngrams(sentence, "=")
        whole = F.struct(F.lit(None).cast("string").alias("name"), grams.alias("grams"))
        resembles = sentence.rlike(f" (?:{_regex_alternation(telling)}) ")
        return F.concat(named, F.array_compact(F.array(F.when(resembles, whole))))

    def _name_pattern(self) -> str:
        """A word that starts some name, and then words that follow one another in some name."""
        following = defaultdict(set)
        for name in self.names:
            for word, successor in itertools.pairwise(name.split()):
                following[word].add(successor)
        steps = [
            f"(?<= {word}) (?:{_regex_alternation(sorted(rest))})"
            for word, rest in following.items()
        ]
        first = _regex_alternation(sorted({name.split()[0] for name in self.names}))
        return f"(?<= )(?:{first})(?= )(?:(?:{'|'.join(steps) or '(?!)'})(?= )){{0,12}}"

    def _cues(self) -> list[str]:
        """Words of which every paragraph with a mention has one, before spellings are unified."""
        first = {
            name.split()[0] + ending for name in self.names for ending in ("", "v")
        }
        return sorted(
            first | {"creativecommons"} | _content_words(" ".join(self.notices).lower())
        )


def name_ngrams(name: str) -> list[str]:
    """The n-grams that a mention of just this name has."""
    words = name.split()
    return [*words, *map(" ".join, itertools.pairwise(words))]


def notice_ngrams(notice: str) -> list[str]:
    """The word pairs that a sentence with this notice has."""
    text = notice.lower()
    for pattern, replacement in _NORMALIZATION_RULES:
        text = re.sub(pattern, replacement, text)
    return sorted(
        {f"={a} {b}" for a, b in itertools.pairwise(re.findall(_TOKEN_IN_PYTHON, text))}
    )


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, computing the value once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _tokenize_sentence(sentence: Column) -> Column:
    """A sentence as its tokens, with a space on either side of every one."""
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    tokens = F.regexp_extract_all(sentence, F.lit(_TOKEN), 0)
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def _build_mention_features(
    name: Column, place: Column, gaps: Column, everyday: Sequence[str]
) -> Column:
    """(name, grams) for the name that follows gap number `place` of its sentence."""
    first = F.greatest(place - _CONTEXT_TOKENS, F.lit(0))
    reach = F.lit(_CONTEXT_CHARACTERS)
    before = F.right(
        F.array_join(F.slice(gaps, first + 1, place - first + 1), "§"), reach
    )
    before = F.regexp_replace(
        F.regexp_replace(before, _ABBREVIATED_NAME, " "), _PRECEDING_NAMES, " "
    )
    after = F.left(
        F.array_join(F.slice(gaps, place + 2, _CONTEXT_TOKENS + 1), "§"), reach
    )
    after = F.concat(
        F.lit("@"), F.regexp_replace(after, _FOLLOWING_NAMES, ""), F.lit("$")
    )
    after = F.regexp_replace(after, _NEXT_CLAUSE, " ,")

    def grams_before(words: Column) -> Column:
        near = F.substring_index(
            F.concat(F.lit("^"), words, F.lit("@")), " ", -_WORDS_BEFORE - 1
        )
        is_everyday = name.isin(*everyday) & ~after.rlike(_FOLLOWED_BY_LICENSE)
        marks = F.array(
            F.when(words.rlike(_NEGATED), "negated"), F.when(is_everyday, "everyday")
        )
        return F.concat(_build_ngrams(near, "<"), F.array_compact(marks))

    grams_after = _build_ngrams(F.substring_index(after, " ", _WORDS_AFTER + 1), ">")
    grams = F.concat(
        _build_ngrams(name, ""), bind_once(before, grams_before), grams_after
    )
    return F.struct(name.alias("name"), grams.alias("grams"))


def _build_ngrams(tokens: Column, mark: str) -> Column:
    def marked(words: Column) -> Column:
        pairs = F.transform(
            words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
        )
        return F.transform(
            F.array_union(words, pairs), lambda gram: F.concat(F.lit(mark), gram)
        )

    return bind_once(F.split(F.trim(tokens), " "), marked)


def _content_words(text: str) -> set[str]:
    return set(re.findall(r"[^\W\d_]+", text)) - _STOP_WORDS


def _regex_alternation(phrases: list[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
