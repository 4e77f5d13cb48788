"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 34 !?",
    "no\u00a0break\u2003here \x1c or\x00 here\u0085 \n",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字 かな 🙂🙂 e\u0301 \u0301x",
    "x" * 5000,
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]

# Column names that operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = [
    *"_fields _key _item _rank _identity row count weight".split(),
    "a.b",
    "c d",
]

LETTERS = "abcdefghiklmnoprstu"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, letters: str = LETTERS) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(rng: random.Random, count: int, letters: str = LETTERS) -> str:
    return " ".join(random_words(rng, count, letters))


def create_docs_df(spark, texts, num_partitions: int = 3):
    return create_df(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def connected_component_ids(num_vertices: int, edges) -> list[int]:
    """Return the minimum vertex ID in each vertex's connected component."""
    component_ids, edges = list(range(num_vertices)), list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
