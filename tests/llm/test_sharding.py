"""Tests for Hilbert curve sharding."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hopspan.llm import queries
from hopspan.llm.sharding import assign_shards, hilbert_index, write_shards
from hopspan.sources.datasets import read_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import create_df


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    grid_df = create_df(spark, cells, ", ".join(f"{name} int" for name in columns))
    curve_rows = collect_sorted_by_id(
        grid_df.select(hilbert_index([F.col(name) for name in columns], bits), *columns)
    )
    assert [row[0] for row in curve_rows] == list(range(len(cells)))
    for previous, current in itertools.pairwise(curve_rows):
        assert sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1


def test_shard_assignment_matches_recursive_hilbert_reference(spark):
    def build_curve(side: int) -> list[tuple[int, int]]:
        if side == 1:
            return [(0, 0)]
        quadrant = build_curve(half := side // 2)
        upper_half = [(x + shift, y + half) for shift in (0, half) for x, y in quadrant]
        return (
            [(y, x) for x, y in quadrant]
            + upper_half
            + [(side - 1 - y, half - 1 - x) for x, y in quadrant]
        )

    grid_df = spark.range(192).selectExpr(
        "id AS doc_id", "id % 8 AS x", "id DIV 8 % 8 AS y"
    )
    sorted_ids = sorted(
        range(192),
        key=lambda doc_id: (
            build_curve(8).index((doc_id % 8, doc_id // 8 % 8)),
            doc_id,
        ),
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 6, bits=3).select(
        "doc_id", "shard", "slot"
    )
    assert collect_sorted_by_id(sharded_df) == sorted(
        (doc_id, *divmod(i, 32)) for i, doc_id in enumerate(sorted_ids)
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    sharded_df = assign_shards(spark.range(0).toDF("doc_id"), ["doc_id"], 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (tmp_path / "shards").exists() and not any(
        (tmp_path / "shards").glob("shard=*")
    )


def test_layout_enables_file_skipping_on_every_dimension(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id",
        "exp(id % 64) AS size",
        "format_string('host-%02d', id DIV 64) AS source",
    )
    write_shards(
        assign_shards(grid_df, ["size", "source"], 16), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).withColumn(
        "file", F.input_file_name()
    )
    rows = written_df.collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert len({row.file for row in rows}) == 16
    assert len({row.file for row in rows if row.size < 100}) == 4
    assert len({row.file for row in rows if row.source == "host-40"}) == 4


@pytest.mark.parametrize("count", [0, 3, 100])
def test_sharding_handles_nulls_skew_and_duplicates(spark, count):
    rows = [(None, None), *[(1, "hot")] * 60, *((i, f"s{i % 5}") for i in range(39))][
        :count
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, source string")
    )
    actual = assign_shards(docs, ["source"], 7).collect()
    assert Counter(row[: len(docs.columns)] for row in actual) == Counter(
        docs.collect()
    )
    assert_shards_balanced_and_contiguous(actual, 7)


def test_shard_layout_on_sample_corpus(spark, small_data):
    layout_df = queries.shard_layout(spark, small_data)
    actual = collect_sorted_by_id(layout_df)
    docs = collect_sorted_by_id(read_table(spark, small_data, "documents"))
    assert [row[:2] for row in actual] == [
        (doc.doc_id, len(doc.text.encode()) + 8) for doc in docs
    ]
    assert_shards_balanced_and_contiguous(actual, 24)
    assert "Python" not in get_physical_plan(layout_df)
