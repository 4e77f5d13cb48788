"""Tests for block-based search of large graphs, which shuffles each edge once and no per-visit rows."""

import pytest

from hopspan.operators import repair
from hopspan.operators.search import search
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import VISITS_SCHEMA
from tests import brute_force
from tests.support import (
    MIN_ID,
    create_df,
    skewed_dirty_edges,
    random_edges,
    rows,
    collect_with_shuffle_count,
)

EDGES = skewed_dirty_edges(8, 400, 1200) + [(v, v + 1) for v in range(390, 402)]
SOURCES = [MIN_ID, 999, 123456, *range(61)]


@pytest.mark.parametrize("max_depth", [0, 3, None])
def test_block_search_matches_reference_bfs(
    spark, edges_of, ids_of, in_blocks, max_depth
):
    edges = EDGES + [(3, 4)] * 2100
    visits, shuffled_records = collect_with_shuffle_count(
        spark,
        lambda: search(
            edges_of(edges), ids_of([*SOURCES, None, 0]), max_depth
        ).visits(),
    )
    assert visits == rows(
        brute_force.visits(brute_force.successors(edges), SOURCES, max_depth)
    )
    assert shuffled_records < 1.5 * len(edges)


@pytest.mark.parametrize("edit_count", [1, 60])
def test_distance_changes_avoids_shuffle_join_on_visits(
    spark, edges_of, in_blocks, monkeypatch, edit_count
):
    monkeypatch.setattr(LIMITS, "broadcast_rows", 150)
    old_edges = sorted({edge for edge in EDGES if None not in edge})
    removed = set(old_edges[500 : 500 + edit_count])
    added = set(random_edges(9, 450, edit_count)) - set(old_edges)
    new_edges = list(set(old_edges) - removed | added)
    old_hops, new_hops = (
        {
            (s, v): hops
            for s, v, hops in brute_force.visits(
                brute_force.successors(edges), SOURCES, 4
            )
        }
        for edges in (old_edges, new_edges)
    )
    visits_df = create_df(
        spark, [(*pair, hops) for pair, hops in old_hops.items()], VISITS_SCHEMA
    ).coalesce(1)
    edits = [(*edge, edge in added) for edge in added | removed]
    edits = create_df(spark, edits, "src bigint, dst bigint, present boolean")
    changes, shuffled_records = collect_with_shuffle_count(
        spark,
        lambda: repair.distance_changes(visits_df, edges_of(new_edges), edits, 4).drop(
            "change"
        ),
    )
    comparison_rows = (
        (*pair, old_hops.get(pair), new_hops.get(pair)) for pair in old_hops | new_hops
    )
    assert changes == rows(row for row in comparison_rows if row[2] != row[3]) != []
    assert shuffled_records < len(old_hops) / 2
