"""Adjacency lists for export and saved states. Searches do not use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.graph import clean_edges
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_group_row_number
from hopspan.schemas import require_integer

PAGE_SIZE = 4096


def adjacency_pages(edges: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return (id, page, neighbors): each vertex's ascending out-neighbours, `page_size` per row.

    Duplicate edges and self-loops are kept, and a vertex without out-edges has one empty page.
    Row and task sizes stay bounded regardless of vertex degree.
    """
    require_integer("page_size", page_size, 1)
    short_lists, long_pages = _split_by_length(edges, page_size)
    return short_lists.selectExpr("id", "0L AS page", "neighbors").union(long_pages)


def adjacency(edges: DataFrame) -> DataFrame:
    """Return (id, neighbors): one ascending list per vertex, empty if it has no out-edges.

    A high-degree vertex's list is sorted across many tasks but is still collected into one row.
    Use `adjacency_pages` if a vertex may have more neighbours than fit in a row.
    """
    short_lists, long_pages = _split_by_length(edges, PAGE_SIZE)
    sorted_pages_sql = "sort_array(collect_list(struct(page, neighbors)))"
    return short_lists.union(
        group_and_aggregate(
            long_pages, "id", neighbors=f"flatten({sorted_pages_sql}.neighbors)"
        )
    )


def attach_neighbors(visits: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Left join `neighbors` onto `visits` by `id`, defaulting to an empty list.

    If `adjacency_lists` is paged, each visit is repeated once per page.
    """
    checkpointed = checkpoint(
        adjacency_lists, entries="coalesce(sum(size(neighbors)), 0)"
    )
    # The broadcast decision must account for the total number of entries, not just the row count.
    sized_lists = MeasuredFrame(
        checkpointed.frame, checkpointed.rows + checkpointed.metrics["entries"]
    )
    added_cols = [name for name in adjacency_lists.columns if name != "id"]
    joined = balanced_join(
        visits, sized_lists, ["id"], "left", weight="1 + size(neighbors)"
    )
    joined = joined.select(*visits.columns, *added_cols)
    return joined.withColumn("neighbors", F.expr("coalesce(neighbors, array())"))


def _split_by_length(edges: DataFrame, page_size: int) -> tuple[DataFrame, DataFrame]:
    """Return single-page lists and the pages of longer lists. Only the latter need ranking."""
    entries = clean_edges(edges).toDF("id", "dst")
    high_degree_ids = checkpoint(
        entries.groupBy("id").count().where(f"count > {page_size}").select("id")
    )
    neighbors_sql = "sort_array(collect_list(dst))"

    # A null placeholder gives a vertex without out-edges an empty list. Placeholders bypass the
    # join, so partial aggregation collapses those of a hot key to one per task before the shuffle.
    placeholders = entries.selectExpr("dst AS id", "NULL AS dst")
    short_entries = balanced_join(entries, high_degree_ids, ["id"], "left_anti").union(
        placeholders
    )
    short_lists = group_and_aggregate(short_entries, "id", neighbors=neighbors_sql)

    # The `copy` tiebreaker lets duplicates of one edge spread across range partitions.
    long_entries = balanced_join(entries, high_degree_ids, ["id"], "left_semi")
    long_entries = checkpoint(
        long_entries.withColumn("copy", F.monotonically_increasing_id())
    )
    ranked = with_group_row_number(long_entries, ["id"], ["dst", "copy"], "position")
    paged = ranked.selectExpr("id", f"position DIV {page_size} AS page", "dst")
    return (
        short_lists.join(high_degree_ids.for_join(), "id", "left_anti"),
        group_and_aggregate(paged, "id", "page", neighbors=neighbors_sql),
    )
