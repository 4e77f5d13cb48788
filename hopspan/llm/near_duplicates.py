"""Near-duplicate detection: a chosen-path join on MinHash tokens, verified on full shingle sets.

Identical sets are deduplicated into one vertex. The chosen-path trees generate small candidate
groups of vertices. Large nodes that cannot be split, such as pages that share boilerplate, are
regrouped by an exact prefix filter. Overlapping groups form a cluster, whose texts are shuffled to
one task. The task compares them exactly and returns only the edges needed to connect them, so no
step materializes all pairs within a group of duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.chosen_path import find_candidate_groups
from hopspan.llm.components import (
    LINK_SCHEMA,
    find_component_roots,
    build_star_links,
    with_root,
)
from hopspan.llm.frames import apply_sliced_udf, unused_column_names
from hopspan.llm.prefix_filter import find_prefix_groups
from hopspan.llm.shingles import (
    SKETCH_SCHEMA,
    build_shingle_sets,
    find_similar_pairs,
    sketch,
)
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_table,
    with_shuffle_hint,
)

# Blocks shrink to as few as this many sets when larger blocks would leave tasks idle.
_SMALLEST_BLOCK = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets reach a Jaccard similarity of `threshold`.

    A shingle has `shingle_words` words. `recall` is the minimum probability of finding a pair
    exactly at the threshold; more similar pairs are far less likely to be missed. Every link is
    verified on the 64-bit hashes of all shingles. The other fields control task size: nodes of up
    to `leaf_size` sets are not split further, and a task compares two blocks, each limited to
    roughly `block_sets` sets and `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 64
    block_sets: int = 768
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall between 0 and 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle uses
    its whole word sequence as its only shingle. A null or blank text has no shingles and matches
    nothing. `component_id` is the lowest id in the connected component, and `kept` is true if it
    equals the row's id. It is null only if the component has no non-null id. Duplicate rows get
    identical results, and empty input gives empty output. A text needs up to twenty times its
    size in memory.
    """
    return _assign_representatives(docs, similarity).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "identity.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, per `find_near_duplicate_groups` group.

    Exactly one row is kept even if that row is duplicated, or its id is null or not unique.
    """
    [identity_col] = unused_column_names(docs, "identity")
    representatives = _assign_representatives(docs, similarity).where(
        "identity = keeper"
    )
    representatives = representatives.select(F.col("keeper").alias(identity_col))
    distinct_docs = docs.withColumn(identity_col, _row_identity()).dropDuplicates(
        [identity_col]
    )
    return distinct_docs.join(
        representatives.distinct(), identity_col, "left_semi"
    ).drop(identity_col)


def _row_identity() -> Column:
    """Build a row key from the id and text hash that sorts by id, nulls last."""
    is_null_id = F.col("doc_id").isNull().alias("anonymous")
    return F.struct(is_null_id, F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (identity, n_shingles, keeper) per row; `keeper` is its group's lowest identity."""
    texts = docs.select(_row_identity().alias("identity"), "text")
    sketch_col = apply_sliced_udf(
        partial(sketch, size=similarity.shingle_words), SKETCH_SCHEMA, F.col("text")
    )
    sketches = texts.select("identity", sketch_col.alias("sketch")).select(
        "identity", "sketch.*"
    )
    sketches = checkpoint_table(sketches).frame

    first_aggs = {
        name: f"first({name})" for name in ("n_shingles", "signature", "bits")
    }
    sets = group_and_aggregate(
        sketches.where("n_shingles > 0"),
        "digest",
        identity="min(identity)",
        **first_aggs,
    )
    sets = checkpoint_table(sets.withColumn("vertex", F.monotonically_increasing_id()))

    groups = find_candidate_groups(
        sets, similarity.threshold, similarity.recall, similarity.leaf_size
    )
    groups = _prefix_filter_dense_nodes(groups, sets, texts, similarity)
    members = _build_comparison_groups(groups, similarity).join(sets.frame, "vertex")
    members = checkpoint(
        members.select("group", "vertex", "slack", "identity", "n_shingles")
    )
    roots = _verify_candidates(
        members, _lookup_member_texts(members, texts), similarity
    )

    sets_with_root = checkpoint(
        with_root(sets.frame.select("vertex", "digest", "identity"), roots)
    ).frame
    representatives = checkpoint(
        sets_with_root.groupBy("root").agg(F.min("identity").alias("keeper"))
    ).frame
    representative_by_digest = sets_with_root.join(representatives, "root").select(
        "digest", "keeper"
    )
    return sketches.join(representative_by_digest, "digest", "left").selectExpr(
        "identity", "n_shingles", "coalesce(keeper, identity) AS keeper"
    )


def _prefix_filter_dense_nodes(
    groups: MeasuredFrame,
    sets: MeasuredFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> MeasuredFrame:
    """Regroup all dense nodes with the prefix filter and return (root, dense, vertex, slack).

    The filter covers every pair of their sets, so leaves containing only those sets are dropped.
    """
    leaves = groups.frame.where("NOT dense").withColumn(
        "slack", F.lit(0).cast("bigint")
    )
    dense_vertices = group_and_aggregate(
        groups.frame.where("dense"), "vertex", node="min(root)"
    )
    dense_vertices = checkpoint(
        dense_vertices.join(sets.frame.select("vertex", "identity"), "vertex")
    )
    if not dense_vertices.rows:
        return MeasuredFrame(leaves, groups.rows)
    retained_roots = (
        leaves.join(dense_vertices.for_join(), "vertex", "left_anti")
        .select("root")
        .distinct()
    )
    dense_texts = _lookup_member_texts(dense_vertices, texts).join(
        dense_vertices.select("vertex", "node").for_join(), "vertex"
    )
    prefix_groups = find_prefix_groups(
        dense_texts,
        similarity.exact_threshold,
        similarity.shingle_words,
        similarity.leaf_size,
    )
    return checkpoint(leaves.join(retained_roots, "root").unionByName(prefix_groups))


def _build_comparison_groups(
    groups: MeasuredFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (group, vertex, slack), grouping the sets that must be compared with each other.

    A small cluster becomes one group, so its texts are shuffled once. A larger cluster keeps its
    small groups and merges its dense groups into one, since they overlap heavily.
    """
    clusters = find_component_roots(groups.frame)
    members = with_root(groups.frame.withColumnRenamed("root", "proposed"), clusters)
    large_clusters = (
        clusters.frame.groupBy("root")
        .count()
        .where(F.col("count") >= similarity.block_sets)
    )
    members = members.join(checkpoint(large_clusters).for_join(), "root", "left")
    members = members.withColumn(
        "group", F.expr("if(count IS NULL OR dense, root, -1 - proposed)")
    )
    return group_and_aggregate(members, "group", "vertex", slack="max(slack)")


def _lookup_member_texts(members: MeasuredFrame, texts: DataFrame) -> DataFrame:
    """Return one (vertex, text) row for each distinct vertex in `members`."""
    member_keys = checkpoint(members.frame.select("identity", "vertex").distinct())
    member_texts = texts.join(member_keys.for_join(), "identity").select(
        "vertex", "text"
    )
    return checkpoint_table(member_texts.dropDuplicates(["vertex"])).frame


def _verify_candidates(
    members: MeasuredFrame, texts: DataFrame, similarity: SimilarityConfig
) -> MeasuredFrame:
    """Return the (vertex, root) components that an all-pairs comparison per group would give.

    A large group is hash-partitioned into a ring of blocks. Each block is compared with the next
    block and with a pivot: the set with the most slack, which is most likely the original. This
    first pass connects nearly all of a group of duplicates.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks_sql = _block_count_sql(
        "true", members.rows / (2 * num_partitions), similarity
    )
    split_groups = group_and_aggregate(
        members.frame, "group", blocks=num_blocks_sql, pivot="max_by(vertex, slack)"
    )
    split_groups = checkpoint(split_groups.where("blocks > 2"))
    blocked_members = members.frame.join(
        split_groups.for_join(), "group", "left"
    ).fillna({"blocks": 1})
    ring_sql = "array_distinct(transform(array(0, 1), n -> pmod(xxhash64(vertex) DIV 2 + n, blocks)))"
    cells_sql = (
        f"explode(if(vertex = pivot, sequence(0, blocks - 1), {ring_sql})) AS cell"
    )
    links = _links_within(
        blocked_members.selectExpr("group", "vertex", cells_sql), texts, similarity
    )
    roots = find_component_roots(links)
    if not split_groups.rows:
        return roots

    remaining_cells = _plan_remaining_comparisons(
        with_root(blocked_members.where("blocks > 1"), roots),
        num_partitions,
        similarity,
    )
    if remaining_cells is None:
        return roots
    return find_component_roots(
        roots.frame.unionByName(_links_within(remaining_cells, texts, similarity))
    )


def _plan_remaining_comparisons(
    members_with_root: DataFrame, num_partitions: int, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return (group, vertex, cell) so that every pair that could still add a link shares a cell.

    Such a pair includes a set outside its group's largest component, and a set with non-negative
    slack. Whichever kind is rarer in a group is the probe side, and is compared block by block
    with the whole group. Return None if no such pairs remain.
    """
    group_stats = group_and_aggregate(
        members_with_root,
        "group",
        "root",
        sets="count(1)",
        roomy="count_if(slack >= 0)",
    )
    group_stats = group_and_aggregate(
        group_stats,
        "group",
        main="max_by(root, struct(sets, root))",
        by_strays="sum(sets) - max(sets) <= sum(roomy)",
        pairs="double(least(sum(sets) - max(sets), sum(roomy))) * sum(sets)",
    )
    group_stats = checkpoint(group_stats.where("pairs > 0"), pairs="sum(pairs)")
    if not group_stats.rows:
        return None

    target_block_size = math.sqrt(group_stats.metrics["pairs"] / num_partitions)
    is_probe = F.expr("if(by_strays, root <> main, slack >= 0)")
    members_with_root = members_with_root.join(
        group_stats.for_join(), "group"
    ).withColumn("probes", is_probe)
    height_sql, width_sql = (
        _block_count_sql(condition, target_block_size, similarity)
        for condition in ("probes", "true")
    )
    grid_shapes = checkpoint(
        group_and_aggregate(
            members_with_root, "group", height=height_sql, width=width_sql
        )
    )
    column_cells_sql = (
        "sequence(pmod(xxhash64(vertex), width), height * width - 1, width)"
    )
    row_start_sql = "pmod(xxhash64(vertex, 1), height) * width"
    row_cells_sql = (
        f"if(probes, sequence({row_start_sql}, {row_start_sql} + width - 1), array())"
    )
    cells_sql = f"explode(array_union({column_cells_sql}, {row_cells_sql})) AS cell"
    return members_with_root.join(grid_shapes.for_join(), "group").selectExpr(
        "group", "vertex", cells_sql
    )


def _block_count_sql(
    condition: str, target_block_size: float, similarity: SimilarityConfig
) -> str:
    """Build SQL for the number of blocks needed by a group's sets that match `condition`."""
    block_size = min(
        similarity.block_sets, max(_SMALLEST_BLOCK, math.ceil(target_block_size))
    )
    num_sets_sql = f"count_if({condition})"
    num_shingles_sql = f"sum(if({condition}, n_shingles, 0))"
    num_blocks_sql = f"greatest({num_sets_sql} / {block_size}, {num_shingles_sql} / {similarity.block_shingles})"
    return f"ceil(least({num_sets_sql}, {num_blocks_sql}))"


def _links_within(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links that connect the similar sets within each (group, cell)."""
    threshold = similarity.exact_threshold
    shingle_words = similarity.shingle_words

    def link_similar_sets(cell: pa.Table) -> pa.Table:
        left, right = find_similar_pairs(
            build_shingle_sets(cell["text"].combine_chunks(), shingle_words), threshold
        )
        vertices = cell["vertex"].to_numpy()
        return pa.Table.from_batches(
            [build_star_links(vertices[left], vertices[right])]
        )

    cells_with_text = cells.join(with_shuffle_hint(texts), "vertex")
    return cells_with_text.groupBy("group", "cell").applyInArrow(
        link_similar_sets, LINK_SCHEMA
    )
