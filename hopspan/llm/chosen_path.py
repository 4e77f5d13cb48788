"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples one or two MinHash positions and partitions its sets by their values there.
Two sets reach the same child with probability equal to their Jaccard similarity, and the second
position is sampled just often enough that a pair at the threshold keeps one shared path on average.
A node stops splitting when it is small enough for an all-pairs signature comparison, or when it is
*dense*: signatures cannot distinguish its sets from similar ones, so further splits would only
produce the same candidates again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.components import label_components
from hopspan.llm.frames import skew_join_groups
from hopspan.llm.shingles import NUM_MINHASHES
from hopspan.plans.checkpoints import (
    MeasuredFrame,
    broadcast_if_small,
    checkpoint,
    union_all,
)

_LEVELS_PER_PASS = 3
# Fraction of the false-negative budget allotted to signature comparison; the trees get the rest.
_SKETCH_MISS_SHARE = 0.01
# For broadcast size estimates, one signature counts as this many ordinary rows.
_SIGNATURE_WEIGHT = NUM_MINHASHES // 8


def find_candidate_groups(
    sets: MeasuredFrame, threshold: float, recall: float, leaf_size: int
) -> MeasuredFrame:
    """Return (root, dense, vertex) groups, where a similar pair shares one with probability `recall`.

    `sets` has columns `vertex`, `signature` and `bits`. Each group is identified by its minimum
    vertex. A group is either a dense node or a connected component of matching signatures within a
    leaf of at most `leaf_size` sets.
    """
    # Go deep enough to split a node whose sets have half their shingles in common.
    num_passes = max(
        1, math.ceil(math.log2(max(sets.rows, 1) / leaf_size) / _LEVELS_PER_PASS)
    )
    num_trees = required_tree_count(threshold, num_passes * _LEVELS_PER_PASS, recall)
    min_matches = min_matching_minhashes(threshold, recall)
    signatures = sets.frame.select("vertex", "signature", "bits")
    weighted_rows = sets.rows * _SIGNATURE_WEIGHT
    root_nodes = F.explode(F.sequence(F.lit(1), F.lit(num_trees).cast("bigint"))).alias(
        "node"
    )
    frontier = signatures.select("*", root_nodes)

    leaves, groups = [], []
    for passes_left in reversed(range(num_passes)):
        nodes = _filter_shared_nodes(_descend_levels(frontier, threshold), leaf_size)
        leaves.append(nodes.frame.where("NOT large").select("node", "vertex"))
        if not nodes.metrics["large"]:
            break
        # Unequal MinHash values differ in half their bits on average. On the last pass, every
        # remaining large node is treated as dense.
        max_hamming_distance = (
            64 * (1 - min_matches / NUM_MINHASHES) / 2 if passes_left else 64
        )
        large_nodes = _flag_dense_nodes(
            nodes.frame.where("large"), max_hamming_distance
        )
        groups.append(large_nodes.where("dense").select("root", "dense", "vertex"))
        frontier = large_nodes.where("NOT dense").select("node", "vertex")
        frontier = frontier.join(
            broadcast_if_small(signatures, weighted_rows), "vertex"
        )

    minhashes = broadcast_if_small(signatures.drop("bits"), weighted_rows)
    leaf_members = union_all(leaves).join(minhashes, "vertex")
    leaf_groups = (
        leaf_members.repartition("node")
        .sortWithinPartitions("node", "vertex")
        .mapInArrow(partial(_compare_leaves, min_matches), "root bigint, vertex bigint")
    )
    groups.append(leaf_groups.withColumn("dense", F.lit(False)))
    return checkpoint(union_all(groups).distinct())


def required_tree_count(threshold: float, depth: int, recall: float) -> int:
    """Return the number of trees of `depth` levels needed to reach `recall` at the threshold."""
    match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    second_prob = _second_pick_probability(threshold)
    collision_prob = np.ones(NUM_MINHASHES + 1)
    for _ in range(depth):
        collision_prob = 1 - (1 - match_rate * collision_prob) * (
            1 - second_prob * match_rate * collision_prob
        )
    pmf, num_trees = _match_count_pmf(threshold), 1
    while pmf @ (1 - collision_prob) ** num_trees > (1 - recall) * (
        1 - _SKETCH_MISS_SHARE
    ):
        num_trees += 1
    return num_trees


def min_matching_minhashes(threshold: float, recall: float) -> int:
    """Return a cutoff on matching MinHash values that a pair at the threshold almost always meets."""
    cdf = np.cumsum(_match_count_pmf(threshold))
    return int(np.searchsorted(cdf, (1 - recall) * _SKETCH_MISS_SHARE, "right"))


def _match_count_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching MinHash values in a pair."""
    counts = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array(
        [math.comb(NUM_MINHASHES, count) for count in counts], float
    )
    return (
        coefficients * similarity**counts * (1 - similarity) ** (NUM_MINHASHES - counts)
    )


def _second_pick_probability(threshold: float) -> float:
    return 1 / threshold - 1


def _descend_levels(members: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that each set reaches `_LEVELS_PER_PASS` levels down, without a shuffle."""
    second_pick_sql = (
        f"pmod(xxhash64(node), 65536) < {_second_pick_probability(threshold) * 65536}D"
    )
    minhash_sql = f"signature[int(pmod(xxhash64(node, pick), {NUM_MINHASHES}))]"
    for _ in range(_LEVELS_PER_PASS):
        picks = members.selectExpr(
            "*", f"explode(if({second_pick_sql}, array(1, 2), array(1))) AS pick"
        )
        members = picks.withColumn(
            "node", F.expr(f"xxhash64(node, pick, {minhash_sql})")
        ).drop("pick")
    return members.drop("signature")


def _filter_shared_nodes(members: DataFrame, leaf_size: int) -> MeasuredFrame:
    """Keep members of nodes with at least two sets, adding the Hamming distance to a random pivot."""
    pivot_sql = "min_by(bits, xxhash64(node, bits))"
    node_stats = group_and_aggregate(
        members, "node", count="count(1)", root="min(vertex)", pivot=pivot_sql
    )
    stat_exprs = f"count > {leaf_size} AS large", "bit_count(bits ^ pivot) AS apart"
    joined = skew_join_groups(members, node_stats.where("count > 1"), "node")
    joined = joined.selectExpr("node", "vertex", "root", *stat_exprs)
    return checkpoint(joined, large="count_if(large)")


def _flag_dense_nodes(members: DataFrame, max_hamming_distance: float) -> DataFrame:
    """Add `dense`, true if most of the node's sets belong to at least one compact node.

    A node is compact if the mean Hamming distance to its pivot is at most `max_hamming_distance`.
    """
    compact_nodes = members.groupBy("node").agg(F.avg("apart").alias("mean"))
    compact_nodes = checkpoint(
        compact_nodes.where(F.col("mean") <= max_hamming_distance)
    ).for_join()
    compact_members = (
        members.join(compact_nodes, "node")
        .select("vertex", F.lit(1).alias("crowded"))
        .distinct()
    )
    nodes = members.join(compact_members, "vertex", "left").groupBy("node")
    nodes = checkpoint(nodes.agg(F.expr("2 * count(crowded) > count(1) AS dense")))
    return members.join(nodes.for_join(), "node")


def _compare_leaves(
    floor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all signature pairs within each leaf, linking those with at least `floor` matches.

    Input rows must be sorted by node and vertex.
    """
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        nodes = batch["node"].to_numpy()
        last_node_start = np.searchsorted(nodes, nodes[-1])
        yield _group_by_sketch_similarity(batch[:last_node_start], floor)
        carryover = [batch[last_node_start:]]
    yield from (_group_by_sketch_similarity(batch, floor) for batch in carryover)


def _group_by_sketch_similarity(leaves: pa.RecordBatch, floor: int) -> pa.RecordBatch:
    nodes = leaves["node"].to_numpy()
    vertices = leaves["vertex"].to_numpy()
    signatures = leaves["signature"].flatten().to_numpy().reshape(-1, NUM_MINHASHES)
    pairs = [np.zeros((2, 0), np.intp)]
    rows = np.arange(len(nodes))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(nodes)]
        rows = rows[nodes[rows] == nodes[rows + offset]]
        match_counts = (signatures[rows] == signatures[rows + offset]).sum(
            axis=1, dtype=np.int16
        )
        similar_rows = rows[match_counts >= floor]
        pairs.append(np.stack([similar_rows, similar_rows + offset]))
    pairs = np.concatenate(pairs, axis=1)
    roots = label_components(len(nodes), *pairs)
    paired_rows = np.flatnonzero(np.bincount(pairs.ravel()))
    return pa.record_batch(
        {"root": vertices[roots[paired_rows]], "vertex": vertices[paired_rows]}
    )
