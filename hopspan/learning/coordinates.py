"""Low-dimensional vertex embeddings for visualisation and nearest-neighbour search.

The Euclidean distance between two embeddings approximates the hop distance between the vertices.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.bits import MASK_WIDTH
from hopspan.functions.placement import compute_anchor_positions, place
from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.operators.graph import Graph, distinct_ids
from hopspan.operators.search import SearchResult, search
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.sizing import partitions_for
from hopspan.schemas import MAX_DEPTH, require_integer

# Up to this many anchors are embedded on the driver from their pairwise distance matrix. Any
# others are embedded in a few distributed rounds.
FIRST_ANCHORS = 256
_ANCHOR_ROUNDS = 3

_RESULT = "id bigint, anchors_reached bigint, coordinates array<double>"


def vertex_coordinates(
    edges: DataFrame | Graph,
    landmarks: DataFrame,
    dimensions: int = 8,
    min_anchors: int = 48,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (id, anchors_reached, coordinates) for every vertex, ignoring edge direction.

    Every landmark in the graph is an anchor, and random vertices are added to reach `min_anchors`.
    Anchors are embedded from their pairwise distances, then each vertex from its distances to the
    anchors, as in Orion (Zhao et al., 2010). An unreachable anchor gets distance `max_depth + 1`,
    so a vertex with `anchors_reached` 0 is only known to be far from the rest.
    """
    require_integer("dimensions", dimensions, 1)
    require_integer("min_anchors", min_anchors, 1)
    graph = Graph.undirected(edges)
    if not graph.vertex_count:
        return graph.frame.sparkSession.createDataFrame([], _RESULT)

    search_result = search(
        graph, _choose_anchors(graph, landmarks, min_anchors, seed), max_depth
    )
    # Add per-vertex jitter so that vertices with identical distances get distinct coordinates.
    jitter_sql = ", ".join(
        f"xxhash64({seed + axis}, id) / pow(2, 63)" for axis in range(dimensions)
    )
    distances_df = _anchor_distances(graph, search_result, max_depth)
    distances_df = checkpoint(
        distances_df.selectExpr("*", f"array({jitter_sql}) AS start")
    ).frame
    anchor_positions = _embed_anchors(
        distances_df.where("array_min(distances) = 0"), dimensions, seed
    )
    return distances_df.mapInArrow(partial(place, anchors=anchor_positions), _RESULT)


def _embed_anchors(distances_df: DataFrame, dimensions: int, seed: int) -> np.ndarray:
    """Return the anchor positions ordered by id, matching the order within `distances`."""
    anchors = checkpoint(distances_df)
    truncated_df = anchors.frame.withColumn(
        "distances", F.slice("distances", 1, FIRST_ANCHORS)
    )
    distance_matrix = [
        row.distances for row in truncated_df.orderBy("id").take(FIRST_ANCHORS)
    ]
    positions = compute_anchor_positions(np.array(distance_matrix), dimensions, seed)

    def compute_positions(df: DataFrame) -> np.ndarray:
        table = df.mapInArrow(
            partial(place, anchors=positions, loose=True), _RESULT
        ).toArrow()
        return np.stack(table.sort_by("id")["coordinates"].to_numpy())

    if anchors.rows > FIRST_ANCHORS:
        positions = compute_positions(truncated_df)
        # All anchors are updated simultaneously, so damp each step by half.
        for _ in range(_ANCHOR_ROUNDS):
            positions = (positions + compute_positions(anchors.frame)) / 2
    return positions


def _choose_anchors(
    graph: Graph, landmarks: DataFrame, min_anchors: int, seed: int
) -> DataFrame:
    valid_landmarks = checkpoint(
        graph.vertices.join(distinct_ids(landmarks), "id", "left_semi")
    )
    non_landmarks = graph.vertices.join(valid_landmarks.for_join(), "id", "left_anti")
    candidates = non_landmarks.orderBy(F.xxhash64(F.lit(seed), "id"))
    return valid_landmarks.frame.union(
        candidates.limit(max(min_anchors - valid_landmarks.rows, 0))
    )


def _anchor_distances(graph: Graph, found: SearchResult, max_depth: int) -> DataFrame:
    """Return (id, anchors_reached, distances), with one distance per anchor, ordered by anchor id."""
    lanes_sql = f"explode(sequence(0L, {found.slots.lanes - 1}L)) AS lane"
    placeholders = graph.vertices.selectExpr(
        lanes_sql, "id", "0L AS distance", "0L AS bits"
    )
    distances_sql = ", ".join(
        f"double(min(if(getbit(bits, {bit}) = 1, distance, {max_depth + 1})))"
        for bit in range(min(found.slots.count, MASK_WIDTH))
    )
    # Repartition while the levels are still bit-packed to avoid shuffling the distance arrays.
    num_partitions = partitions_for(
        placeholders.sparkSession, found.levels.rows + graph.vertex_count
    )
    levels = found.levels.frame.unionByName(placeholders).repartition(
        num_partitions, "id"
    )
    by_lane = group_and_aggregate(
        levels,
        "id",
        "lane",
        hits="sum(bit_count(bits))",
        part=f"array({distances_sql})",
    )
    flattened_sql = "flatten(sort_array(collect_list(struct(lane, part))).part)"
    trimmed_sql = f"slice({flattened_sql}, 1, {found.slots.count})"
    return group_and_aggregate(
        by_lane, "id", anchors_reached="sum(hits)", distances=trimmed_sql
    )
