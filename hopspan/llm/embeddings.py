"""Near-duplicate detection for embeddings using an exact epsilon grid order cosine join.

Identical vectors are deduplicated into one weighted vertex. Vertices are sorted by their grid cell
on the leading principal axes and split into blocks. Spark then joins progressively smaller block
ranges, pruning pairs that cannot match. The candidate block pairs are grouped into square tiles,
so each block is shuffled once per tile instead of once per pair, and each task applies the same
recursive join within its tile. Pruning is data-dependent: if vectors are spread uniformly over
many dimensions, no blocks are pruned and the cost is quadratic, though still balanced across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.components import find_component_roots, label_components, with_root
from hopspan.llm.frames import with_prefix_sum
from hopspan.llm.grid_order import (
    SortedVectors,
    cosine_to_epsilon,
    project,
    normalize_vectors,
)
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, checkpoint_table

_NUM_AXES = 16
# Number of subranges each block range is split into at each level of the recursion.
_FAN_OUT = 32
# Maximum number of vector components per tile side, unless the side is a single block.
_TILE_COMPONENTS = 1 << 22
_IS_VALID_EMBEDDING = """
    forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)
"""


def find_similar_vector_groups(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = 4096
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`.
    `n_links` is the row's link count, `component_id` is the minimum id in its connected component,
    and `kept` is true if that is the row's own id. Vectors that are null, empty or zero, or contain
    a null or non-finite value, have no links. Vectors of different dimensions are never linked.
    Duplicate rows are linked to each other. `component_id` is null only if every id in the
    component is null. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    digest_expr = "struct(xxhash64(embedding), xxhash64(1, embedding))"
    hashed_df = vectors.selectExpr(
        "vec_id",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, {digest_expr}, NULL) AS digest",
    )
    distinct_df = (
        hashed_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("first(embedding) AS embedding"),
            F.expr("min(vec_id) AS lowest_id"),
            F.expr("count(1) AS copies"),
        )
    )
    distinct_df = checkpoint(distinct_df).frame
    axes = _compute_principal_axes(distinct_df)
    sorted_vertices = checkpoint_table(
        _assign_grid_order(distinct_df, axes, threshold, block_rows),
        components=f"greatest(max(size(embedding)), {_NUM_AXES})",
    )

    tile_width = _choose_tile_width(sorted_vertices, block_rows)
    tile_blocks_df = _find_candidate_block_pairs(
        sorted_vertices, threshold, block_rows
    ).selectExpr(
        f"a DIV {tile_width} AS row",
        f"b DIV {tile_width} AS column",
        "explode(array(a, b)) AS block",
    )
    blocks_df = sorted_vertices.frame.select("block", "vertex", "copies", "embedding")
    tiles_df = blocks_df.join(
        checkpoint(tile_blocks_df.distinct()).for_join(), "block"
    ).drop("block")
    tile_results_df = tiles_df.groupBy("row", "column").applyInArrow(
        lambda tile: _join_tile(tile, tile_width * block_rows, axes, threshold),
        "vertex bigint, root bigint, links bigint",
    )
    return _map_results_to_rows(
        hashed_df, sorted_vertices.frame, checkpoint(tile_results_df).frame
    )


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the leading principal axes, as columns, of the unit vectors of the most common dimension."""
    length_counts_df = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.ones((1, 1))

    same_length_df = vectors.select("embedding").where(
        F.size("embedding") == most_common.length
    )
    moments = same_length_df.mapInArrow(_compute_moments, "cell bigint, value double")
    moments = (
        moments.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    moments = (
        moments["value"].to_numpy().reshape(-1, most_common.length)
        / most_common["count"]
    )
    _, axes = np.linalg.eigh(moments[1:] - np.outer(moments[0], moments[0]))
    return axes[:, ::-1][:, :_NUM_AXES].copy()


def _assign_grid_order(
    vectors: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Add `point` (the projection onto `axes`), `vertex` (the rank in grid order) and `block`."""
    project_udf = F.arrow_udf(lambda batch: _points(axes, batch), "array<double>")
    projected_df = vectors.withColumn("point", project_udf("embedding"))
    grid_cells = F.transform(
        "point", lambda x: F.floor(x / cosine_to_epsilon(threshold)).cast("int")
    )
    ranked_df, _ = with_prefix_sum(
        projected_df, "vertex", [F.size("embedding"), grid_cells], F.lit(1)
    )
    return ranked_df.withColumn("block", F.expr(f"vertex DIV {block_rows}"))


def _choose_tile_width(sorted_vertices: MeasuredFrame, block_rows: int) -> int:
    """Return the most blocks per tile side that fit in a task and still yield one tile per core."""
    num_cores = sorted_vertices.frame.sparkSession.sparkContext.defaultParallelism
    parallelism_limit = math.ceil(
        sorted_vertices.rows / block_rows / math.sqrt(2 * num_cores)
    )
    memory_limit = _TILE_COMPONENTS // (
        sorted_vertices.metrics["components"] * block_rows
    )
    return max(1, min(parallelism_limit, memory_limit))


def _find_candidate_block_pairs(
    sorted_vertices: MeasuredFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return block pairs (a, b), a <= b, whose bounding boxes are within epsilon at every level."""
    coords_df = sorted_vertices.frame.selectExpr(
        "block", "posexplode(point) AS (axis, x)"
    )
    extents_df = checkpoint(
        group_and_aggregate(coords_df, "block", "axis", low="min(x)", high="max(x)")
    ).frame
    gaps_expr = (
        "zip_with(a_box, b_box, (p, q) -> greatest(p.low - q.high, q.low - p.high, 0D))"
    )
    within_epsilon = f"sqrt(aggregate({gaps_expr}, 0D, (sum, x) -> sum + x * x)) <= {cosine_to_epsilon(threshold)}D"

    range_width = 1
    while range_width * _FAN_OUT < math.ceil(sorted_vertices.rows / block_rows):
        range_width *= _FAN_OUT
    pairs_df = extents_df.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    while range_width:
        ranges_df = extents_df.selectExpr("*", f"block DIV {range_width} AS run")
        bounds_df = group_and_aggregate(
            ranges_df, "run", "axis", low="min(low)", high="max(high)"
        )
        boxes_df = group_and_aggregate(
            bounds_df, "run", box="sort_array(collect_list(struct(axis, low, high)))"
        )
        for side in "ab":
            subranges = F.expr(
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            pairs_df = pairs_df.withColumn(side, subranges).join(
                boxes_df.toDF(side, f"{side}_box"), side
            )
        pairs_df = checkpoint_table(
            pairs_df.where(f"a <= b AND {within_epsilon}").select("a", "b")
        ).frame
        range_width //= _FAN_OUT
    return pairs_df


def _map_results_to_rows(
    hashed_df: DataFrame, vertices_df: DataFrame, tile_results_df: DataFrame
) -> DataFrame:
    """Join each vertex's link count and component id back to the original rows."""
    link_counts_df = tile_results_df.groupBy("vertex").agg(
        F.sum("links").alias("links")
    )
    vertices_df = vertices_df.drop("embedding", "point", "block").join(
        link_counts_df, "vertex", "left"
    )
    vertices_df = checkpoint(
        with_root(vertices_df, find_component_roots(tile_results_df))
    ).frame
    component_ids_df = checkpoint(
        vertices_df.groupBy("root").agg(F.min("lowest_id").alias("name"))
    ).frame
    return hashed_df.join(
        vertices_df.join(component_ids_df, "root"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, vector matrix) for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, _to_matrix(vectors.take(indices))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of a partition's unit vectors, then of their outer products, one row per cell."""
    matrices = (normalize_vectors(_to_matrix(batch["embedding"])) for batch in batches)
    values = np.ravel(
        sum(
            (np.vstack([matrix.sum(axis=0), matrix.T @ matrix]) for matrix in matrices),
            0.0,
        )
    )
    yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _points(axes: np.ndarray, vectors: pa.Array) -> pa.Array:
    points = np.zeros((len(vectors), axes.shape[1]))
    for indices, matrix in _group_by_length(vectors):
        points[indices] = project(normalize_vectors(matrix), axes)
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * axes.shape[1], points.ravel()
    )


def _join_tile(
    tile: pa.Table, rows_per_side: int, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Return the link count and minimum connected vertex for each linked vertex in a tile."""
    tile = tile.sort_by("vertex")
    tile_row, tile_column = (tile[name][0].as_py() for name in ("row", "column"))
    vertices, copies = (tile[name].to_numpy() for name in ("vertex", "copies"))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for indices, matrix in _group_by_length(tile["embedding"].combine_chunks()):
        all_rows = range(len(indices))
        split = np.count_nonzero(vertices[indices] // rows_per_side == tile_row)
        ranges = (
            (all_rows, all_rows)
            if tile_row == tile_column
            else (all_rows[:split], all_rows[split:])
        )
        for i, j in _coalesce_link_chunks(
            SortedVectors(matrix, axes, threshold).join(*ranges), len(tile)
        ):
            i, j = indices[i], indices[j]
            np.add.at(link_counts, i, copies[j])
            np.add.at(link_counts, j, copies[i])
            roots = label_components(len(tile), roots[i], roots[j])[roots]
    return pa.table(
        {"vertex": vertices, "root": vertices[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _coalesce_link_chunks(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[np.ndarray]:
    """Buffer chunks until they reach `size` links, since each component merge scans the whole tile."""
    buffer, num_links = [], 0
    for chunk in chunks:
        buffer.append(np.stack(chunk))
        num_links += len(chunk[0])
        if num_links >= size:
            yield np.hstack(buffer)
            buffer, num_links = [], 0
    if buffer:
        yield np.hstack(buffer)
