"""Connected components for clustering duplicates, computed by per-partition contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, checkpoint_table
from hopspan.plans.sizing import partitions_for

LINK_SCHEMA = "vertex bigint, root bigint"


def label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex index with the minimum index in its component, given edges (left, right)."""
    roots = np.arange(num_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest that links each vertex to its component's minimum, `root`."""
    vertices, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = vertices[
        label_components(len(vertices), indices[: len(left)], indices[len(left) :])
    ]
    non_root = vertices != roots
    return pa.record_batch({"vertex": vertices[non_root], "root": roots[non_root]})


def find_component_roots(links: DataFrame) -> MeasuredFrame:
    """Return (vertex, root) for each non-root vertex, where `root` is its component's minimum.

    Each pass repartitions the links by vertex, contracts each partition to stars, and then points
    every link at its root's root (pointer jumping). A task emits at most one link per vertex, so
    high-degree vertices do not cause skew, and chain lengths halve with each pass.
    """
    links = checkpoint(links.select("vertex", "root").where("vertex <> root"))
    while True:
        num_partitions = partitions_for(links.frame.sparkSession, links.rows)
        if num_partitions == 1:
            return checkpoint(
                links.frame.coalesce(1).mapInArrow(_contract_partition, LINK_SCHEMA)
            )

        partitioned = links.frame.mapInArrow(
            _contract_batches, LINK_SCHEMA
        ).repartition(num_partitions, "vertex")
        stars = checkpoint_table(
            partitioned.mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        parents = checkpoint(
            stars.frame.groupBy("vertex").agg(F.min("root")).toDF("root", "above")
        )
        with_parents = stars.frame.join(parents.for_join(), "root", "left")
        with_parents = checkpoint(with_parents, moved="count(above)")
        stars.release()
        links = with_parents.select("vertex", "coalesce(above, root) AS root")
        if parents.rows == stars.rows and not with_parents.metrics["moved"]:
            return links


def with_root(df: DataFrame, roots: MeasuredFrame) -> DataFrame:
    """Add the component `root` of each row's `vertex`, defaulting to the vertex itself."""
    joined = df.join(roots.for_join(), "vertex", "left")
    return joined.withColumn("root", F.coalesce("root", "vertex"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_links(batch["vertex"].to_numpy(), batch["root"].to_numpy())


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from _contract_batches([pa.concat_batches(all_batches)])
