"""The edges of a large graph, indexed once and cached as arrays, one vertex block per task.

A hop needs no row-level join or sort: it shuffles compressed message batches between blocks, and
the edges are never reshuffled. A hub's out-edges are stored with their destinations, and messages
to a hub go to every block. Messages are combined by destination before the shuffle, so a vertex
with a high in-degree does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.functions.channels import (
    RECORD_SCHEMA,
    GraphBlock,
    number_edges,
    number_vertices,
)
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint_table
from hopspan.plans.joins import frequent_keys
from hopspan.plans.sessions import with_fixed_partitions
from hopspan.plans.sizing import LIMITS, partitions_for


class EdgeBlocks:
    """Edges partitioned and cached for repeated hops. Use as a context manager to free the cache.

    `pairs` has non-null bigint columns `src` and `dst`, and may contain duplicates and self-loops.
    `vertex_count` is exact if every vertex appears as the `dst` of some row.
    """

    def __init__(self, pairs: MeasuredFrame):
        self.count = partitions_for(pairs.frame.sparkSession, pairs.rows)
        edges = pairs.frame.select("src", "dst")
        # Each hub fills a sizeable fraction of a task, so there are only a few per block.
        hubs = frequent_keys(edges.select("src")).frame
        hub_blocks = dict(hubs.select("src", self._home("src")).collect())
        src_is_hub, dst_is_hub = (
            F.col(endpoint).isin(list(hub_blocks)) for endpoint in ("src", "dst")
        )
        edge_block = F.when(src_is_hub, self._home("dst")).otherwise(self._home("src"))
        target_block = F.when(dst_is_hub, self.count).otherwise(self._home("dst"))

        edges = self.placed(
            edges.withColumns({"block": edge_block, "to": target_block})
        )
        number_edges_fn = partial(number_edges, self.count, 2 * LIMITS.max_task_rows)
        edge_records = self.placed(edges.mapInArrow(number_edges_fn, RECORD_SCHEMA))
        layout = edge_records.mapInArrow(
            partial(number_vertices, hub_blocks), RECORD_SCHEMA
        )
        self._stored = checkpoint_table(
            self.planned(layout), vertices="coalesce(sum(tag), 0)"
        )
        self.vertex_count = self._stored.metrics["vertices"]
        sorted_layout = self.placed(self._stored.frame).sortWithinPartitions("block")
        self._layout = self.planned(sorted_layout).persist()

    def __enter__(self) -> EdgeBlocks:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._layout.unpersist()
        self._stored.release()

    def start(self) -> DataFrame:
        """Return one empty record per block, as the input messages for the first step."""
        blocks = self._stored.frame.where("kind = 'ids'")
        return blocks.selectExpr(
            "block", "'start' AS kind", "number", "tag", "X'' AS body"
        )

    def step(
        self, messages: DataFrame, block_fn: Callable, schema: str = RECORD_SCHEMA
    ) -> DataFrame:
        """Apply `block_fn` to each `GraphBlock` and the Arrow table of its incoming `messages`."""
        messages = self.placed(messages.toDF(*messages.columns))
        cogrouped = self._layout.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda layout, incoming: block_fn(GraphBlock(layout), incoming), schema
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each `block` has its own partition."""
        return df.repartitionById(self.count, "block")

    def planned(self, df: DataFrame) -> DataFrame:
        """Plan `df` with a fixed partition count so that the cached edges are not reshuffled."""
        return with_fixed_partitions(df, self.count)

    def _home(self, vertex_col: str) -> Column:
        return F.pmod(F.xxhash64(vertex_col), self.count).cast("int")
