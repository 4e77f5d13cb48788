"""Partition counts and size limits, derived from measured row counts."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StrategyLimits:
    """Row-count thresholds at which jobs switch strategy. They affect performance, not results."""

    # Below this, task startup overhead outweighs the processing time.
    min_task_rows: int = 50_000
    # Above this, a partition or a hot key is split.
    max_task_rows: int = 2_000_000
    # Maximum row count to broadcast, assuming a few fixed-width columns.
    broadcast_rows: int = 500_000
    # Above this, searches and sketches index a graph's edges once and store them as arrays.
    large_graph_rows: int = 1_000_000


LIMITS = StrategyLimits()


def partitions_for(spark: SparkSession, row_count: int, work: int | None = None) -> int:
    """Return a partition count that bounds partition size and uses as many cores as is worthwhile.

    `work` is the number of rows the tasks may produce, if that exceeds the input `row_count`.
    """
    useful_partitions = math.ceil(max(row_count, work or 0) / LIMITS.min_task_rows)
    min_partitions = math.ceil(row_count / LIMITS.max_task_rows)
    return max(
        1, min_partitions, min(useful_partitions, spark.sparkContext.defaultParallelism)
    )
