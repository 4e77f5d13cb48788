"""Durable intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from types import FrameType
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopspan.plans.scratch import ScratchFolder, shared_folder
from hopspan.plans.sessions import restore_caller_settings
from hopspan.plans.sizing import LIMITS

_CLEANUP_ROW_THRESHOLD = 2_000_000


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame that is cheap to reread, an upper bound on its row count, and any metrics."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any] = field(default_factory=dict)
    scratch: ScratchFolder | None = None

    def select(self, *expressions: str) -> MeasuredFrame:
        """Project SQL expressions, which must preserve the row count."""
        return MeasuredFrame(self.frame.selectExpr(*expressions), self.rows)

    def where(self, condition: str, row_count: int | None = None) -> MeasuredFrame:
        """Filter the rows; `row_count` is the size of the result, if known."""
        return MeasuredFrame(
            self.frame.where(condition), self.rows if row_count is None else row_count
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or else a shuffle hint."""
        return broadcast_if_small(self.frame, self.rows)

    def release(self) -> None:
        """Free the files of a `checkpoint_table` result that will not be read again."""
        if self.scratch:
            self.scratch.release()


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `frame` if the upper bound `row_count` is small enough; otherwise shuffle it."""
    return (
        F.broadcast(frame)
        if row_count <= LIMITS.broadcast_rows
        else with_shuffle_hint(frame)
    )


def with_shuffle_hint(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark does not automatically broadcast either side.

    Spark's size estimate ignores `explode`, and a checkpoint inherits that estimate.
    """
    return frame.hint("merge")


def checkpoint(frame: DataFrame, **metrics: str) -> MeasuredFrame:
    """Materialize `frame` and truncate its lineage. `metrics` are SQL aggregates over its rows.

    Upstream shuffle files are removed immediately. Spark's cleaner frees the checkpoint data once
    the result is no longer referenced.
    """
    shared_folder(frame.sparkSession)
    observed, observation = _observe(frame, metrics)
    with _with_call_site(frame.sparkSession, inspect.currentframe().f_back):
        checkpointed = restore_caller_settings(observed.checkpoint())
    observed.rdd.cleanShuffleDependencies()
    # Aliasing gives the columns new expression IDs, so joins back to the source are unambiguous.
    return _to_measured_frame(checkpointed.toDF(*checkpointed.columns), observation)


def checkpoint_table(
    frame: DataFrame, split_by: str | None = None, **metrics: str
) -> MeasuredFrame:
    """Like `checkpoint`, but write Parquet, which also resets Spark's size estimate.

    Iterative self-joins need this: a plain checkpoint inherits the estimate, which is then squared
    on every iteration until planning takes longer than execution. `split_by` partitions the output
    by that column, so later filters on it benefit from partition pruning.
    """
    spark = frame.sparkSession
    scratch = ScratchFolder(spark, "table")
    path = f"{scratch.path}/rows"
    observed, observation = _observe(frame, metrics)
    observed.write.parquet(path, partitionBy=split_by)
    return _to_measured_frame(
        spark.read.schema(frame.schema).parquet(path), observation, scratch
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


@contextmanager
def _with_call_site(spark: SparkSession, caller: FrameType) -> Iterator[None]:
    """Name stages after the Python caller. This also avoids capturing a stack trace per RDD."""
    sc = spark.sparkContext
    keys = ("callSite.short", "callSite.long")
    previous = {key: sc.getLocalProperty(key) for key in keys}
    try:
        for key in keys:
            sc.setLocalProperty(
                key, f"{caller.f_globals['__name__']}:{caller.f_lineno}"
            )
        yield
    finally:
        for key, value in previous.items():
            sc.setLocalProperty(key, value)


def _observe(
    frame: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = {"rows": "count(1)"} | metrics
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return frame.observe(observation, *columns), observation


def _to_measured_frame(
    frame: DataFrame, observation: Observation, scratch: ScratchFolder | None = None
) -> MeasuredFrame:
    metrics = dict(observation.get)
    if metrics["rows"] > _CLEANUP_ROW_THRESHOLD:
        # Spark frees unused files only after garbage collection, which is rare on an idle driver.
        frame.sparkSession._jvm.System.gc()
    return MeasuredFrame(frame, metrics.pop("rows"), metrics, scratch)
