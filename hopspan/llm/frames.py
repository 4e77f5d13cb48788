"""Schema-agnostic DataFrame helpers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopspan.llm.text import SLICE_BYTES, slice_by_bytes
from hopspan.plans.checkpoints import broadcast_if_small, checkpoint
from hopspan.plans.sizing import LIMITS


class _PickleWithClass:
    """Serialize a value and its class with cloudpickle, as Spark does for task functions.

    Unpickling returns the original value rather than this wrapper.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithClass(model))


def unused_column_names(frame: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in `frame`."""
    existing_names = {name.lower() for name in frame.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def apply_sliced_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `columns` as Arrow arrays, in slices of about `size` bytes of the first column."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_bytes(arrays[0], size):
                yield func(*(array[row_slice] for array in arrays))
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    sliced_udf = F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
    return sliced_udf(
        F.struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_single_row_list(values: object) -> pa.ListArray:
    """Wrap `values` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    [temp_col] = unused_column_names(frame, "fields")
    frame = frame.withColumn(temp_col, struct)
    field_names = frame.schema[temp_col].dataType.names
    return frame.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def unnest_row(frame: DataFrame, /, **extra_fields: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing `extra_fields`."""
    row = F.col("row")
    for name, value in extra_fields.items():
        row = row.withField(name, value)
    return frame.select(row.alias("row")).select("row.*")


def checkpoint_and_free_shuffle(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` and immediately free its upstream shuffle files to limit disk usage.

    Runs in the caller's session, because another session would start its own Python workers,
    which would then stay idle and hold on to memory.
    """
    return checkpoint(frame).frame


def skew_join_groups(rows_df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join `rows_df` to `groups`, which has at most one row per `key`, with its row `count`.

    Hot keys that are too large for one task use a broadcast join, so their rows are never
    shuffled to a single partition.
    """
    is_hot = f"count > {LIMITS.max_task_rows}"
    groups = checkpoint(groups, hot=f"count_if({is_hot})")
    all_groups_df = broadcast_if_small(
        groups.frame, groups.rows * len(groups.frame.columns)
    )
    if not groups.metrics["hot"]:
        return rows_df.join(all_groups_df, key)
    hot_keys_df = groups.where(is_hot, groups.metrics["hot"]).for_join()
    return rows_df.join(hot_keys_df, key).union(
        rows_df.join(hot_keys_df, key, "left_anti").join(all_groups_df, key)
    )


def with_prefix_sum(
    frame: DataFrame, output_col: str, order_by: Sequence[Column], weight: Column
) -> tuple[DataFrame, int]:
    """Add `output_col`, the exclusive prefix sum of `weight` sorted by `order_by`.

    Returns the DataFrame and the total weight. Each task sums one range partition. Ties are broken
    by a checkpointed row id, so even identical rows are spread across partitions. The remaining
    columns are excluded from the sort and shuffled only once.
    """
    sort_keys = [f"key{i}" for i in range(len(order_by))]
    checkpointed = checkpoint(
        frame.select(
            F.struct("*").alias("row"),
            *(column.alias(key) for column, key in zip(order_by, sort_keys)),
            F.monotonically_increasing_id().alias("tie"),
            weight.cast("bigint").alias("weight"),
        ),
        total="coalesce(sum(weight), 0)",
    )
    # Range boundaries are resampled on each evaluation, so checkpoint the partitions before use.
    partitioned = checkpointed.frame.drop("row").repartitionByRange(*sort_keys, "tie")
    partitioned = partitioned.withColumn("part", F.spark_partition_id())
    partitioned = checkpoint(partitioned, parts="coalesce(max(part), 0) + 1")

    partition_totals_df = partitioned.frame.groupBy("part").agg(
        F.sum("weight").alias("weight")
    )
    offsets_df = partition_totals_df.selectExpr(
        "part", "sum(weight) OVER (ORDER BY part) - weight AS offset"
    )
    running_sum = F.sum("weight").over(
        Window.partitionBy("part").orderBy(*sort_keys, "tie")
    )
    summed_df = partitioned.frame.withColumn("within", running_sum - F.col("weight"))
    summed_df = summed_df.join(
        broadcast_if_small(offsets_df, partitioned.metrics["parts"]), "part"
    )
    summed_df = checkpointed.frame.join(
        summed_df.selectExpr("tie", "offset + within AS total"), "tie"
    )
    return (
        unnest_row(summed_df, **{output_col: F.col("total")}),
        checkpointed.metrics["total"],
    )
