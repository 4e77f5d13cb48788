"""Row numbers and prefix sums that never put a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopspan.plans.checkpoints import MeasuredFrame, broadcast_if_small, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.sizing import LIMITS, partitions_for

# monotonically_increasing_id() keeps the position within a partition in its low 33 bits.
_POSITION_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


def with_row_number(
    table: MeasuredFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number in `order_by` order. Only identical rows may tie.

    Each range partition is numbered independently, then offset by the row count of earlier ones.
    """
    num_partitions = partitions_for(table.frame.sparkSession, table.rows)
    if num_partitions == 1:
        sorted_df = table.frame.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.selectExpr("*", f"{_POSITION_IN_PARTITION} AS {output_col}")

    # Range bounds are resampled on each evaluation, so checkpoint the partitions before reuse.
    partitioned_df = checkpoint(
        table.frame.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_POSITION_IN_PARTITION} AS _position",
        )
    ).frame
    running_count = F.sum("count").over(Window.orderBy("_range"))
    offsets = (
        partitioned_df.groupBy("_range")
        .count()
        .withColumn("_offset", running_count - F.col("count"))
    )
    return partitioned_df.join(
        broadcast_if_small(offsets.drop("count"), num_partitions), "_range"
    ).selectExpr(*table.frame.columns, f"_offset + _position AS {output_col}")


def with_group_row_number(
    table: MeasuredFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a zero-based row number within each group of non-null `keys`."""
    if table.rows <= LIMITS.max_task_rows:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return table.frame.withColumn(output_col, (row_number - 1).cast("bigint"))

    numbered_df = with_row_number(table, [*keys, *order_by], "_overall")
    group_offsets = checkpoint(
        numbered_df.groupBy(*keys).agg(F.expr("min(_overall) AS _first"))
    )
    return balanced_join(numbered_df, group_offsets, keys).selectExpr(
        *table.frame.columns, f"_overall - _first AS {output_col}"
    )


def with_group_prefix_sum(
    table: MeasuredFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight_col` per group of non-null `keys`.

    Weights must be non-negative, and `order_by` must have no ties within a group.
    """

    def exclusive_prefix_sum(*partition_cols: str, order_cols: Sequence[str]) -> Column:
        return F.sum(weight_col).over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col(weight_col)

    if table.rows <= LIMITS.max_task_rows:
        return table.frame.withColumn(
            output_col, exclusive_prefix_sum(*keys, order_cols=order_by)
        )

    # A large group spans several range partitions: sum within each, then add the earlier totals.
    num_partitions = partitions_for(table.frame.sparkSession, table.rows)
    partitioned_df = table.frame.repartitionByRange(num_partitions, *keys, *order_by)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    ).frame
    range_keys = [*keys, "_range"]
    offsets = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = offsets.select(
        *range_keys, exclusive_prefix_sum(*keys, order_cols=["_range"]).alias("_offset")
    )
    joined_df = partitioned_df.withColumn(
        "_within", exclusive_prefix_sum(*range_keys, order_cols=order_by)
    ).join(offsets, range_keys)
    return joined_df.selectExpr(
        *table.frame.columns, f"_offset + _within AS {output_col}"
    )
