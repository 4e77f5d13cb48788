"""Hilbert curve sharding on metadata columns, enabling file skipping for filters on any of them.

Uses only the DataFrame API and built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopspan.llm.frames import unused_column_names, with_prefix_sum
from hopspan.schemas import require_integer


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 6,
    tiebreaker: str = "doc_id",
) -> DataFrame:
    """Range-partition rows along a Hilbert curve, adding `curve_index`, `shard` and `slot`.

    Each column in `dimensions` may be of any sortable type and is quantised to `bits` bits using
    exact quantiles over all rows, with nulls first. Rows with the same curve index are ordered by
    the `tiebreaker` column, so a skewed value can span several shards and duplicate rows get
    adjacent slots. Shard row counts differ by at most one, and slots start at 0 in each shard.
    With fewer rows than shards, some shards are empty. Empty input produces empty output.
    """
    require_integer("shards", shards, 1)
    if not 0 < bits * len(dimensions) < 63 or bits > 12:
        raise ValueError(
            "need a dimension or more, of 1 to 12 bits each and at most 62 in all"
        )
    coordinates = [
        _quantise_dimension(docs, dimension, bits) for dimension in dimensions
    ]
    indexed_df = docs.withColumn("curve_index", hilbert_index(coordinates, bits))

    [rank_col] = unused_column_names(indexed_df, "rank")
    ranked_df, num_rows = with_prefix_sum(
        indexed_df, rank_col, [F.col("curve_index"), F.col(tiebreaker)], F.lit(1)
    )
    sharded_df = ranked_df.withColumn(
        "shard", F.expr(f"int({rank_col} * {shards} DIV {max(num_rows, 1)})")
    )
    first_rank_expr = f"(shard * {num_rows}L + {shards - 1}) DIV {shards}"
    return sharded_df.withColumn(
        "slot", F.expr(f"{rank_col} - {first_rank_expr}")
    ).drop(rank_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard, with a sorted, contiguous slot range in each file.

    `path` must not exist. Empty shards get no partition directory, so empty input creates none.
    """
    file_index = F.expr(f"slot DIV {rows_per_file}")
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a point with `bits` bits per coordinate.

    Uses Skilling's transform (2004): undo the curve's rotations and reflections from the most
    significant bit down, interleave the coordinate bits, and decode the result as a Gray code.
    """

    def undo_rotation(point: Column, step: Column) -> Column:
        axis, bit = step[0], step[1]
        should_reflect = point[axis].bitwiseAND(bit) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)

        def build_xor_mask(i: Column) -> Column:
            reflect_mask = F.when(should_reflect, F.when(i == 0, bit - 1).otherwise(0))
            return reflect_mask.when((i == 0) | (i == axis), swap_mask).otherwise(0)

        return F.transform(point, lambda value, i: value.bitwiseXOR(build_xor_mask(i)))

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            is_set = (point[step[0]].bitwiseAND(step[1]) != 0).cast("bigint")
            return index * 2 + is_set.bitwiseXOR(index % 2)

        return F.aggregate(steps, F.lit(0).cast("bigint"), append_bit)

    axis_bit_pairs = [
        [axis, 1 << bit]
        for bit in reversed(range(bits))
        for axis in range(len(coordinates))
    ]
    steps = F.array(*map(F.lit, axis_bit_pairs))
    return F.aggregate(
        steps, F.array(*coordinates).cast("array<int>"), undo_rotation, decode_gray_code
    )


def _quantise_dimension(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to one of `2**bits` quantile buckets, using the midpoint of its rank range."""
    counts_df = docs.groupBy(F.col(dimension).alias("value")).count()
    cumulative_df, num_rows = with_prefix_sum(
        counts_df, "before", [F.col("value")], F.col("count")
    )
    bucket_id = F.expr(
        f"int((2 * before + count) * {1 << bits} DIV {2 * max(num_rows, 1)}) AS cell"
    )
    buckets = (
        cumulative_df.groupBy(bucket_id)
        .agg(F.expr("min_by(value, before) AS lowest"))
        .collect()
    )

    def build_binary_search(buckets: list) -> Column:
        if len(buckets) <= 1:
            return F.lit(buckets[0].cell if buckets else 0)
        mid = len(buckets) // 2
        pivot = F.lit(buckets[mid].lowest).cast(counts_df.schema["value"].dataType)
        upper_branch = F.when(
            F.col(dimension) >= pivot, build_binary_search(buckets[mid:])
        )
        return upper_branch.otherwise(build_binary_search(buckets[:mid]))

    return build_binary_search(sorted(buckets))
