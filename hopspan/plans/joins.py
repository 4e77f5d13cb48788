"""Equi-joins that stay balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, with_shuffle_hint
from hopspan.plans.sizing import LIMITS

# A key is frequent if its row count exceeds the task row limit divided by this value. A key at
# that threshold is expected to have `_SAMPLED_ROWS_PER_KEY` rows in the sample.
_FREQUENT_KEY_DIVISOR = 8
_SAMPLED_ROWS_PER_KEY = 100
# A key too large for one task has at least this many sampled rows on its larger side.
_SAMPLED_ROWS_PER_SIDE = 20


def balanced_join(
    left: DataFrame,
    right: MeasuredFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Join on the columns `on`; `how` is inner, left, left_semi or left_anti.

    A small `right` is broadcast. Otherwise the join keys are sampled, and each key too large for
    one task is salted across a grid of tasks. Spark's own skew join handling is not sufficient
    here: it considers a join's input size, not its output, and it is skipped when an aggregation on
    the same key follows. `left` is read more than once, so it should be cheap to compute.
    `weight` is a SQL expression for the cost of a row of `right`, measured in ordinary rows.
    """
    on = list(on)
    if right.rows <= LIMITS.broadcast_rows:
        return left.join(right.for_join(), on, how)

    skewed_keys = _find_skewed_keys(
        left, right.frame, on, weight, split_right=how == "inner"
    )
    skewed_keys = checkpoint(skewed_keys, _row="max(_rows)", _column="max(_columns)")
    if not skewed_keys.rows:
        return left.join(with_shuffle_hint(right.frame), on, how)
    salted_left = _spread(left, skewed_keys, on, drawn="_row", repeated="_column")
    salted_right = with_shuffle_hint(
        _spread(right.frame, skewed_keys, on, drawn="_column", repeated="_row")
    )
    return salted_left.join(salted_right, [*on, "_row", "_column"], how).drop(
        "_row", "_column"
    )


def frequent_keys(keys: DataFrame) -> MeasuredFrame:
    """Find frequent keys by sampling. Sampling errors affect only performance, never results."""
    threshold = LIMITS.max_task_rows / _FREQUENT_KEY_DIVISOR
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / threshold)
    counts = keys.sample(fraction=fraction, seed=0).groupBy(*keys.columns).count()
    return checkpoint(counts.where(F.col("count") > threshold * fraction).drop("count"))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: MeasuredFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join the distinct rows of `left` to a large `right` with one row per `key`.

    Unlike `balanced_join`, it reads `left` once and never materializes it, so calls can be chained.
    Rows matching `hot_keys`, as returned by `frequent_keys`, get their values from a broadcast join
    and are salted for the shuffle.
    """
    if not hot_keys.rows:
        return left.join(with_shuffle_hint(right), key, how)
    value_cols = [name for name in right.columns if name != key]
    right = right.selectExpr(key, *value_cols, "true AS _found")
    keys = MeasuredFrame(hot_keys.frame.toDF(key), hot_keys.rows)
    hot_values = checkpoint(right.join(keys.for_join(), key, "left_semi"))
    hot_values = hot_values.select(
        key, *(f"{name} AS _hot{name}" for name in (*value_cols, "_found"))
    )

    flagged = left.join(keys.select(key, "true AS _hot").for_join(), key, "left")
    salt_expr = f"if(_hot OR {key} IS NULL, xxhash64({', '.join(left.columns)}) | 1, 0L) AS _salt"
    # Use `explode`, because Spark would constant-fold a literal out of the join keys.
    unsalted = with_shuffle_hint(right.selectExpr("*", "explode(array(0L)) AS _salt"))
    joined = flagged.selectExpr(*left.columns, salt_expr).join(
        unsalted, [key, "_salt"], "left"
    )
    joined = joined.join(hot_values.for_join(), key, "left")
    if how == "inner":
        joined = joined.where("_found OR _hot_found")
    left_cols = [name for name in left.columns if name != key]
    return joined.selectExpr(
        key, *left_cols, *(f"coalesce({c}, _hot{c}) AS {c}" for c in value_cols)
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: list[str], weight: str, split_right: bool
) -> DataFrame:
    """Return the keys that need several tasks, each with the dimensions of its salt grid.

    Rows are sampled in proportion to their weight. Sampling errors never change the join result.
    """
    sample_interval = max(1.0, math.sqrt(LIMITS.max_task_rows) / _SAMPLED_ROWS_PER_SIDE)
    all_keys = left.selectExpr(*on, "double(NULL) AS _weight").union(
        right.selectExpr(*on, weight)
    )
    sampled = all_keys.where(f"rand(0) * {sample_interval!r}D < coalesce(_weight, 1D)")
    # A key's first sampled row is not scaled up, since it may be that key's only row.
    scaled_weight = f"if(_weight < {sample_interval!r}D, {sample_interval!r}D, _weight)"
    right_size = (
        f"sum({scaled_weight}) - greatest({sample_interval!r}D - min(_weight), 0D)"
    )
    key_sizes = sampled.groupBy(*on).agg(
        F.expr(
            f"greatest((count_if(_weight IS NULL) - 1) * {sample_interval!r}D + 1, 1D) AS _lefts"
        ),
        F.expr(f"greatest({right_size}, 1D) AS _rights"),
    )
    grid_cells = f"ceil(_lefts * _rights / {LIMITS.max_task_rows})"
    max_grid_rows = (
        f"sqrt({grid_cells} * _lefts / _rights)" if split_right else "_lefts"
    )
    grid_rows = f"least({grid_cells}, ceil({max_grid_rows}))"
    grid_columns = f"ceil({grid_cells} / {grid_rows})" if split_right else "1L"
    return key_sizes.where(f"{grid_cells} > 1").selectExpr(
        *(f"{key} AS _hot_{key}" for key in on),
        f"{grid_rows} AS _rows",
        f"{grid_columns} AS _columns",
    )


def _spread(
    df: DataFrame, skewed_keys: MeasuredFrame, on: list[str], drawn: str, repeated: str
) -> DataFrame:
    """Salt each row on the `drawn` axis of its key's grid and replicate it along `repeated`.

    The salt is derived from a row id, so duplicate rows are also spread out. Salted rows are
    checkpointed because a retried task could assign different row ids.
    """
    join_condition = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in on))
    with_grid = df.join(skewed_keys.for_join(), join_condition, "left")
    salted = with_grid.where(f"coalesce({drawn}s, 1) = 1").selectExpr(
        "*", f"0L AS {drawn}"
    )
    if skewed_keys.metrics[drawn] > 1:
        salt_expr = f"pmod(xxhash64(monotonically_increasing_id()), {drawn}s)"
        salted = salted.union(
            checkpoint(
                with_grid.where(f"{drawn}s > 1").selectExpr("*", salt_expr)
            ).frame
        )
    replicate_expr = (
        f"explode(sequence(0L, coalesce({repeated}s, 1L) - 1)) AS {repeated}"
    )
    return salted.selectExpr(*df.columns, drawn, replicate_expr)
