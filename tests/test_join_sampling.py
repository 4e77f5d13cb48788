"""Tests for detecting skewed join keys by sampling."""

import pytest

from hopspan.plans import joins
from hopspan.plans.checkpoints import checkpoint
from tests.support import rows, collect_with_shuffle_count


def test_balanced_join_shuffles_each_side_once(spark, as_if_large):
    left = spark.range(20_000)
    right = checkpoint(spark.range(20_000))
    actual, shuffle_count = collect_with_shuffle_count(
        spark, lambda: joins.balanced_join(left, right, ["id"])
    )
    assert len(actual) == 20_000 and shuffle_count < 42_000


@pytest.mark.parametrize(
    "lefts, rights, weight", [(3000, 3000, 1), (3000, 1, 3000), (0, 5, 10**6)]
)
def test_sampling_detects_skewed_key(spark, lefts, rights, weight):
    key_expr = "greatest(id, -1) AS id"
    left, right = (
        spark.range(-count, 5000).selectExpr(key_expr) for count in (lefts, rights)
    )
    skewed_keys = joins._find_skewed_keys(
        left, right, ["id"], f"if(id < 0, {weight}, 1)", split_right=True
    )
    assert [key for key, *_ in rows(skewed_keys)] == [-1]
