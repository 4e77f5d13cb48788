"""Tests for broadcast behavior and Python worker reuse in the corpus operators."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.llm.frames import checkpoint_and_free_shuffle, skew_join_groups
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.sizing import LIMITS
from tests.support import rows

JOINS = {
    "groups": lambda members, groups: skew_join_groups(members, groups, "node"),
    "balanced": lambda members, groups: balanced_join(
        members, checkpoint(groups), ["node"]
    ),
    "measured": lambda members, groups: members.join(
        checkpoint(groups).for_join(), "node"
    ),
}


@pytest.mark.parametrize("join", JOINS)
def test_exploded_rows_are_not_broadcast_based_on_size_estimate(
    spark, monkeypatch, capsys, join
):
    monkeypatch.setattr(LIMITS, "broadcast_rows", 100)
    members = spark.range(10).selectExpr(
        "id", "explode(sequence(id, id + 2000)) AS node"
    )
    JOINS[join](
        members, group_and_aggregate(members, "node", count="count(1)")
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_checkpoint_and_free_shuffle_reuses_python_worker_pool(spark):
    def emit_parent_pid(batches):
        for _ in batches:
            yield pa.record_batch({"parent": [os.getppid()]})

    session = spark.newSession()
    session.conf.set("spark.sql.artifact.isolation.enabled", "true")
    parent_pids_df = session.range(1, numPartitions=1).mapInArrow(
        emit_parent_pid, "parent bigint"
    )
    assert rows(checkpoint_and_free_shuffle(parent_pids_df)) == rows(
        checkpoint(parent_pids_df).frame
    )
