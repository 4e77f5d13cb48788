"""Tests for joining source and destination vertex values to edges at scale."""

import pytest

from hopspan import Graph
from hopspan.operators.degrees import join_endpoint_values
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.sessions import with_fixed_partitions
from tests.support import job_group, rows, get_shuffle_read_records


@pytest.mark.parametrize("how", ["inner", "left"])
def test_endpoint_join_balances_hub_edges_across_partitions(
    spark, edges_of, as_if_huge, how
):
    edges = (
        [(0, v) for v in range(3000)]
        + [(v, -1) for v in range(3000)]
        + [(None, 2), (2, 4)]
    )
    vertex_values = checkpoint(
        spark.range(0, 400, 2).selectExpr("id", "nullif(id, 4) AS value")
    )
    expected_df = edges = edges_of(edges)
    with job_group(spark) as group_id:
        actual = rows(
            with_fixed_partitions(join_endpoint_values(edges, vertex_values, how), 8)
        )
    for endpoint in ("src", "dst"):
        expected_df = expected_df.join(
            vertex_values.frame.toDF(endpoint, f"{endpoint}_value"), endpoint, how
        )
    assert actual == rows(expected_df)
    shuffle_reads = get_shuffle_read_records(spark, group_id)
    assert max(max(stage_reads) for stage_reads in shuffle_reads[-2:]) < 1500
