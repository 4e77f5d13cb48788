"""Tests for the number of times enumerated two-hop paths are shuffled."""

import pytest

from hopspan.operators import two_hop
from hopspan.plans.sessions import with_fixed_partitions
from tests.support import job_group, random_edges, rows, get_shuffle_read_records


@pytest.mark.parametrize("name", ["two_hop_suggestions", "two_hop_reach"])
def test_paths_for_each_vertex_are_aggregated_in_one_task(
    spark, edges_of, as_if_large, name
):
    result_df = getattr(two_hop, name)(edges_of(random_edges(34, 500, 5000)))
    with job_group(spark) as group:
        rows(with_fixed_partitions(result_df, 40))
    *other_record_counts, path_record_count = sorted(
        map(sum, get_shuffle_read_records(spark, group))
    )
    assert max(other_record_counts) < 12_000 < path_record_count
