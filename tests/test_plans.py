"""Tests for checkpointing, ranking, skew joins and per-hop query plans."""

import math
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import hopspan
from hopspan import Graph
from hopspan.operators import components, cores, search_state
from hopspan.plans import propagation
from hopspan.plans.checkpoints import checkpoint, checkpoint_table
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import PropagationRule
from hopspan.plans.ranking import (
    with_row_number,
    with_group_row_number,
    with_group_prefix_sum,
)
from hopspan.plans.scratch import new_scratch_path, scratch_scope, shared_folder
from hopspan.plans.sessions import with_fixed_partitions
from hopspan.plans.sizing import LIMITS, partitions_for
from hopspan.schemas import EDGE_EVENTS_SCHEMA
from tests import brute_force
from tests.support import (
    at,
    create_df,
    job_group,
    random_edges,
    ring,
    rows,
    list_scratch_tables,
    get_shuffle_read_records,
)

COUNT_WALKS_RULE = PropagationRule(sends="true", merge={"walks": "sum(walks)"})


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(rows(df.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("store", [checkpoint, checkpoint_table])
def test_checkpoint_reports_row_count_and_metrics(spark, store):
    result = store(spark.range(5), total="sum(id)")
    assert (result.rows, result.metrics) == (5, {"total": 10})
    assert rows(result.frame) == rows(spark.range(5))
    assert store(spark.range(5).where("false")).rows == 0


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_count_scales_with_row_count(spark):
    assert partitions_for(spark, 0) == 1
    assert partitions_for(spark, 10**12) == 10**12 // LIMITS.max_task_rows


def test_fixed_partitions_do_not_modify_caller_session(spark):
    conf_before = spark.conf.getAll
    counts_df = with_fixed_partitions(
        spark.range(99).groupBy(F.col("id") % 9).count(), 3
    )
    assert spark.conf.getAll == conf_before
    checkpointed_df = checkpoint(counts_df).frame
    assert checkpointed_df.rdd.getNumPartitions() == 3
    assert checkpointed_df._jdf.sparkSession().equals(spark._jsparkSession)


def test_scratch_tables_are_cleaned_up(spark, edges_of):
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        checkpoint_table(spark.range(3))
        assert len(list_scratch_tables(spark) - tables_before) == 1
    edges = edges_of([(1, 2)])
    results = hopspan.hop_distribution(edges, 1), cores.core_numbers(edges)
    assert list_scratch_tables(spark) <= tables_before
    assert list(map(rows, results)) == [[(0, 2), (1, 1)], [(1, 1), (2, 1)]]


def test_row_numbers_follow_sort_order(spark, any_size):
    unsorted_df = spark.range(450).selectExpr(
        "id * 37 % 450 AS value", "int(id < 300) AS side"
    )
    table = checkpoint(unsorted_df)
    assert all(
        value == rank
        for value, _, rank in rows(with_row_number(table, ["value"], "place"))
    )
    ranked_by_group = rows(with_group_row_number(table, ["side"], ["value"], "place"))
    assert [rank for _, side, rank in ranked_by_group if side] == list(range(300))
    assert [rank for _, side, rank in ranked_by_group if not side] == list(range(150))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_huge, how):
    keys = [1] * 300 + [None] * 150 + [2] * 150 + [3, 4]
    left = create_df(spark, zip(keys, range(999)), "key bigint, a bigint")
    keys = [1] * 20 + [3] * 150 + [5, None]
    right = create_df(spark, zip(keys, range(999)), "key bigint, b bigint")
    assert rows(balanced_join(left, checkpoint(right), ["key"], how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different_rows", "equal_rows"])
def test_hot_key_is_spread_across_partitions(spark, as_if_huge, value):
    left = spark.range(4000).selectExpr("if(id < 3900, 0L, id) AS key", f"{value} AS a")
    right = checkpoint(spark.range(4000).toDF("key"))
    assert (
        max_partition_fraction(with_fixed_partitions(left.join(right.frame, "key"), 8))
        > 0.9
    )
    assert (
        max_partition_fraction(
            with_fixed_partitions(balanced_join(left, right, ["key"]), 8)
        )
        < 0.3
    )


@pytest.fixture
def unadaptive(spark):
    """Return a session with AQE (including partition coalescing) and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("job", [hopspan.adjacency, search_state.initial_state])
def test_hub_in_edges_do_not_cause_shuffle_skew(
    unadaptive, as_if_huge, monkeypatch, job
):
    monkeypatch.setattr(LIMITS, "broadcast_rows", -1)
    edges = unadaptive.range(6000).selectExpr(
        "id AS src", "if(id < 4000, 0, id) AS dst"
    )
    with job_group(unadaptive) as group:
        assert len(rows(job(edges))) >= 6000
    assert max(map(max, get_shuffle_read_records(unadaptive, group))) < 2000


def test_high_degree_vertex_expansion_is_spread_across_partitions(
    unadaptive, as_if_huge
):
    state = unadaptive.range(80).selectExpr(
        "0L AS id", "nullif(id, 0) AS start_id", "1 AS distance", "2 AS status"
    )
    state = state.selectExpr("*", "sequence(1L, 300L) AS neighbors")
    assert max_partition_fraction(search_state.next_state(state)) < 0.35


def test_join_broadcasts_only_within_row_limit(spark, as_if_huge, capsys):
    for extra_rows in (0, 1):
        right = checkpoint(spark.range(LIMITS.broadcast_rows + extra_rows))
        joined = with_fixed_partitions(balanced_join(spark.range(9), right, ["id"]), 2)
        assert ("Broadcast" in get_explain_output(joined, capsys)) == (not extra_rows)


def test_each_hop_adds_only_one_state_shuffle(edges_of, as_if_huge, capsys):
    graph = Graph.of(edges_of([(v, v + 1) for v in range(200)]))
    state = graph.vertices.selectExpr("id", "1L AS walks")
    with graph.index() as index:
        dfs = [index.plan(state, COUNT_WALKS_RULE, hops) for hops in (1, 4)]
        plans = [
            get_explain_output(with_fixed_partitions(df, index.partitions), capsys)
            for df in dfs
        ]
    one_hop_shuffles, four_hop_shuffles = (
        plan.count("ENSURE_REQUIREMENTS") for plan in plans
    )
    assert index.partitions > 1 and four_hop_shuffles - one_hop_shuffles == 3


@pytest.fixture
def records_per_pass(spark, monkeypatch):
    """Track the number of records shuffled by each propagation pass."""
    shuffle_counts = []

    def checkpoint_spy(df, **metrics):
        with job_group(spark) as group:
            result = checkpoint(df, **metrics)
        shuffle_counts.append(sum(map(sum, get_shuffle_read_records(spark, group))))
        return result

    monkeypatch.setattr(propagation, "checkpoint", checkpoint_spy)
    return shuffle_counts


@pytest.mark.parametrize("source_count", [20, 150], ids=["one_lane", "three_lanes"])
def test_late_hops_shuffle_only_their_frontier(
    edges_of, ids_of, monkeypatch, records_per_pass, source_count
):
    monkeypatch.setattr(LIMITS, "min_task_rows", 100)
    # Build a core, a similar number of vertices unreachable from it, and a tail with edges back to it.
    edges = random_edges(7, 400, 2400) + [(v, 0) for v in range(1000, 1500)]
    edges += [(0, 500)] + [
        (v, dst) for v in range(500, 516) for dst in (v + 1, v - 480)
    ]
    visits = hopspan.shortest_hops(edges_of(edges), ids_of(range(source_count)))
    graph = brute_force.successors(edges)
    assert rows(visits) == rows(brute_force.visits(graph, range(source_count)))
    # The last five hops combined shuffle fewer rows than the core's state contains.
    assert (
        records_per_pass[-1]
        < 400 * math.ceil(source_count / 64)
        < records_per_pass[0] / 5
    )


def test_nearly_converged_state_is_updated_incrementally(
    edges_of, monkeypatch, records_per_pass
):
    monkeypatch.setattr(LIMITS, "max_task_rows", 900)
    edges = [(v, (v + 1) % 1000) for v in range(1000)] + [
        (v - 1, v) for v in range(1000, 1012)
    ]
    expected = brute_force.core_numbers(brute_force.neighbors(edges))
    assert dict(rows(cores.core_numbers(edges_of(edges)))) == expected
    assert min(records_per_pass[2:]) < 1000


@pytest.fixture
def rows_per_pass(monkeypatch):
    """Track the number of rows checkpointed by each propagation pass."""
    row_counts = []
    original_checkpoint = propagation.checkpoint

    def checkpoint_spy(df, **metrics):
        result = original_checkpoint(df, **metrics)
        if "changed" in metrics:
            row_counts.append(result.rows)
        return result

    monkeypatch.setattr(propagation, "checkpoint", checkpoint_spy)
    return row_counts


def test_peeling_chain_attached_to_hub_checkpoints_only_chain(
    edges_of, monkeypatch, rows_per_pass
):
    monkeypatch.setattr(LIMITS, "max_task_rows", 1000)
    # The entire wheel graph is within two hops of every chain vertex.
    edges = ring(1, 1000) + [(v, v + 1) for v in range(1000, 1022)]
    edges += [(0, v) for v in range(1, 1023)]
    expected = brute_force.core_numbers(brute_force.neighbors(edges))
    assert dict(rows(cores.core_numbers(edges_of(edges)))) == expected
    assert rows_per_pass[0] == 1023 and max(rows_per_pass[1:5]) < 25


def test_trimming_chain_shuffles_and_checkpoints_only_chain(
    edges_of, monkeypatch, records_per_pass, rows_per_pass
):
    monkeypatch.setattr(LIMITS, "max_task_rows", 800)
    edges = [edge for start in range(0, 900, 3) for edge in ring(start, 3)]
    edges += [(0, 2)] + [(v, v + 1) for v in range(899, 921)]
    expected = [(v, v - v % 3, 3) for v in range(900)] + [
        (v, v, 1) for v in range(900, 922)
    ]
    assert rows(components.strong_components(edges_of(edges))) == expected
    assert rows_per_pass[0] == 919 and max(rows_per_pass[1:5]) < 25
    # The full pass shuffles the most records, and the next pass still has to cache the state.
    full_pass = records_per_pass.index(max(records_per_pass[:5]))
    assert max(records_per_pass[full_pass + 2 : full_pass + 5]) < 919 / 2


def test_sharded_hub_sends_one_message_per_edge(edges_of, as_if_huge, capsys):
    graph = Graph.of(edges_of([(0, v) for v in range(1, 300)]))
    state = graph.vertices.selectExpr("id", "1L AS walks")
    with graph.index() as index:
        assert "edge_shard" in get_explain_output(
            index.plan(state, COUNT_WALKS_RULE, 1), capsys
        )
        walks = index.advance(state, COUNT_WALKS_RULE, 2).frame
    assert rows(walks) == [(0, 1)] + [(v, 3) for v in range(1, 300)]


def test_propagation_recovers_from_loss_of_all_cached_blocks(
    spark, edges_of, as_if_huge
):
    graph = Graph.of(edges_of([(v, (v + 1) % 150) for v in range(150)]))
    state = graph.vertices.selectExpr("id", "1L AS walks")
    with graph.index() as index:
        for _ in range(2):
            state = index.advance(state, COUNT_WALKS_RULE, 2).frame
            cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
            assert cached_rdds
            for rdd in cached_rdds:
                spark.sparkContext._jsc.sc().env().blockManager().removeRdd(rdd.id())
    assert rows(state) == [(v, 16) for v in range(150)]


def test_prefix_sum_resets_per_group_with_skewed_keys(spark, any_size):
    df = spark.range(600).selectExpr(
        "id % 2 * (id % 7) AS key", "id", "id % 3 AS weight"
    )
    expected, totals = [], {}
    for key, row_id, weight in df.collect():
        expected.append((key, row_id, weight, totals.get(key, 0)))
        totals[key] = totals.get(key, 0) + weight
    actual = with_group_prefix_sum(checkpoint(df), ["key"], ["id"], "weight", "before")
    assert sorted(actual.collect()) == sorted(expected)
