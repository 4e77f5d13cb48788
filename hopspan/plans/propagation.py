"""Message passing along edges, with several hops per Spark job.

The edges are partitioned by source, sorted and cached once. A hop joins the state to them and
groups by destination, which leaves the new state co-partitioned with the edges. Each hop therefore
takes one shuffle, preceded by map-side aggregation, and the edges are never reshuffled. If some
sources (hubs) have too many edges for one task, their edges are sharded, and a second shuffle of
the state replicates each hub's row to all of its shards.

Every vertex has a self-loop row among the edges, through which it receives its own state. The state
is therefore read only once per hop, and the query plan grows linearly with the number of hops.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.plans.checkpoints import MeasuredFrame, checkpoint, checkpoint_table
from hopspan.plans.sessions import with_fixed_partitions
from hopspan.plans.sizing import LIMITS, partitions_for

HOPS_PER_PASS = 5

# The number of sampled rows and the number of shards for the smallest hub.
_SAMPLED_ROWS_PER_HUB = 1000
_SHARDS_PER_HUB = 16

# A large state switches to incremental updates when fewer than one in this many rows has changed.
_FEW_CHANGES = 100
_CHANGES = "count_if(changed)"

# A state row whose vertex is not in the graph matches no edge and keeps its own id.
_ADDRESSED = ("*", "coalesce(dst, sender) AS id", "dst IS NULL OR dst = sender AS own")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PropagationRule:
    """Defines how one hop updates a state table with one row per (`keys`, id).

    `sends` is the SQL condition under which a row is sent along an out-edge. `merge` maps each
    column of the new state to a SQL aggregate over the rows arriving at a vertex. In those rows,
    `own` is true for the vertex's previous row, if it had one, and `sender` is the originating
    vertex. Both `sends` and `merge` may use edge attributes. `then` is applied to the merged state.
    Rows with equal values for the `together` keys are merged in the same partition, so `then` can
    group them without another shuffle. The caller must ensure that these groups are small.
    """

    sends: str
    merge: dict[str, str]
    keys: tuple[str, ...] = ()
    then: Callable[[DataFrame], DataFrame] = lambda state: state
    together: tuple[str, ...] = ()


def own_value(column: str) -> str:
    """Return `PropagationRule.merge` SQL for the vertex's previous `column`, or null if absent."""
    return f"max(if(own, {column}, NULL))"


def received_value(column: str) -> str:
    """Return `PropagationRule.merge` SQL for `column` as sent by neighbours, to be aggregated."""
    return f"if(own, NULL, {column})"


def _reactivation_rule(
    rule: PropagationRule, cached_state: DataFrame
) -> PropagationRule:
    """Build a rule that changes no rows and adds the `cached_state` rows `rule` will send to."""
    keys = [*rule.keys, "id"]
    value_cols = [name for name in cached_state.columns if name not in keys]
    cached_values = cached_state.selectExpr(
        *keys, f"struct({', '.join(value_cols)}) AS rested"
    )

    def reactivate(reached: DataFrame) -> DataFrame:
        matched = reached.join(cached_values, keys, "left").where(
            "awake OR rested IS NOT NULL"
        )
        latest_exprs = [
            f"if(awake, {name}, rested.{name}) AS {name}" for name in value_cols
        ]
        return matched.selectExpr(*keys, *latest_exprs)

    passthrough_aggs = {name: own_value(name) for name in value_cols}
    return replace(
        rule, merge=passthrough_aggs | {"awake": "bool_or(own)"}, then=reactivate
    )


class EdgeIndex:
    """Edges partitioned and cached for repeated hops. Use as a context manager to free the cache.

    `table` holds distinct edges and one self-loop row per vertex. `copies` is the maximum number of
    state rows per vertex, and `state_rows` is the state's row count, if known.
    """

    def __init__(self, table: MeasuredFrame, copies: int = 1, state_rows: int = 0):
        spark = table.frame.sparkSession
        self._copies = copies
        max_messages = table.rows * copies
        self.partitions = partitions_for(
            spark, max(table.rows, state_rows), max_messages
        )
        self._hubs = (
            self._find_hubs(table) if max_messages > LIMITS.max_task_rows else None
        )

        edges, partition_cols = table.frame, ["src"]
        if self._hubs:
            hash_expr = f"pmod(xxhash64({', '.join(edges.columns)}), shards)"
            shard_expr = (
                f"int(if(src = dst OR shards IS NULL, 0, {hash_expr})) AS edge_shard"
            )
            edges = edges.join(self._hubs.for_join(), F.expr("src = hub"), "left")
            edges = edges.selectExpr(*table.frame.columns, shard_expr)
            partition_cols = ["src", "edge_shard"]
        self._pinned: list[DataFrame] = []
        self._edges = self.pin(edges, partition_cols)

    def __enter__(self) -> EdgeIndex:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for frame in self._pinned:
            frame.unpersist()

    def pin(self, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Cache `frame` so that hops can join it on `keys` without shuffling or sorting it.

        It should come from `checkpoint_table`: Spark's cache lookup misses for a plain checkpoint
        that appears several times in one plan.
        """
        partitioned = frame.repartition(self.partitions, *keys).sortWithinPartitions(
            *keys
        )
        self._pinned.append(
            with_fixed_partitions(partitioned, self.partitions).persist()
        )
        return self._pinned[-1]

    def rows_from(self, tails: DataFrame) -> MeasuredFrame:
        """Return out-edges and self-loops of the distinct `id`s in `tails`, shuffling no others."""
        edges = self._edges.join(tails.selectExpr("id AS src"), "src", "left_semi")
        if self._hubs:
            senders = self._on_every_shard(tails.selectExpr("id AS sender"))
            join_condition = F.expr("sender = src AND shard = edge_shard")
            edges = self._edges.join(senders, join_condition, "left_semi").drop(
                "edge_shard"
            )
        return checkpoint_table(with_fixed_partitions(edges, self.partitions))

    def fits(self, state_rows: int) -> bool:
        """Return False if the state has outgrown the partitions and the index should be rebuilt."""
        return state_rows <= 2 * self.partitions * LIMITS.max_task_rows

    def plan(self, state: DataFrame, rule: PropagationRule, hops: int) -> DataFrame:
        """Return a lazy DataFrame of the state after `hops` hops."""
        join_sql = f"sender = src AND (src = dst OR ({rule.sends}))"
        if self._hubs:
            join_sql += " AND shard = edge_shard"
        join_condition = F.expr(join_sql)
        message_cols = [F.expr(sql) for sql in _ADDRESSED]
        group_cols = [F.expr(key) for key in (*rule.keys, "id")]
        agg_cols = [F.expr(f"{sql} AS {name}") for name, sql in rule.merge.items()]

        for _ in range(hops):
            senders = state.withColumnRenamed("id", "sender")
            if self._hubs:
                messages = self._on_every_shard(senders).join(
                    self._edges, join_condition, "left"
                )
                messages = messages.where("shard = 0 OR dst IS NOT NULL")
            else:
                messages = senders.join(self._edges, join_condition, "left")
            messages = messages.select(*message_cols)
            if rule.together:
                messages = messages.repartition(self.partitions, *rule.together)
            state = rule.then(messages.groupBy(*group_cols).agg(*agg_cols))
        return state

    def advance(
        self, state: DataFrame, rule: PropagationRule, hops: int, **metrics: str
    ) -> MeasuredFrame:
        """Run `hops` hops as one job and checkpoint the result."""
        planned = with_fixed_partitions(self.plan(state, rule, hops), self.partitions)
        result = checkpoint(planned, **metrics)
        logger.info(
            "Advanced %d hops to %d state rows: %s", hops, result.rows, result.metrics
        )
        return result

    def settle(
        self, state: DataFrame, rule: PropagationRule, max_hops: float = math.inf
    ) -> MeasuredFrame:
        """Iterate until the `changed` column is false on every row, or for at most `max_hops`.

        Only changed rows may send, no hop may drop a row, and skipping a hop must be safe for a row
        that receives nothing. This allows a large state with few changes to update incrementally.
        """
        while True:
            hops = min(HOPS_PER_PASS, max_hops)
            result = self.advance(state, rule, hops, changed=_CHANGES)
            max_hops = max_hops - hops
            while max_hops and self._is_quiet(result):
                result, max_hops = self._advance_at_rest(result, rule, max_hops)
            if not max_hops or not result.metrics["changed"]:
                return result
            state = result.frame

    def _is_quiet(self, state: MeasuredFrame) -> bool:
        is_large = state.rows * self._copies > LIMITS.max_task_rows
        return is_large and 0 < state.metrics["changed"] * _FEW_CHANGES < state.rows

    def _advance_at_rest(
        self, state: MeasuredFrame, rule: PropagationRule, max_hops: float
    ) -> tuple[MeasuredFrame, float]:
        """Run passes that shuffle and write only active rows; return the state and remaining hops.

        The full state is cached alongside the edges, and a row becomes active when it is sent a
        message. Active rows are upserted into the full state once the passes have written as many
        rows as that upsert will.
        """
        keys = [*rule.keys, "id"]
        snapshot = checkpoint_table(state.frame)
        cached_state = self.pin(snapshot.frame, keys)
        reactivation = _reactivation_rule(rule, cached_state)
        incremental_rule = replace(
            rule, then=lambda merged: self.plan(rule.then(merged), reactivation, 1)
        )

        active = self.plan(state.frame.where("changed"), reactivation, 1)
        changed_count = state.metrics["changed"]
        rows_written = 0
        while changed_count and max_hops and rows_written < state.rows:
            hops = min(HOPS_PER_PASS, max_hops)
            result = self.advance(active, incremental_rule, hops, changed=_CHANGES)
            active = result.frame
            changed_count = result.metrics["changed"]
            rows_written = rows_written + result.rows
            max_hops = max_hops - hops

        full_state = (
            cached_state.join(active, keys, "left_anti")
            .unionByName(active)
            .coalesce(self.partitions)
        )
        full_state = with_fixed_partitions(
            full_state.select(*state.frame.columns), self.partitions
        )
        merged = checkpoint(full_state, changed=_CHANGES)
        self._pinned.pop().unpersist()
        snapshot.release()
        return merged, max_hops

    def _find_hubs(self, table: MeasuredFrame) -> MeasuredFrame | None:
        """Find source vertices with enough edges to cause straggler tasks, by sampling.

        Sampling errors affect only load balance, never results.
        """
        num_cores = table.frame.sparkSession.sparkContext.defaultParallelism
        min_hub_rows = min(
            table.rows / min(self.partitions, num_cores) / 2, LIMITS.max_task_rows
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HUB / min_hub_rows)
        threshold = math.ceil(min_hub_rows * fraction)
        counts = (
            table.frame.select("src").sample(fraction, seed=0).groupBy("src").count()
        )
        hubs = checkpoint(
            counts.where(f"count > {threshold}").selectExpr(
                "src AS hub",
                f"int(ceil({_SHARDS_PER_HUB} * count / {threshold})) AS shards",
            )
        )
        return hubs if hubs.rows else None

    def _on_every_shard(self, senders: DataFrame) -> DataFrame:
        """Replicate each hub's state to every shard of its edges."""
        return senders.join(
            self._hubs.for_join(), F.expr("sender = hub"), "left"
        ).selectExpr(
            *senders.columns, "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
        )
