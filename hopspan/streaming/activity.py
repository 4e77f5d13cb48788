"""Streaming metrics over edge events: hourly churn and reciprocated edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.time import HOUR_MICROS, period_number, utc_hour
from hopspan.operators.events import filter_add_events, valid_events
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_group_row_number
from hopspan.schemas import require_integer
from hopspan.sources.stored import VersionedTable
from hopspan.streaming.base import StreamJob, VersionedTableJob, create_stream_writer

HOURS_PER_WEEK = 168

_PAIRS_SCHEMA = "first_event_id bigint, answer_event_id bigint, src bigint, dst bigint, wait_micros bigint"


class HourlyActivity(VersionedTableJob):
    """Aggregates events by UTC hour of event time. Late events update their original hour."""

    _HOURS = """hour_start timestamp, adds bigint, removes bigint, active_tails bigint,
                late_events bigint"""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_seconds: int = 3600
    ):
        super().__init__(spark, folder)
        self._late_after_micros = late_after_seconds * 1_000_000
        self._hours = VersionedTable(spark, f"{folder}/hours", self._HOURS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts. Instead, unpivot each event into one row for
        # its event id and one for its source vertex (tail), then deduplicate and count.
        unpivoted = valid_events(stream).selectExpr(
            f"{utc_hour('event_time')} AS hour_start",
            "stack(2, op, event_id, 'tail', src) AS (kind, subject)",
            "unix_micros(logged_at) - unix_micros(event_time) AS delay",
        )
        return group_and_aggregate(
            unpivoted.dropDuplicates(["hour_start", "kind", "subject"]),
            "hour_start",
            adds="count_if(kind = 'add')",
            removes="count_if(kind = 'remove')",
            active_tails="count_if(kind = 'tail')",
            late_events=f"count_if(kind <> 'tail' AND delay > {self._late_after_micros})",
        )

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        self._hours.merge(version, batch, ["hour_start"])

    def result(self) -> DataFrame:
        return self._hours.read_latest()


class ReciprocatedEdges(StreamJob):
    """Appends every pair of an add event and a later add of the reverse edge within `max_hours`.

    Uses a stream-stream self-join, so a pair is written once both events have arrived, in either
    order. To limit skew from hot edges, events are bucketed by period and salted over a `spread`
    by `spread` grid of join keys. Neither parameter may change between restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_hours: int = HOURS_PER_WEEK,
        spread: int = 2,
    ):
        super().__init__(spark, folder)
        require_integer("max_hours", max_hours, 1)
        require_integer("spread", spread, 1)
        self._max_wait = max_hours * HOUR_MICROS
        self._spread = spread

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        adds = _deduplicate_additions(stream, self._max_wait)
        event_struct = "struct(micros, event_id)"
        salt = f"int(pmod(xxhash64(event_id), {self._spread}))"
        all_salts = f"explode(sequence(0, {self._spread - 1}))"
        forward_adds = adds.selectExpr(
            "src",
            "dst",
            "period",
            f"{salt} AS x",
            f"{all_salts} AS y",
            f"{event_struct} AS first",
        )
        reverse_adds = adds.selectExpr("*", f"{all_salts} AS x").selectExpr(
            "dst AS src",
            "src AS dst",
            "explode(array(period - 1, period)) AS period",
            "x",
            f"{salt} AS y",
            f"{event_struct} AS answer",
        )
        joined = forward_adds.join(
            reverse_adds, ["src", "dst", "period", "x", "y"]
        ).where("first < answer")
        pairs = joined.selectExpr(
            "first.event_id AS first_event_id",
            "answer.event_id AS answer_event_id",
            "src",
            "dst",
            "answer.micros - first.micros AS wait_micros",
        ).where(f"wait_micros <= {self._max_wait}")
        writer = create_stream_writer(pairs, f"{self.folder}/checkpoint", interval)
        return writer.start(f"{self.folder}/pairs", format="parquet")

    def result(self) -> DataFrame:
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(f"{self.folder}/pairs")


class FirstReciprocations(VersionedTableJob):
    """Matches each add event to the earliest later add of the reverse edge within `max_hours`.

    A late-arriving event replaces the stored match if it occurred earlier. Unmatched events are
    kept in the `answered=false` partition of the same table. Matching uses ranking instead of a
    stream-stream self-join, so the cost stays linear however often an edge is toggled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_hours: int = HOURS_PER_WEEK
    ):
        super().__init__(spark, folder)
        require_integer("max_hours", max_hours, 1)
        self._max_wait = max_hours * HOUR_MICROS
        schema = f"{_PAIRS_SCHEMA}, period bigint, micros bigint, answered boolean"
        self._table = VersionedTable(
            spark, f"{folder}/answers", schema, split_by="answered"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        adds = _deduplicate_additions(stream, self._max_wait)
        return adds.withColumnRenamed("event_id", "first_event_id")

    def apply(self, batch: MeasuredFrame, version: int) -> None:
        undirected_key = "least(src, dst) AS low", "greatest(src, dst) AS high"
        adjacent_periods = "explode(sequence(period - 1, period + 1)) AS period"
        affected_keys = checkpoint(
            batch.frame.selectExpr(*undirected_key, adjacent_periods).distinct()
        )
        existing = self._table.read(version - 1).selectExpr("*", *undirected_key)
        affected = balanced_join(
            existing, affected_keys, ["low", "high", "period"], "left_semi"
        )
        affected = affected.unionByName(
            batch.frame.selectExpr("*", *undirected_key), allowMissingColumns=True
        )

        match_struct = "struct(next.micros - micros AS wait_micros, next.event_id AS answer_event_id)"
        match_in_window = f"if(next.micros - micros <= {self._max_wait}, {match_struct}, NULL) AS offer"
        candidates = _with_next_reverse_edge(checkpoint(affected)).selectExpr(
            "*", match_in_window
        )
        is_better_match = "if(answered, offer < struct(wait_micros, answer_event_id), offer IS NOT NULL)"
        changes = candidates.where(f"answered IS NULL OR {is_better_match}").selectExpr(
            "* EXCEPT (answer_event_id, wait_micros, answered, next, offer)",
            "offer.*",
            "offer IS NOT NULL AS answered",
        )
        self._table.merge(version, checkpoint(changes), ["first_event_id"])

    def result(self) -> DataFrame:
        return (
            self._table.read_latest()
            .where("answered")
            .drop("period", "micros", "answered")
        )


def _deduplicate_additions(stream: DataFrame, period_micros: int) -> DataFrame:
    """Return (src, dst, period, micros, event_id) per distinct add event, excluding self-loops."""
    adds = filter_add_events(stream).where("src <> dst").dropDuplicates(["event_id"])
    period = f"{period_number('event_time', period_micros)} AS period"
    return adds.selectExpr(
        "src", "dst", period, "unix_micros(event_time) AS micros", "event_id"
    )


def _with_next_reverse_edge(adds: MeasuredFrame) -> DataFrame:
    """Add a `next` column with the (micros, event_id) of the next add of the reverse edge."""
    order_by = ["micros", "first_event_id"]
    ranked = checkpoint(
        with_group_row_number(adds, ["low", "high"], order_by, "on_link")
    )
    ranked = checkpoint(
        with_group_row_number(ranked, ["src", "dst"], order_by, "on_edge")
    )
    # An event's undirected row number minus its directed row number counts the earlier adds of the
    # reverse edge, which is the zero-based row number of the next one.
    forward_adds = ranked.frame.selectExpr("*", "on_link - on_edge AS turn")
    next_event = "struct(micros, first_event_id AS event_id) AS next"
    reverse_adds = ranked.select(
        "dst AS src", "src AS dst", "on_edge AS turn", next_event
    )
    joined = balanced_join(forward_adds, reverse_adds, ["src", "dst", "turn"], "left")
    return joined.select(*adds.frame.columns, "next")
