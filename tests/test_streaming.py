"""Test streaming jobs with out-of-order delivery, restarts and mid-batch failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from hopspan.operators import repair
from hopspan.plans.sizing import LIMITS
from hopspan.queries import streams, streams_sql
from hopspan.session import STATE_STORE_PROVIDER_KEY
from hopspan.sources.datasets import stream_table
from hopspan.sources.stored import VersionedTable
from hopspan.streaming.activity import HourlyActivity
from hopspan.streaming.ingest import EdgeIngest
from tests.datasets import EDGE_CASE_TABLES
from tests.support import (
    assert_rows,
    at,
    rows,
    run_duckdb_sql,
    list_scratch_tables,
    write_table,
)

STREAMED_TABLES = {
    "stream_edge_ingest": "edge_events",
    "stream_hourly_activity": "edge_events",
    "stream_reciprocated_edges": "edge_events",
    "deduplicated_reciprocated_edges": "toggle_events",
    "stream_live_degrees": "edge_events",
    "stream_source_discovery": "edge_events",
    "stream_hop_distribution": "edge_events",
    "stream_pair_estimates": "pair_requests",
}


class StreamHarness:
    """Run a streaming job on a source table whose rows arrive out of order in three files."""

    def __init__(self, spark, base_dir, name):
        self.spark, self.name = spark, name
        self.data = base_dir / "data"
        self.output = base_dir / "output"
        self.table = STREAMED_TABLES[name]
        for table, (schema, records) in EDGE_CASE_TABLES.items():
            if table != self.table:
                write_table(self.data / f"{table}.parquet", records, schema)

    def deliver(self, part: int) -> None:
        schema, records = EDGE_CASE_TABLES[self.table]
        shuffled = random.Random(51).sample(records, len(records))
        write_table(
            self.data / f"{self.table}.parquet/{part}.parquet",
            shuffled[part::3],
            schema,
        )

    def run_and_check(self) -> None:
        result = getattr(streams, self.name)(
            self.spark, str(self.data), str(self.output)
        )
        assert_rows(
            result, run_duckdb_sql(self.data, getattr(streams_sql, self.name.upper()))
        )


@pytest.fixture
def local_time_zone(spark):
    """Set a fractional-hour UTC offset so any use of the session zone shifts hours and dates."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_query_after_each_restart(
    spark, tmp_path, local_time_zone, name
):
    harness = StreamHarness(spark, tmp_path, name)
    for part in range(3):
        harness.deliver(part)
        harness.run_and_check()
        if part == 1:
            # Delete the commit log entry so the batch that was just written is replayed.
            for pattern in ("**/commits/1", "**/commits/.1.crc"):
                for commit_file in harness.output.glob(pattern):
                    commit_file.unlink()


@pytest.mark.parametrize(
    ("name", "failing_column"),
    [
        ("stream_hourly_activity", "adds"),
        ("stream_live_degrees", "out_degree"),
        ("stream_hop_distribution", "vertices"),
        ("deduplicated_reciprocated_edges", "answered"),
        ("stream_source_discovery", "first_seen"),
    ],
)
def test_mid_batch_failure_causes_no_data_loss(
    spark, tmp_path, monkeypatch, name, failing_column
):
    harness = StreamHarness(spark, tmp_path, name)
    original_write = VersionedTable.write

    def fail_on_last_table(table, version, df):
        if version and failing_column in df.columns:
            raise OSError("made-up failure")
        original_write(table, version, df)

    harness.deliver(0)
    harness.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "write", fail_on_last_table)
        harness.run_and_check()
    harness.deliver(2)
    harness.run_and_check()


def test_ingest_partitions_by_date_and_quarantines_each_invalid_event_once(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "stream_edge_ingest")
    for part in range(3):
        harness.deliver(part)
    harness.run_and_check()
    assert (harness.output / "events/event_date=2025-02-01").is_dir()
    quarantined = EdgeIngest(spark, str(harness.output)).quarantined()
    assert rows(quarantined.where("reason IS NOT NULL").select("event_id")) == [
        (event_id,) for event_id in range(15, 19)
    ]


def test_running_job_picks_up_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_hourly_activity")
    harness.deliver(0)
    job = HourlyActivity(spark, str(harness.output))
    query = job.start(
        stream_table(spark, str(harness.data), harness.table),
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        harness.deliver(1)
        while query.lastProgress.batchId < 1:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.result(), run_duckdb_sql(harness.data, streams_sql.STREAM_HOURLY_ACTIVITY)
    )


@pytest.mark.parametrize(
    ("name", "operators"),
    [
        ("stream_hourly_activity", {"dedupe", "stateStoreSave"}),
        ("stream_reciprocated_edges", {"dedupe", "symmetricHashJoin"}),
        ("deduplicated_reciprocated_edges", {"dedupe"}),
        ("stream_live_degrees", {"stateStoreSave"}),
        ("stream_source_discovery", {"stateStoreSave"}),
        ("stream_hop_distribution", {"dedupe"}),
        ("stream_pair_estimates", set()),
    ],
)
def test_large_batches_use_spark_state_store(
    spark, tmp_path, monkeypatch, name, operators
):
    monkeypatch.setattr(LIMITS, "broadcast_rows", 2)
    monkeypatch.setattr(repair, "MAX_RELAXED_SHARE", 1)
    harness = StreamHarness(spark, tmp_path, name)
    tables_before = list_scratch_tables(spark)
    harness.deliver(0)
    harness.deliver(1)
    harness.run_and_check()
    harness.deliver(2)
    harness.run_and_check()
    assert list_scratch_tables(spark) <= tables_before
    if operators:
        metadata = spark.read.load(
            str(harness.output / "checkpoint"), format="state-metadata"
        )
        assert {row.operatorName for row in metadata.collect()} == operators


@pytest.mark.parametrize(
    "name", ["stream_reciprocated_edges", "deduplicated_reciprocated_edges"]
)
def test_reciprocation_handles_bursts_of_edge_adds_across_weeks(
    spark, tmp_path, monkeypatch, name
):
    rng = random.Random(52)
    table = STREAMED_TABLES[name]
    hours = [0, 1, 167, 168, 169, 336, 505, 900]
    edges = [(1, 2), (1, 2), (2, 1), (3, 1), (1, 3)]
    events = [
        (n, at(rng.choice(hours)), at(0), "add", *rng.choice(edges)) for n in range(90)
    ]
    monkeypatch.setitem(
        EDGE_CASE_TABLES, table, (EDGE_CASE_TABLES[table][0], events + events[:30])
    )
    harness = StreamHarness(spark, tmp_path, name)
    for part in range(3):
        harness.deliver(part)
        harness.run_and_check()


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    harness = StreamHarness(spark, tmp_path, "stream_edge_ingest")
    conf_before = spark.conf.getAll
    harness.deliver(0)
    harness.run_and_check()
    assert (
        "RocksDBStateStoreProvider"
        in (harness.output / "checkpoint/events/offsets/0").read_text()
    )
    assert spark.conf.getAll == conf_before
