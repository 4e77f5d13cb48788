"""Ingest a stream of edge events into Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopspan.functions.time import utc_date
from hopspan.operators.events import invalid_events, valid_events
from hopspan.plans.sizing import LIMITS
from hopspan.schemas import EDGE_EVENTS_SCHEMA
from hopspan.streaming.base import create_stream_writer

_EVENT_COLUMNS = ["event_id", "event_time", "event_date", "op", "src", "dst"]


class EdgeIngest:
    """Deduplicates events and appends them to date-partitioned `events`, or `quarantine` if invalid."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or restart the events and quarantine queries in the background."""
        valid = valid_events(stream).dropDuplicates(["event_id"])
        valid = valid.withColumn("event_date", F.expr(utc_date("event_time"))).select(
            *_EVENT_COLUMNS
        )
        # Repartition by date to avoid small files, and by event id range to split up skewed dates.
        valid = valid.repartition(
            "event_date", F.expr(f"event_id DIV {LIMITS.max_task_rows}")
        )
        invalid = invalid_events(stream).dropDuplicates(["event_id"])
        return [
            self._append(valid, "events", interval, split_by="event_date"),
            self._append(invalid, "quarantine", interval),
        ]

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table of valid events."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def result(self) -> DataFrame:
        return self._read("events", "event_date date").select(*_EVENT_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self._read("quarantine", "reason string")

    def _append(
        self,
        df: DataFrame,
        table_name: str,
        interval: str | None,
        split_by: str | None = None,
    ) -> StreamingQuery:
        writer = create_stream_writer(
            df, f"{self.folder}/checkpoint/{table_name}", interval
        )
        return writer.start(
            f"{self.folder}/{table_name}", format="parquet", partitionBy=split_by
        )

    def _read(self, table_name: str, extra_column: str) -> DataFrame:
        reader = self.spark.read.schema(f"{EDGE_EVENTS_SCHEMA}, {extra_column}")
        return reader.parquet(f"{self.folder}/{table_name}")
