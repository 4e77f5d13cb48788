"""Base classes and helpers for streaming jobs.

Keyed state is managed by Spark's built-in stateful operators: deduplication, aggregation and joins.
Late and duplicate events can arrive after any delay, so no job sets a watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hopspan.plans.checkpoints import MeasuredFrame, checkpoint_table
from hopspan.plans.scratch import scratch_scope
from hopspan.plans.sessions import with_settings
from hopspan.session import ROCKSDB_STATE_SETTINGS, STATE_STORE_PROVIDER_KEY


def create_stream_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every `interval`, or uses `availableNow` if none is given.

    State is unbounded, so RocksDB is used unless the session configures a state store provider.
    Without a configured provider, the query runs in a cloned session and is not in `spark.streams`.
    """
    if stream.sparkSession.conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        stream = with_settings(stream, ROCKSDB_STATE_SETTINGS)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or restart the job in the background."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class VersionedTableJob(StreamJob):
    """Applies each micro-batch's updated rows to versioned tables with exactly-once semantics.

    Micro-batch n reads version n of the tables and writes version n + 1; version 0 is the initial
    snapshot. On restart, Spark replays the last batch with the same input and state, so the job
    recomputes the same versions and writes only the missing ones.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `apply`. Transformations may be stateful."""
        return stream

    @abstractmethod
    def apply(self, batch: MeasuredFrame, version: int) -> None:
        """Write `version` of the job's tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = create_stream_writer(
            self.prepare(stream), f"{self.folder}/checkpoint", interval
        )
        return writer.outputMode("update").foreachBatch(self._apply_batch).start()

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits state while evaluating the batch, so materialize it fully and exactly once.
        with scratch_scope():
            self.apply(checkpoint_table(batch), batch_id + 1)
