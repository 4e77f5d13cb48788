"""Streaming queries that run until all available input has been processed.

Rerunning a query with the same `output` resumes it, processing only newly added files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.queries.common import (
    FIXED_DENOM,
    read_edges_and_landmarks,
    graph_edges,
    resolve_output_folder,
)
from hopspan.sources.datasets import stream_table
from hopspan.streaming.activity import (
    FirstReciprocations,
    HourlyActivity,
    ReciprocatedEdges,
)
from hopspan.streaming.distances import LiveHopDistribution, PairDistanceEstimates
from hopspan.streaming.ingest import EdgeIngest
from hopspan.streaming.vertices import LiveDegrees, SourceDiscovery


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid edge events exactly once, partitioned by date, and quarantine invalid ones."""
    return EdgeIngest(spark, resolve_output_folder(spark, output)).run(
        _read_event_stream(spark, data_dir)
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count additions, removals, distinct `src` vertices and late events per event-time hour."""
    return HourlyActivity(spark, resolve_output_folder(spark, output)).run(
        _read_event_stream(spark, data_dir)
    )


def stream_reciprocated_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each edge addition to additions of the reverse edge within the following week."""
    return ReciprocatedEdges(spark, resolve_output_folder(spark, output)).run(
        _read_event_stream(spark, data_dir)
    )


def deduplicated_reciprocated_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each addition of a frequently toggled edge to its first reciprocation within a week."""
    events = stream_table(spark, data_dir, "toggle_events")
    return FirstReciprocations(spark, resolve_output_folder(spark, output)).run(events)


def stream_live_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each vertex's in-degree and out-degree as edges are added and removed."""
    job = LiveDegrees(spark, resolve_output_folder(spark, output))
    return job.create(graph_edges(spark, data_dir)).run(
        _read_event_stream(spark, data_dir)
    )


def stream_source_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find vertices first seen in the stream and flag those that belong to the source sample."""
    job = SourceDiscovery(spark, resolve_output_folder(spark, output), FIXED_DENOM)
    return job.create(graph_edges(spark, data_dir)).run(
        _read_event_stream(spark, data_dir)
    )


def stream_hop_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each landmark's hop histogram as new edges shorten paths."""
    job = LiveHopDistribution(spark, resolve_output_folder(spark, output))
    return job.create(*read_edges_and_landmarks(spark, data_dir)).run(
        _read_event_stream(spark, data_dir)
    )


def stream_pair_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a distance upper bound for each incoming request from a stored landmark index."""
    job = PairDistanceEstimates(spark, resolve_output_folder(spark, output))
    job.create(*read_edges_and_landmarks(spark, data_dir))
    return job.run(stream_table(spark, data_dir, "pair_requests"))


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "edge_events")
