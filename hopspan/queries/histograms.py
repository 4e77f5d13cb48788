"""Hop histograms and derived statistics. Sampled queries use about 20 source vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.functions.sampling import sampling_denominator
from hopspan.jobs.histogram import write_hop_distribution
from hopspan.operators import circles, copurchase, distribution, scenarios
from hopspan.queries.common import graph_edges, resolve_output_folder, tables
from hopspan.sources import results
from hopspan.sources.datasets import read_table
from hopspan.sources.sequence_files import decode_edge_files


def hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge table's (source, vertex) pairs at each hop distance from 0 to 20."""
    return distribution.hop_distribution(graph_edges(spark, data_dir))


def hop_distribution_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the hop histogram from binary edge files, write it as text and read it back."""
    decoded_files = decode_edge_files(read_table(spark, data_dir, "edge_files"))
    return write_hop_distribution(decoded_files, resolve_output_folder(spark, output))


def write_histogram(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table's histogram as text, and return its numbered lines."""
    path = resolve_output_folder(spark, output)
    results.write_histogram(hop_distribution(spark, data_dir), path)
    return results.read_histogram_lines(spark, path)


def copurchase_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop histogram of the graph linking each part to those on the next order line."""
    lineitem, part = tables(spark, data_dir, "lineitem", "part")
    return copurchase.copurchase_hop_distribution(
        lineitem, sampling_denominator(part.count())
    )


def all_pairs_hop_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop histogram of each circle, using every member as a source."""
    return circles.all_pairs_hop_distributions(
        read_table(spark, data_dir, "circle_edges")
    )


def separation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sampled distances: mean, median, effective diameter and share within six hops."""
    return distribution.separation_summary(graph_edges(spark, data_dir))


def hop_distribution_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the hop histogram to all pairs, with standard errors to check the sample size."""
    return distribution.hop_distribution_error_bars(graph_edges(spark, data_dir))


def topic_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance between topics, sampling three sources per topic."""
    return distribution.topic_separation(
        *tables(spark, data_dir, "graph_edges", "vertex_labels")
    )


def undirected_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undirected hop histograms over all edges and over mutual edges only."""
    return scenarios.undirected_hop_distribution(graph_edges(spark, data_dir))


def hub_removal_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop histogram after removing the top 1 percent of vertices by degree."""
    return scenarios.hub_removal_hop_distribution(graph_edges(spark, data_dir))


def rewired_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline hop histogram on a degree-preserving rewiring of the graph."""
    return distribution.hop_distribution(scenarios.rewire(graph_edges(spark, data_dir)))


def monthly_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop histogram from the landmarks for each month-end snapshot of the event log."""
    inputs = tables(spark, data_dir, "graph_edges", "edge_events", "landmarks")
    return scenarios.monthly_hop_distribution(*inputs)
