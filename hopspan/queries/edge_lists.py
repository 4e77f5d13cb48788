"""Queries that import, clean, update and profile edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.jobs import edge_tables
from hopspan.operators import degrees, graph, history
from hopspan.operators.adjacency import adjacency_pages
from hopspan.queries.common import graph_edges, resolve_output_folder, tables
from hopspan.sources.datasets import read_table
from hopspan.sources.results import store
from hopspan.sources.sequence_files import decode_edge_files


def read_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import edges from the binary edge files and write a list of the unreadable files."""
    decoded_files = decode_edge_files(read_table(spark, data_dir, "edge_files"))
    return edge_tables.import_edge_files(
        decoded_files, resolve_output_folder(spark, output)
    )


def import_edge_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import edges from text dumps, quarantine malformed lines and return each line's outcome."""
    lines = read_table(spark, data_dir, "edge_lines")
    return edge_tables.import_edge_lines(lines, resolve_output_folder(spark, output))


def compact_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated edges with their occurrence counts, and quarantine invalid rows."""
    return edge_tables.compact_edges(
        graph_edges(spark, data_dir), resolve_output_folder(spark, output)
    )


def apply_edge_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table and merge the add and remove events into it."""
    edges, events = tables(spark, data_dir, "graph_edges", "edge_events")
    return edge_tables.apply_edge_events(
        edges, events, resolve_output_folder(spark, output)
    )


def edge_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each edge's validity periods (SCD Type 2) for point-in-time graph searches."""
    periods = history.edge_history(
        *tables(spark, data_dir, "graph_edges", "edge_events")
    )
    return store(periods, resolve_output_folder(spark, output))


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertex ids that appear at either end of an edge."""
    return graph.vertices(graph_edges(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted out-neighbours, paginated to bound the row size for hubs."""
    return adjacency_pages(graph_edges(spark, data_dir))


def edge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, duplicates, self-loops and sinks as a check before a long run."""
    return degrees.edge_quality_report(graph_edges(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's edge rows and distinct neighbours, both inbound and outbound."""
    return degrees.vertex_degrees(graph_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and complementary CDF of in-degrees and out-degrees."""
    return degrees.degree_distribution(graph_edges(spark, data_dir))


def degree_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge reciprocity and degree assortativity."""
    return degrees.degree_mixing(graph_edges(spark, data_dir))
