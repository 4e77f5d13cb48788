"""Distance and path queries for landmarks, requested vertex pairs and two-hop neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.operators import (
    events,
    flows,
    forwarding,
    landmarks,
    pair_search,
    pairs,
    paths,
    two_hop,
    weighted,
)
from hopspan.queries.common import (
    read_edges_and_landmarks,
    graph_edges,
    resolve_output_folder,
    tables,
)
from hopspan.sources.results import store


def landmark_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landmark's reachable vertex count, and its closeness and harmonic centrality."""
    return landmarks.landmark_closeness(*read_edges_and_landmarks(spark, data_dir))


def beyond_cap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices within 20 hops, beyond 20 hops and unreachable from each landmark."""
    return landmarks.beyond_cap_report(*read_edges_and_landmarks(spark, data_dir))


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landmark that reaches each vertex in the fewest hops."""
    return landmarks.nearest_landmark(*read_edges_and_landmarks(spark, data_dir))


def inbound_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landmarks reachable from each vertex and summarise their hop distances."""
    return landmarks.inbound_hops(*read_edges_and_landmarks(spark, data_dir))


def shortest_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each landmark's shortest-path tree, with the shortest-path count for each vertex."""
    return paths.shortest_path_tree(*read_edges_and_landmarks(spark, data_dir))


def landmark_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path, as a list of vertices, for each ordered pair of landmarks."""
    return paths.landmark_routes(*read_edges_and_landmarks(spark, data_dir))


def landmark_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality over shortest paths from the landmarks."""
    return paths.betweenness(*read_edges_and_landmarks(spark, data_dir))


def independent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge-disjoint paths for each ordered pair of landmarks."""
    return flows.independent_routes(*read_edges_and_landmarks(spark, data_dir))


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum path cost from each landmark, with edges weighted by endpoint degree."""
    return weighted.cheapest_paths(*read_edges_and_landmarks(spark, data_dir))


def ego_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subgraph within two hops of each landmark, partitioned by landmark."""
    networks = paths.ego_networks(*read_edges_and_landmarks(spark, data_dir))
    return store(networks, resolve_output_folder(spark, output), split_by="source")


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest arrival times from each landmark, following edge additions in time order."""
    return events.earliest_arrival(*tables(spark, data_dir, "edge_events", "landmarks"))


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact hop distance for each requested pair, up to 20 hops."""
    return pair_search.pair_distances(
        *tables(spark, data_dir, "graph_edges", "pair_requests")
    )


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-neighbour counts, Jaccard and Adamic-Adar scores for each requested pair."""
    return pairs.pair_common_neighbors(
        *tables(spark, data_dir, "graph_edges", "pair_requests")
    )


def forwarding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate routing a message for each requested pair using only local information."""
    inputs = tables(spark, data_dir, "graph_edges", "vertex_labels", "pair_requests")
    return forwarding.forwarding_chains(*inputs)


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of the vertices one and two hops from each vertex."""
    return two_hop.two_hop_reach(graph_edges(spark, data_dir))


def two_hop_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top five two-hop candidates, ranked by number of two-hop paths."""
    return two_hop.two_hop_suggestions(graph_edges(spark, data_dir))
