"""Degrees of separation in large directed graphs, on Apache Spark.

Any DataFrame with integer columns `src` and `dst` is a graph. The steps of the main job are
exported here; the other analyses are in `hopspan.operators`, `hopspan.learning` and
`hopspan.streaming`.
"""

from hopspan.operators.adjacency import adjacency, adjacency_pages, attach_neighbors
from hopspan.operators.distribution import distance_histogram, hop_distribution
from hopspan.operators.graph import Graph, sample_sources, vertices
from hopspan.operators.traversal import (
    expand_frontier,
    merge_visits,
    seed_visits,
    shortest_hops,
)
from hopspan.session import build_session
from hopspan.sources.results import (
    read_histogram,
    read_visits,
    snapshot_visits,
    write_histogram,
)
from hopspan.sources.sequence_files import read_edge_folder, read_edges

__all__ = [
    "Graph",
    "adjacency",
    "adjacency_pages",
    "attach_neighbors",
    "build_session",
    "distance_histogram",
    "expand_frontier",
    "hop_distribution",
    "merge_visits",
    "read_edge_folder",
    "read_edges",
    "read_histogram",
    "read_visits",
    "sample_sources",
    "seed_visits",
    "shortest_hops",
    "snapshot_visits",
    "vertices",
    "write_histogram",
]
