"""All-pairs metrics for a small graph, computed with matrix products within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hopspan.plans.shipping import register_module_by_value

register_module_by_value(__name__)

MEMBER_METRICS_SCHEMA = (
    "circle_id bigint, id bigint, counts array<bigint>, score double"
)


def compute_member_metrics(
    edges: pa.Table, max_depth: int, score: str | None
) -> pa.Table:
    """Compute `MEMBER_METRICS_SCHEMA` rows for one circle from its (circle_id, src, dst) edges.

    `counts[d]` is the number of vertices d hops from the member. `score` selects "betweenness"
    or "clustering" (which requires symmetric edges); otherwise the score column is 0.
    """
    ids, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    adjacency = np.zeros((len(ids), len(ids)))
    adjacency[tuple(endpoints.reshape(2, -1))] = 1
    np.fill_diagonal(adjacency, 0)

    path_counts = frontier_counts = np.eye(len(ids))
    levels = [path_counts > 0]
    while len(levels) <= max_depth and levels[-1].any():
        frontier_counts = (frontier_counts @ adjacency) * (path_counts == 0)
        path_counts = path_counts + frontier_counts
        levels.append(frontier_counts > 0)

    scores = np.zeros(len(ids))
    if score == "betweenness":
        scores = _betweenness_centrality(adjacency, path_counts, levels)
    elif score == "clustering":
        scores = _clustering_coefficients(adjacency)
    return pa.table(
        {
            "circle_id": pa.repeat(edges["circle_id"][0], len(ids)),
            "id": ids,
            "counts": np.sum(levels, axis=2).T.tolist(),
            "score": scores,
        }
    )


def _betweenness_centrality(
    adjacency: np.ndarray, path_counts: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    dependency = np.zeros_like(path_counts)
    inverse_counts = 1 / np.maximum(path_counts, 1)
    for distance in range(len(levels) - 1, 1, -1):
        dependency += (
            ((inverse_counts + dependency) * levels[distance]) @ adjacency.T
        ) * levels[distance - 1]
    return (path_counts * dependency).sum(axis=0)


def _clustering_coefficients(adjacency: np.ndarray) -> np.ndarray:
    degrees = adjacency.sum(axis=1)
    closed_pairs = ((adjacency @ adjacency) * adjacency).sum(axis=1)
    return closed_pairs / np.maximum(degrees * (degrees - 1), 1)
