"""Cluster circles into families by their normalised hop-distance histograms."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED
from hopspan.plans.checkpoints import checkpoint
from hopspan.schemas import MAX_DEPTH

_MAX_RESTARTS = 16
# Stop restarting k-means once at most this fraction of the variance is unexplained.
_COST_TOLERANCE = 0.2

logger = logging.getLogger(__name__)


def compute_hop_profiles(
    histograms: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (circle_id, pairs, profile): the fraction of pairs at each of 1 to `max_depth` hops."""
    fractions_sql = ", ".join(
        f"sum(if(distance = {hops}, pairs, 0)) / sum(pairs)"
        for hops in range(1, max_depth + 1)
    )
    in_range_df = histograms.where(f"distance BETWEEN 1 AND {max_depth}")
    return group_and_aggregate(
        in_range_df, "circle_id", profile=f"array({fractions_sql})", pairs="sum(pairs)"
    )


def cluster_circles(
    histograms: DataFrame,
    families: int = 6,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the hop profiles; return (circle_id, pairs, family) and each family's centroid.

    `histograms` has columns (circle_id, distance, pairs). Circles with no pair at 1 to `max_depth`
    hops are excluded.
    """
    fraction_exprs = [f"profile[{i}]" for i in range(max_depth)]
    profiles = checkpoint(
        compute_hop_profiles(histograms, max_depth),
        variance=" + ".join(f"var_pop({expr})" for expr in fraction_exprs),
    )
    # k-means fails when k exceeds the number of distinct points.
    families = profiles.frame.select("profile").distinct().limit(families).count()
    if families > 1:
        features_df = profiles.frame.withColumn("features", array_to_vector("profile"))
        target_cost = _COST_TOLERANCE * profiles.rows * profiles.metrics["variance"]
        assignments = _fit_best_kmeans(
            features_df, families, target_cost, seed
        ).transform(features_df)
    else:
        assignments = profiles.frame.selectExpr("*", "0 AS family")

    mean_profile_sql = f"array({', '.join(f'avg({expr})' for expr in fraction_exprs)})"
    centroids = group_and_aggregate(
        assignments, "family", circles="count(1)", mean_profile=mean_profile_sql
    )
    return assignments.select("circle_id", "pairs", "family"), centroids


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, target_cost: float, seed: int
) -> KMeansModel:
    models = []
    for restart_seed in range(seed, seed + _MAX_RESTARTS):
        kmeans = KMeans(
            k=num_clusters, seed=restart_seed, maxIter=30, predictionCol="family"
        )
        models.append(kmeans.fit(features_df))
        if models[-1].summary.trainingCost <= target_cost:
            break
    else:
        logger.warning(
            "All %d starts of k-means missed the target; using the best", _MAX_RESTARTS
        )
    return min(models, key=lambda model: model.summary.trainingCost)
