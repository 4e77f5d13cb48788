"""Estimate the hop distance of any vertex pair from precomputed landmark distances."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.learning.linear import linear_model_to_sql
from hopspan.operators.distance_index import FROM_LANDMARK, TO_LANDMARK, DistanceIndex
from hopspan.operators.graph import Graph
from hopspan.operators.pairs import answer, distinct_pairs, neighborhood_overlap
from hopspan.plans.checkpoints import MeasuredFrame, broadcast_if_small, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.schemas import MAX_DEPTH

# Shorter distances are resolved exactly from neighbourhood overlap, so the model skips them.
_MIN_MODELLED_DISTANCE = 3


def predict_hops(
    edges: DataFrame,
    landmarks: DataFrame,
    requests: DataFrame,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return (request_id, predicted_distance) for each request with non-null `src` and `dst`.

    No per-request search is run. A linear regression, trained on distances from and to the
    landmarks, predicts the distance from each endpoint's *remoteness*: the mean distance from
    `src` to the landmarks and from the landmarks to `dst`. A direct edge or two-hop path overrides
    the prediction, and the shortest path through a landmark is an upper bound on it.
    """
    graph = Graph.two_way(edges)
    index = DistanceIndex.build(graph, landmarks, max_depth)
    visits = index.found.visits().where("distance > 0")
    remoteness = checkpoint(
        group_and_aggregate(
            visits, "variant", "id", hops="sum(distance)", ways="count(1)"
        )
    )
    model_sql = _fit_distance_sql(_build_training_examples(index, visits, remoteness))

    pairs = distinct_pairs(requests)
    features_df = pairs.frame
    for endpoint, variant in (("src", TO_LANDMARK), ("dst", FROM_LANDMARK)):
        endpoint_stats = remoteness.where(f"variant = {variant}")
        endpoint_stats = endpoint_stats.select(
            f"id AS {endpoint}", f"hops / ways AS {endpoint}_remoteness"
        )
        features_df = balanced_join(features_df, endpoint_stats, [endpoint], "left")
    features_df = (
        features_df.selectExpr(
            "src", "dst", "array(src_remoteness, dst_remoteness) AS features"
        )
        .join(neighborhood_overlap(graph, pairs), ["src", "dst"])
        .join(index.upper_bounds(pairs), ["src", "dst"], "left")
    )
    clamped_sql = f"greatest({_MIN_MODELLED_DISTANCE}D, least({model_sql}, upper_bound, {max_depth}))"
    estimate_sql = f"CASE WHEN follows THEN 1D WHEN two_step_paths > 0 THEN 2D ELSE {clamped_sql} END"
    estimates = features_df.selectExpr("src", "dst", f"{estimate_sql} AS estimate")
    return answer(
        requests.where("src IS NOT NULL AND dst IS NOT NULL"), estimates
    ).selectExpr("request_id", "if(src = dst, 0D, estimate) AS predicted_distance")


def _build_training_examples(
    index: DistanceIndex, visits: DataFrame, remoteness: MeasuredFrame
) -> DataFrame:
    """Return (features, label, weight) for landmark-vertex pairs, merging similar ones by weight.

    The pair's own distance is excluded from the vertex's remoteness to avoid label leakage.
    """
    slots = index.found.slots
    pairs = visits.where(f"distance >= {_MIN_MODELLED_DISTANCE}")
    pairs = balanced_join(pairs, remoteness.where("ways > 1"), ["variant", "id"])
    pairs = pairs.selectExpr(
        "*", "rint(10 * (hops - distance) / (ways - 1)) / 10 AS of_vertex"
    )
    pairs = group_and_aggregate(
        pairs, "variant", "source", "distance", "of_vertex", weight="double(count(1))"
    )

    # The landmark is the pair's other endpoint, so use its remoteness in the opposite direction.
    landmark_remoteness = remoteness.frame.selectExpr(
        "1 - variant AS variant", "id AS source", "hops / ways AS of_landmark"
    ).join(
        broadcast_if_small(slots.frame, slots.count), ["variant", "source"], "left_semi"
    )
    pairs = pairs.join(
        broadcast_if_small(landmark_remoteness, slots.count), ["variant", "source"]
    )
    remoteness_sql = "array(of_landmark, of_vertex)"
    features_sql = f"if(variant = {FROM_LANDMARK}, {remoteness_sql}, reverse({remoteness_sql})) AS features"
    return pairs.selectExpr(features_sql, "double(distance) AS label", "weight")


def _fit_distance_sql(examples: DataFrame) -> str:
    """Fit the regression and return it as SQL over `features`, using the mean label if any is null."""
    checkpointed = checkpoint(
        examples,
        mean="sum(label * weight) / sum(weight)",
        varies="min(label) < max(label)",
    )
    fallback_sql = f"{float(checkpointed.metrics['mean'] or _MIN_MODELLED_DISTANCE)!r}D"
    if not checkpointed.metrics["varies"]:
        return fallback_sql
    train_df = checkpointed.frame.withColumn("features", array_to_vector("features"))
    model = LinearRegression(regParam=1e-6, solver="normal", weightCol="weight").fit(
        train_df
    )
    return f"coalesce({linear_model_to_sql(model)}, {fallback_sql})"
