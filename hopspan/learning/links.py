"""Link prediction: estimate from graph proximity the probability that one vertex follows another."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.learning.linear import linear_model_to_sql
from hopspan.operators.degrees import two_way_degrees, join_endpoint_values
from hopspan.operators.graph import Graph, clean_edges
from hopspan.operators.pairs import answer, neighborhood_overlap
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.sizing import partitions_for

# Labelled requests whose id is divisible by this are held out as the test set.
HOLD_OUT_DIVISOR = 5
_SCORE_DIGITS = 6

_FEATURES = [
    "double(src = dst)",
    "double(follows)",
    "double(followed_back)",
    "double(common > 0)",
    "log1p(weighted)",
    "log1p(two_step_paths)",
    "jaccard",
    "log1p(src_out_degree)",
    "log1p(src_in_degree)",
    "log1p(dst_out_degree)",
    "log1p(dst_in_degree)",
]


def predict_links(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (request_id, held_out, score) for each request with non-null `src` and `dst`.

    `score` is the probability that `followed` is true, from a logistic regression on the edges
    between the two vertices, their common neighbours and their degrees.
    """
    requests = requests.where("src IS NOT NULL AND dst IS NOT NULL")
    held_out_sql = f"followed IS NOT NULL AND request_id % {HOLD_OUT_DIVISOR} = 0"
    examples = checkpoint(
        answer(requests, _build_pair_features(edges, requests)).selectExpr(
            "request_id",
            "features",
            f"{held_out_sql} AS held_out",
            f"if({held_out_sql}, NULL, double(followed)) AS label",
        ),
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
    )
    score_sql = f"round({_fit_probability_sql(examples)}, {_SCORE_DIGITS}) AS score"
    return examples.frame.selectExpr("request_id", "held_out", score_sql)


def compute_auc(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row with the held-out request count and ROC AUC, counting tied scores as half."""
    test_df = predictions.where("held_out").join(requests, "request_id")
    # Scores are rounded, which bounds the number of rows in the unpartitioned window.
    bins = group_and_aggregate(
        test_df, "score", hits="count_if(followed)", misses="count_if(NOT followed)"
    )
    bins = bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY score) - misses / 2 AS outscored"
    )
    return group_and_aggregate(
        bins,
        held_out_requests="coalesce(sum(hits + misses), 0)",
        area_under_roc="try_divide(sum(hits * outscored), double(sum(hits)) * sum(misses))",
    )


def _build_pair_features(edges: DataFrame, requests: DataFrame) -> DataFrame:
    graph = Graph.two_way(edges)
    pairs = checkpoint(clean_edges(requests).distinct())
    overlap = neighborhood_overlap(graph, pairs.where("src <> dst"))
    features_df = join_endpoint_values(pairs.frame, two_way_degrees(graph), "left")
    features_sql = ", ".join(f"coalesce({feature}, 0D)" for feature in _FEATURES)
    features_df = features_df.join(overlap, ["src", "dst"], "left")
    return features_df.selectExpr("src", "dst", f"array({features_sql}) AS features")


def _fit_probability_sql(examples: MeasuredFrame) -> str:
    """Fit the classifier and return SQL for the predicted probability given `features`.

    Falls back to the Laplace-smoothed base rate if either class has no training examples.
    """
    num_positives = examples.metrics["positives"]
    num_negatives = examples.metrics["negatives"]
    if not num_positives or not num_negatives:
        return f"{(num_positives + 1) / (num_positives + num_negatives + 2)!r}D"
    train_df = examples.frame.where("label IS NOT NULL")
    train_df = train_df.repartition(
        partitions_for(train_df.sparkSession, num_positives + num_negatives),
        "request_id",
    ).sortWithinPartitions("request_id")
    train_df = train_df.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5).fit(train_df)
    return f"1 / (1 + exp(-({linear_model_to_sql(model)})))"
