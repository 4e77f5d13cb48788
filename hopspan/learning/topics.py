"""Infer each vertex's topic from nearby labelled vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.operators.degrees import link_degrees
from hopspan.operators.graph import Graph
from hopspan.plans.checkpoints import checkpoint, checkpoint_table
from hopspan.plans.joins import balanced_join
from hopspan.plans.propagation import PropagationRule
from hopspan.plans.ranking import with_row_number

# Labelled vertices whose id is divisible by this are held out as the test set.
HOLD_OUT_DIVISOR = 5
# Scores are fixed-point integers, so sums and ties do not depend on row order.
_LABEL_SCORE = 10**9
# Number of topic scores stored per row. Each such group of topics is a *lane*.
_TOPICS_PER_LANE = 16


def predict_topics(
    edges: DataFrame | Graph, labels: DataFrame, hops: int = 3, decay: float = 0.8
) -> DataFrame:
    """Return (id, held_out, predicted_topic) per vertex, using label spreading (Zhou et al., 2004).

    Each training label propagates for `hops` hops, normalised by vertex degree so that hubs do not
    dominate. A vertex that no label reaches gets the most frequent training topic.
    """
    graph = Graph.undirected(edges)
    vertices = checkpoint(
        graph.vertices.join(labels, "id", "left").selectExpr(
            "id",
            "topic",
            f"topic IS NOT NULL AND id % {HOLD_OUT_DIVISOR} = 0 AS held_out",
        )
    ).frame
    train_df = vertices.where("topic IS NOT NULL AND NOT held_out")
    topics = checkpoint(
        group_and_aggregate(train_df, "topic", members="count(1)"),
        commonest="min_by(topic, struct(-members, topic))",
    )
    default_topic = topics.metrics["commonest"]
    topic_slots = checkpoint(with_row_number(topics.select("topic"), ["topic"], "slot"))
    seeds = balanced_join(train_df, topic_slots, ["topic"]).select("id", "slot")
    scores = _spread(graph, seeds, max(topic_slots.rows, 1), hops, decay)

    top_topics = checkpoint(
        group_and_aggregate(scores, "id", slot="min_by(slot, struct(-score, slot))")
    ).frame
    top_topics = balanced_join(
        top_topics, topic_slots.select("slot", "topic AS best"), ["slot"]
    )
    prediction_col = F.coalesce("best", F.lit(default_topic).cast("string")).alias(
        "predicted_topic"
    )
    return vertices.join(top_topics, "id", "left").select(
        "id", "held_out", prediction_col
    )


def _spread(
    graph: Graph, seeds: DataFrame, topic_count: int, hops: int, decay: float
) -> DataFrame:
    """Propagate `seeds` and return (id, slot, score), the top topic per reached vertex and lane.

    A score is null until its topic reaches the vertex. Each edge carries its destination's degree
    and each state row its vertex's degree. Seed scores are added back by a local join, so they are
    never shuffled with the state rows.
    """
    lane_width = min(topic_count, _TOPICS_PER_LANE)
    keys = ("lane",) if topic_count > lane_width else ()
    score_cols = [f"score_{i}" for i in range(lane_width)]
    degrees = link_degrees(graph).select("id", "greatest(degree, 1) AS degree")
    edges = balanced_join(
        graph.frame, degrees.select("id AS dst", "degree AS dst_degree"), ["dst"]
    )
    edges = Graph.from_frame(edges.select("src", "dst", "dst_degree"))
    seed_exprs = [
        f"if(slot % {lane_width} = {i}, {_LABEL_SCORE}L, NULL)"
        for i in range(lane_width)
    ]
    seeds = seeds.join(degrees.for_join(), "id").selectExpr(
        "id",
        "degree",
        f"slot DIV {lane_width} AS lane",
        *map("{} AS {}".format, seed_exprs, score_cols),
    )
    seeds = checkpoint_table(seeds).frame
    seed_scores = group_and_aggregate(
        seeds, *keys, "id", **{f"own_{name}": f"sum({name})" for name in score_cols}
    )

    weight_sql = f"{decay!r}D / sqrt(double(degree) * dst_degree)"
    sum_template = (
        "sum(CASE WHEN own THEN 0 * {0} WHEN {0} > 0 THEN bigint({1} * {0}) END)"
    )
    score_aggs = {name: sum_template.format(name, weight_sql) for name in score_cols}
    total_exprs = [
        f"{name} + coalesce(own_{name}, 0L) AS {name}" for name in score_cols
    ]
    with edges.index(topic_count, state_rows=topic_count * graph.vertex_count) as index:
        seed_scores = index.pin(checkpoint_table(seed_scores).frame, [*keys, "id"])

        def add_seed_scores(state: DataFrame) -> DataFrame:
            joined = state.join(seed_scores, [*keys, "id"], "left")
            return joined.selectExpr(*keys, "id", "degree", *total_exprs)

        send_condition = f"greatest(0L, {', '.join(score_cols)}) > 0"
        rule = PropagationRule(
            send_condition,
            score_aggs | {"degree": "max(dst_degree)"},
            keys,
            add_seed_scores,
        )
        state = index.advance(seeds, rule, hops).frame

    scores_sql = f"array({', '.join(score_cols)})"
    offset_sql = f"lane * {lane_width}" if keys else "0"
    slot_sql = f"{offset_sql} + array_position({scores_sql}, array_max({scores_sql})) - 1 AS slot"
    return state.selectExpr("id", slot_sql, f"array_max({scores_sql}) AS score")


def compute_topic_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of held-out vertices and the prediction accuracy on them."""
    return group_and_aggregate(
        predictions.where("held_out").join(labels, "id"),
        held_out_vertices="count(1)",
        accuracy="avg(int(predicted_topic = topic))",
    )
