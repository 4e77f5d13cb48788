"""Shortest-path length distributions and their summary statistics.

When `denom` is None, it is chosen so that about twenty vertices are sampled as sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.sampling import DEFAULT_SEED, vertex_digest
from hopspan.operators.graph import Graph
from hopspan.operators.search import SearchResult, search
from hopspan.plans.checkpoints import checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.scratch import scratch_scope
from hopspan.schemas import MAX_DEPTH, require_denom


def distance_histogram(visits: DataFrame) -> DataFrame:
    """Return (distance, pairs), the row count for each non-null distance."""
    reached = visits.where("distance IS NOT NULL").selectExpr(
        "bigint(distance) AS distance"
    )
    return group_and_aggregate(reached, "distance", pairs="count(1)")


def sampled_search(
    edges: DataFrame | Graph,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> tuple[Graph, SearchResult]:
    """Search from a 1/`denom` sample of the vertices and return the graph and the search result."""
    if denom is not None:
        require_denom(denom)
    graph = Graph.of(edges)
    return graph, search(graph, graph.sample(denom, seed), max_depth)


@scratch_scope()
def hop_distribution(
    edges: DataFrame | Graph,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return (distance, pairs), the number of (source, vertex) pairs at each hop distance.

    Each vertex is sampled as a source with probability 1/denom and counts itself at distance 0.
    Pairs without a directed path of at most `max_depth` edges are excluded. Counts are not scaled.
    """
    _, result = sampled_search(edges, denom, seed, max_depth)
    return result.histogram()


@scratch_scope()
def separation_summary(
    edges: DataFrame | Graph,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return one row of summary statistics over the sampled pairs of distinct vertices.

    `effective_diameter` is the interpolated 90th percentile distance.
    """
    graph, result = sampled_search(edges, denom, seed, max_depth)
    possible_pairs = result.slots.count * (graph.vertex_count - 1)
    # The unpartitioned windows are safe because there is only one row per distance.
    bins = (
        result.histogram()
        .where("distance > 0")
        .selectExpr(
            "distance",
            "pairs AS here",
            "sum(pairs) OVER (ORDER BY distance) AS so_far",
            "sum(pairs) OVER () AS total",
        )
    )
    reaches_p90 = "10 * so_far >= 9 * total"
    interpolated_p90 = "distance - (so_far - 0.9D * total) / here"
    return group_and_aggregate(
        bins,
        sources=f"{result.slots.count}L",
        pairs="coalesce(sum(here), 0L)",
        reached_share=f"try_divide(sum(here), {possible_pairs}D)",
        mean_distance="sum(double(distance) * here) / sum(here)",
        median_distance="min(distance) FILTER (WHERE 2 * so_far >= total)",
        within_six="sum(if(distance <= 6, here, 0)) / sum(here)",
        effective_diameter=f"min_by({interpolated_p90}, distance) FILTER (WHERE {reaches_p90})",
    )


@scratch_scope()
def hop_distribution_error_bars(
    edges: DataFrame | Graph,
    denom: int | None = None,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return the sampled histogram scaled to all pairs, with the standard error of each bin."""
    graph, result = sampled_search(edges, denom, seed, max_depth)
    vertex_count = graph.vertex_count
    source_count = result.slots.count
    # Exact decimal sums avoid catastrophic cancellation when the per-source counts are nearly equal.
    moments = group_and_aggregate(
        result.histogram("source").withColumn(
            "pairs", F.expr("CAST(pairs AS decimal(18, 0))")
        ),
        "distance",
        sources_reaching="count(1)",
        total="sum(pairs)",
        squares="sum(pairs * pairs)",
    )
    variance_numerator = f"double({source_count} * squares - total * total)"
    variance_of_mean = f"try_divide({variance_numerator}, {source_count * source_count * (source_count - 1)}D)"
    return moments.selectExpr(
        "distance",
        "sources_reaching",
        f"{vertex_count}D * double(total) / {source_count} AS estimated_pairs",
        f"{vertex_count}D * sqrt({variance_of_mean}) AS std_error",
    )


@scratch_scope()
def topic_separation(
    edges: DataFrame | Graph,
    labels: DataFrame,
    sources_per_topic: int = 3,
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Estimate the mean distance for each ordered topic pair, using sources stratified by topic.

    `labels` has one row per `id` with its `topic`. Paths may pass through any vertex.
    """
    graph = Graph.of(edges)
    topics = labels.where("topic IS NOT NULL").select("id", "topic")
    topics = checkpoint(topics.join(graph.vertices, "id", "left_semi"))
    # Spark pushes the per-topic limit below this window's shuffle, so each task sends only its top rows.
    sample_rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(vertex_digest("id", seed), "id")
    )
    ranked = topics.frame.withColumn("draw", sample_rank)
    sources = checkpoint(ranked.where(f"draw <= {sources_per_topic}"))

    result = search(graph, sources.frame, max_depth)
    targets = topics.select("id", "topic AS target_topic")
    reached = balanced_join(result.levels.frame.where("distance > 0"), targets, ["id"])
    per_source = group_and_aggregate(
        result.slots.unpack(reached),
        "source",
        "target_topic",
        n="count(1)",
        hops="sum(distance)",
    )
    source_topics = sources.select("id AS source", "topic AS source_topic").for_join()
    return group_and_aggregate(
        per_source.join(source_topics, "source"),
        "source_topic",
        "target_topic",
        pairs="sum(n)",
        mean_distance="sum(hops) / sum(n)",
    )
