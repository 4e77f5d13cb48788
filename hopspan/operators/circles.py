"""All-pairs metrics over many independent graphs (*circles*), given as (circle_id, src, dst) rows.

Circles are first split by member count. Each small circle is shuffled to one task and computed in
a single step. Larger ones are reindexed into one graph and handled by the distributed operators,
so no task ever holds more than `MAX_DENSE_MEMBERS` vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopspan.functions.aggregates import group_and_aggregate
from hopspan.functions.matrices import MEMBER_METRICS_SCHEMA, compute_member_metrics
from hopspan.operators.graph import Graph
from hopspan.operators.landmarks import closeness
from hopspan.operators.paths import betweenness
from hopspan.operators.search import search
from hopspan.operators.triangles import clustering_coefficients
from hopspan.plans.checkpoints import MeasuredFrame, checkpoint
from hopspan.plans.joins import balanced_join
from hopspan.plans.ranking import with_row_number
from hopspan.plans.sizing import partitions_for
from hopspan.schemas import MAX_DEPTH, require_integer, require_integer_columns

# At this size, each of a circle's dense matrices takes 8 MB.
MAX_DENSE_MEMBERS = 1024


def all_pairs_hop_distributions(
    circle_edges: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (circle_id, distance, pairs): the all-pairs hop distance histogram of each circle."""
    histograms = _CircleMetrics(circle_edges, max_depth).member_histograms()
    return group_and_aggregate(histograms, "circle_id", "distance", pairs="sum(pairs)")


def circle_centrality(circle_edges: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Compute the exact reach, eccentricity, harmonic closeness and betweenness of every member."""
    metrics = _CircleMetrics(circle_edges, max_depth, "betweenness")
    reach = closeness(metrics.member_histograms(), "circle_id", "id")
    reach = reach.select("circle_id", "id", "reached", "farthest", "harmonic")
    return reach.join(metrics.member_scores(), ["circle_id", "id"])


def circle_clustering_and_distance(
    circle_edges: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute each circle's mean clustering, mean path length and `sigma`, ignoring direction.

    `sigma` is the small-world coefficient: clustering divided by path length, each normalised by
    a random graph of equal size and density. It is well above 1 when high clustering coincides
    with short paths.
    """
    require_integer("max_depth", max_depth, 1)
    reversed_edges = circle_edges.selectExpr("circle_id", "dst AS src", "src AS dst")
    metrics = _CircleMetrics(
        circle_edges.select(*reversed_edges.columns).union(reversed_edges),
        max_depth,
        "clustering",
    )
    path_stats = group_and_aggregate(
        metrics.member_histograms(),
        "circle_id",
        vertices="count_if(distance = 0)",
        links="sum(if(distance = 1, pairs, 0)) DIV 2",
        mean_distance="try_divide(sum(distance * pairs), sum(if(distance > 0, pairs, 0)))",
    )
    clustering = group_and_aggregate(
        metrics.member_scores(), "circle_id", clustering="avg(clustering)"
    )
    mean_degree = "(2 * links / vertices)"
    sigma = f"(clustering * vertices / {mean_degree}) / (mean_distance * ln({mean_degree}) / ln(vertices))"
    return path_stats.join(clustering, "circle_id").selectExpr(
        "circle_id",
        "vertices",
        "links",
        "clustering",
        "mean_distance",
        f"if(2 * links > vertices, {sigma}, NULL) AS sigma",
    )


class _CircleMetrics:
    """Per-member metrics, computed in one task for small circles and distributed for large ones."""

    def __init__(
        self, circle_edges: DataFrame, max_depth: int, score: str | None = None
    ):
        require_integer_columns(circle_edges, "circle_id", "src", "dst")
        require_integer("max_depth", max_depth, 0)
        self._max_depth, self._score = max_depth, score
        edges = circle_edges.selectExpr(
            "bigint(circle_id) AS circle_id", "bigint(src) AS src", "bigint(dst) AS dst"
        ).where("circle_id IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL")
        with_self_loops = "stack(3, src, dst, src, src, dst, dst) AS (src, dst)"
        rows = checkpoint(edges.selectExpr("circle_id", with_self_loops).distinct())
        sizes = group_and_aggregate(
            rows.frame.where("src = dst"), "circle_id", members="count(1)"
        )
        large_circles = checkpoint(
            sizes.where(f"members > {MAX_DENSE_MEMBERS}").select("circle_id")
        )

        small_rows, self._graph = rows.frame, None
        if large_circles.rows:
            small_rows = balanced_join(
                rows.frame, large_circles, ["circle_id"], "left_anti"
            )
            large_rows = balanced_join(
                rows.frame, large_circles, ["circle_id"], "left_semi"
            )
            self._numbers, self._graph = _reindex_members(large_rows)
        self._small = _compute_metrics_in_tasks(
            MeasuredFrame(small_rows, rows.rows), max_depth, score
        )

    def member_histograms(self) -> DataFrame:
        """Return (circle_id, id, distance, pairs): each member's vertex count per distance."""
        small = self._small.selectExpr(
            "circle_id", "id", "posexplode(counts) AS (hops, pairs)"
        )
        small = small.where("pairs > 0").selectExpr(
            "* EXCEPT (hops)", "bigint(hops) AS distance"
        )
        if self._graph is None:
            return small
        # Searching the reversed graph gives each vertex a bitmask of the vertices it can reach.
        levels = search(
            self._graph.reversed(), self._graph.vertices, self._max_depth
        ).levels.frame
        large = group_and_aggregate(
            levels, "id", "distance", pairs="sum(bit_count(bits))"
        )
        return self._with_large(small, large)

    def member_scores(self) -> DataFrame:
        """Return (circle_id, id) with the requested score, either betweenness or clustering."""
        small = self._small.selectExpr("circle_id", "id", f"score AS {self._score}")
        if self._graph is None:
            return small
        if self._score == "clustering":
            return self._with_large(small, clustering_coefficients(self._graph))
        large = betweenness(self._graph, self._graph.vertices, self._max_depth)
        return self._with_large(small, large)

    def _with_large(self, small: DataFrame, large: DataFrame) -> DataFrame:
        with_original_ids = large.withColumnRenamed("id", "number").join(
            self._numbers.for_join(), "number"
        )
        return small.union(with_original_ids.select(*small.columns))


def _compute_metrics_in_tasks(
    rows: MeasuredFrame, max_depth: int, score: str | None
) -> DataFrame:
    spark = rows.frame.sparkSession
    num_partitions = partitions_for(spark, rows.rows, work=rows.rows * max_depth)
    circles = rows.frame.repartition(num_partitions, "circle_id").groupBy("circle_id")
    metrics = circles.applyInArrow(
        lambda circle: compute_member_metrics(circle, max_depth, score),
        MEMBER_METRICS_SCHEMA,
    )
    # Checkpoint when a score is requested, because the result is then read twice.
    return checkpoint(metrics).frame if score else metrics


def _reindex_members(rows: DataFrame) -> tuple[MeasuredFrame, Graph]:
    """Assign each member an id that is unique across circles, and build a graph on those ids."""
    members = checkpoint(rows.where("src = dst").selectExpr("circle_id", "src AS id"))
    id_mapping = checkpoint(with_row_number(members, ["circle_id", "id"], "number"))
    for endpoint in ("src", "dst"):
        lookup = id_mapping.select(
            "circle_id", f"id AS {endpoint}", f"number AS {endpoint}_number"
        )
        rows = balanced_join(rows, lookup, ["circle_id", endpoint])
    return id_mapping, Graph.from_frame(
        rows.selectExpr("src_number AS src", "dst_number AS dst")
    )
