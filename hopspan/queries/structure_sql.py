"""DuckDB SQL equivalents of the `structure` queries that SQL can express at reasonable cost."""

from hopspan.queries.common_sql import (
    CIRCLE_ROWS,
    CIRCLE_VISITS,
    EDGES_AND_VERTICES,
    GRAPH,
    LINKS,
    PATH_COUNTS,
    bfs_cte,
    build_statement,
)

_CLUSTERING = """
closed AS (
  SELECT unnest([a.src, a.dst, b.dst]) AS id
  FROM upward a JOIN upward b ON b.src = a.dst JOIN upward c ON c.src = a.src AND c.dst = b.dst),
local_clustering AS (
  SELECT id, degree, count(closed.id) AS triangles,
         CASE WHEN degree < 2 THEN 0 ELSE 2 * count(closed.id) / (degree * (degree - 1)) END
           AS clustering
  FROM link_degrees LEFT JOIN closed USING (id) GROUP BY id, degree)"""

_DEGREE_ORIENTED_LINKS = """
upward AS MATERIALIZED (
  SELECT src, dst
  FROM links JOIN link_degrees a ON a.id = src JOIN link_degrees b ON b.id = dst
  WHERE (a.degree, src) < (b.degree, dst))"""

WEAK_COMPONENTS = build_statement(
    GRAPH,
    LINKS,
    """
lowest(id, component) USING KEY (id) AS (
  SELECT id, id FROM vertices
  UNION ALL
  SELECT dst, min(last.component)
  FROM lowest last JOIN links ON src = last.id JOIN recurring.lowest known ON known.id = dst
  WHERE last.component < known.component GROUP BY dst)""",
    "SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM lowest",
)

VERTEX_RANK = build_statement(
    GRAPH,
    """
out_edges AS MATERIALIZED (
  SELECT id, count(dst) AS n, count(*) OVER () AS total
  FROM vertices LEFT JOIN edges ON src = id GROUP BY id),
scores(iteration, id, n, score) AS (
  SELECT 0, id, n, 1 / total FROM out_edges
  UNION ALL
  SELECT iteration + 1, id, n, 0.15 / total + 0.85 * (coalesce(received, 0) + stranded / total)
  FROM (SELECT iteration, id, sum(if(n = 0, score, 0)) OVER () AS stranded FROM scores)
  JOIN out_edges USING (id)
  LEFT JOIN (SELECT dst AS id, sum(score / n) AS received
             FROM scores JOIN edges ON src = scores.id GROUP BY dst) USING (id)
  WHERE iteration < 20)""",
    "SELECT id, score FROM scores WHERE iteration = 20",
)

CLUSTERING_COEFFICIENTS = build_statement(
    GRAPH, LINKS, _DEGREE_ORIENTED_LINKS, _CLUSTERING, "SELECT * FROM local_clustering"
)

CIRCLE_CENTRALITY = build_statement(
    CIRCLE_VISITS,
    PATH_COUNTS,
    """
brokers AS (
  SELECT a.id AS source, sum(a.paths * b.paths / whole.paths) AS share
  FROM tree a JOIN tree b ON b.source = a.id
  JOIN tree whole ON whole.source = a.source AND whole.id = b.id
  WHERE a.distance > 0 AND b.distance > 0 AND a.distance + b.distance = whole.distance
  GROUP BY a.id)""",
    """
SELECT source.circle_id AS circle_id, source.member AS id,
       count(nullif(distance, 0)) AS reached, max(distance) AS farthest,
       coalesce(sum(1 / nullif(distance, 0)), 0) AS harmonic,
       coalesce(any_value(share), 0) AS betweenness
FROM visits LEFT JOIN brokers USING (source) GROUP BY source""",
)

CIRCLE_CLUSTERING_AND_DISTANCE = build_statement(
    CIRCLE_ROWS,
    "edge_rows AS (SELECT src, dst FROM circle_rows)",
    EDGES_AND_VERTICES,
    LINKS,
    _DEGREE_ORIENTED_LINKS,
    _CLUSTERING,
    bfs_cte(edges="links", sources="vertices"),
    """
shapes AS (
  SELECT id.circle_id AS circle_id, count(*) AS n, sum(degree) AS ends, avg(clustering) AS c
  FROM local_clustering GROUP BY ALL),
lengths AS (
  SELECT id.circle_id AS circle_id, avg(nullif(distance, 0)) AS l FROM visits GROUP BY ALL)""",
    """
SELECT circle_id, n AS vertices, (ends // 2)::BIGINT AS links, c AS clustering, l AS mean_distance,
       CASE WHEN ends > n THEN (c * n / (ends / n)) / (l * ln(ends / n) / ln(n)) END AS sigma
FROM shapes JOIN lengths USING (circle_id)""",
)
