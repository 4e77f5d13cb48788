"""DuckDB reference SQL for the queries in `histograms`."""

from hopspan.queries.common_sql import (
    CIRCLE_VISITS,
    DEGREES,
    EDGES_AND_VERTICES,
    FILE_EDGES,
    GRAPH,
    HISTOGRAM,
    HISTOGRAM_LINES,
    LANDMARK_SOURCES,
    LINKS,
    SAMPLED_SOURCES,
    SAMPLED_VISITS,
    VALID_EVENTS,
    sample_predicate,
    bfs_cte,
    build_statement,
)

HOP_DISTRIBUTION = build_statement(SAMPLED_VISITS, HISTOGRAM)

WRITE_HISTOGRAM = build_statement(SAMPLED_VISITS, HISTOGRAM_LINES)

HOP_DISTRIBUTION_JOB = build_statement(
    FILE_EDGES,
    "edge_rows AS (SELECT src, dst FROM file_edges)",
    EDGES_AND_VERTICES,
    SAMPLED_SOURCES,
    bfs_cte(),
    HISTOGRAM,
)

COPURCHASE_HOP_DISTRIBUTION = build_statement(
    """
edge_rows AS (
  SELECT a.l_partkey AS src, b.l_partkey AS dst
  FROM lineitem a JOIN lineitem b
    ON b.l_orderkey = a.l_orderkey AND b.l_linenumber = a.l_linenumber::BIGINT + 1
  WHERE a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL)""",
    EDGES_AND_VERTICES,
    f"""
sources AS (
  SELECT id FROM vertices WHERE {sample_predicate("(SELECT greatest(1, count(*) // 20) FROM part)")})""",
    bfs_cte(),
    HISTOGRAM,
)

ALL_PAIRS_HOP_DISTRIBUTIONS = build_statement(
    CIRCLE_VISITS,
    "SELECT id.circle_id AS circle_id, distance, count(*) AS pairs FROM visits GROUP BY ALL",
)

SEPARATION_SUMMARY = build_statement(
    SAMPLED_VISITS,
    """
apart AS (SELECT distance FROM visits WHERE distance > 0),
shares AS (
  SELECT distance,
         sum(count(*)) OVER (ORDER BY distance) / sum(count(*)) OVER () AS within,
         count(*) / sum(count(*)) OVER () AS share
  FROM apart GROUP BY distance)""",
    """
SELECT (SELECT count(*) FROM sources) AS sources,
       count(*) AS pairs,
       nullif(count(*), 0)
         / ((SELECT count(*) FROM sources) * (SELECT count(*) - 1 FROM vertices)) AS reached_share,
       avg(distance) AS mean_distance,
       (SELECT min(distance) FROM shares WHERE within >= 0.5) AS median_distance,
       avg((distance <= 6)::INT) AS within_six,
       (SELECT arg_min(distance - 1 + (0.9 - (within - share)) / share, distance)
        FROM shares WHERE within >= 0.9) AS effective_diameter
FROM apart""",
)

HOP_DISTRIBUTION_ERROR_BARS = build_statement(
    SAMPLED_VISITS,
    """
counts AS (
  SELECT distance,
         (SELECT count(*) FROM visits v WHERE v.source = s.id AND v.distance = d.distance) AS x
  FROM sources s, (SELECT DISTINCT distance FROM visits) d)""",
    """
SELECT distance,
       count(*) FILTER (x > 0) AS sources_reaching,
       (SELECT count(*) FROM vertices) * avg(x) AS estimated_pairs,
       (SELECT count(*) FROM vertices) * stddev_samp(x) / sqrt(count(*)) AS std_error
FROM counts GROUP BY distance""",
)

TOPIC_SEPARATION = build_statement(
    GRAPH,
    """
topics AS (SELECT id, topic FROM vertex_labels JOIN vertices USING (id) WHERE topic IS NOT NULL),
sources AS MATERIALIZED (
  SELECT * FROM topics
  QUALIFY row_number() OVER (PARTITION BY topic ORDER BY md5('42:' || id::VARCHAR), id) <= 3)""",
    bfs_cte(),
    """
SELECT s.topic AS source_topic, t.topic AS target_topic,
       count(*) AS pairs, avg(distance) AS mean_distance
FROM visits v JOIN sources s ON s.id = v.source JOIN topics t ON t.id = v.id
WHERE distance > 0 GROUP BY ALL""",
)

UNDIRECTED_HOP_DISTRIBUTION = build_statement(
    GRAPH,
    LINKS,
    SAMPLED_SOURCES,
    "mutual AS MATERIALIZED (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges)",
    bfs_cte("either_way", edges="links"),
    bfs_cte("both_ways", edges="mutual"),
    """
SELECT 'either' AS link_rule, distance, count(*) AS pairs FROM either_way GROUP BY distance
UNION ALL SELECT 'both', distance, count(*) FROM both_ways GROUP BY distance""",
)

HUB_REMOVAL_HOP_DISTRIBUTION = build_statement(
    GRAPH,
    DEGREES,
    SAMPLED_SOURCES,
    """
kept AS MATERIALIZED (
  SELECT id FROM degrees
  QUALIFY row_number() OVER (ORDER BY out_degree + in_degree DESC, id)
          > (count(*) OVER () + 99) // 100),
kept_edges AS MATERIALIZED (SELECT * FROM edges WHERE src IN (FROM kept) AND dst IN (FROM kept)),
kept_sources AS (SELECT id FROM sources JOIN kept USING (id))""",
    bfs_cte(edges="kept_edges", sources="kept_sources"),
    HISTOGRAM,
)

REWIRED_HOP_DISTRIBUTION = build_statement(
    GRAPH,
    SAMPLED_SOURCES,
    """
tails AS (SELECT src, row_number() OVER (ORDER BY src, dst) AS k FROM edges),
heads AS (
  SELECT dst, row_number() OVER (ORDER BY md5(concat(src, ':', dst)), src, dst) AS k FROM edges),
rewired AS MATERIALIZED (SELECT src, dst FROM tails JOIN heads USING (k))""",
    bfs_cte(edges="rewired"),
    HISTOGRAM,
)

MONTHLY_HOP_DISTRIBUTION = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    VALID_EVENTS,
    """
dated AS (
  SELECT *, date_trunc('month', make_timestamp(epoch_us(event_time)))::DATE AS event_month
  FROM valid_events),
months AS (SELECT DISTINCT event_month AS month_start FROM dated),
decided AS (
  SELECT month_start, src, dst, op FROM months JOIN dated ON event_month <= month_start
  QUALIFY row_number() OVER (
    PARTITION BY month_start, src, dst ORDER BY event_time DESC, event_id DESC) = 1),
monthly_edges AS MATERIALIZED (
  SELECT {'month_start': month_start, 'vertex': src} AS src,
         {'month_start': month_start, 'vertex': dst} AS dst
  FROM (FROM months, edges) FULL JOIN decided USING (month_start, src, dst)
  WHERE op IS DISTINCT FROM 'remove'),
monthly_sources AS (
  SELECT {'month_start': month_start, 'vertex': id} AS id FROM months, sources)""",
    bfs_cte(edges="monthly_edges", sources="monthly_sources"),
    "SELECT id.month_start AS month_start, distance, count(*) AS pairs FROM visits GROUP BY ALL",
)
