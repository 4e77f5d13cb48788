"""DuckDB reference SQL for the queries in `distances`."""

from hopspan.queries.common_sql import (
    DEGREES,
    GRAPH,
    INBOUND_VISITS,
    LANDMARK_SOURCES,
    LANDMARK_VISITS,
    LINKS,
    PATH_COUNTS,
    VALID_EVENTS,
    bfs_cte,
    build_statement,
)

_TWO_HOP_CANDIDATES = """
two_hops_away AS (
  SELECT a.src AS id, b.dst AS candidate, count(*) AS via_count
  FROM edges a JOIN edges b ON b.src = a.dst
  ANTI JOIN edges direct ON direct.src = a.src AND direct.dst = b.dst
  WHERE a.src <> b.dst GROUP BY ALL)"""

LANDMARK_CLOSENESS = build_statement(
    LANDMARK_VISITS,
    """
SELECT source,
       count(nullif(distance, 0)) AS reached,
       avg(nullif(distance, 0)) AS mean_distance,
       max(distance) AS farthest,
       coalesce(sum(1 / nullif(distance, 0)), 0) AS harmonic,
       count(nullif(distance, 0)) / nullif(sum(distance), 0) AS closeness
FROM visits GROUP BY source""",
)

BEYOND_CAP_REPORT = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    bfs_cte(depth=None),
    """
SELECT source,
       count(*) FILTER (distance BETWEEN 1 AND 20) AS within_cap,
       count(*) FILTER (distance > 20) AS beyond_cap,
       (SELECT count(*) FROM vertices) - count(*) FILTER (id IN (FROM vertices)) AS unreachable,
       max(distance) AS eccentricity
FROM visits GROUP BY source""",
)

NEAREST_LANDMARK = build_statement(
    LANDMARK_VISITS,
    "nearest AS (FROM visits QUALIFY distance = min(distance) OVER (PARTITION BY id))",
    """
SELECT id, min(source) AS source, min(distance) AS distance, count(source) AS ties
FROM vertices LEFT JOIN nearest USING (id) GROUP BY id""",
)

INBOUND_HOPS = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    INBOUND_VISITS,
    """
SELECT id, count(source) AS targets_reached, min(distance) AS min_distance,
       max(distance) AS max_distance, avg(distance) AS mean_distance
FROM vertices LEFT JOIN inbound USING (id) GROUP BY id""",
)

SHORTEST_PATH_TREE = build_statement(LANDMARK_VISITS, PATH_COUNTS, "SELECT * FROM tree")

LANDMARK_ROUTES = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    INBOUND_VISITS,
    """
walks(target, route, remaining) AS (
  SELECT source, [id], distance FROM inbound JOIN sources USING (id)
  UNION ALL
  SELECT target, list_append(route, min(dst)), remaining - 1
  FROM walks JOIN edges ON src = route[-1]
  JOIN inbound ON source = target AND id = dst AND distance = remaining - 1
  GROUP BY target, route, remaining),
routes AS (SELECT route[1] AS source, target, route FROM walks WHERE remaining = 0),
asked AS (SELECT a.id AS source, b.id AS target FROM sources a JOIN sources b ON a.id <> b.id)""",
    """
SELECT source, target, len(route) - 1 AS distance, route
FROM asked LEFT JOIN routes USING (source, target)""",
)

# Propagate 1 / paths backwards from each target along shortest-path edges, then multiply each
# vertex's accumulated flow by its own path count.
LANDMARK_BETWEENNESS = build_statement(
    LANDMARK_VISITS,
    PATH_COUNTS,
    """
flow(source, id, amount, is_inner) AS (
  SELECT source, id, 1 / paths, false FROM tree
  UNION ALL
  SELECT flow.source, src, sum(amount), true
  FROM flow JOIN steps ON steps.source = flow.source AND dst = id GROUP BY flow.source, src),
shares AS (
  SELECT id, amount * paths AS share FROM flow JOIN tree USING (source, id)
  WHERE is_inner AND id <> source)""",
    """
SELECT id, coalesce(sum(share), 0) AS betweenness
FROM vertices LEFT JOIN shares USING (id) GROUP BY id""",
)

EGO_NETWORKS = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    bfs_cte(depth=2),
    """
SELECT tail.source, src, dst, tail.distance AS src_distance, head.distance AS dst_distance
FROM edges JOIN visits tail ON tail.id = src
JOIN visits head ON head.id = dst AND head.source = tail.source""",
)

EARLIEST_ARRIVAL = build_statement(
    VALID_EVENTS,
    LANDMARK_SOURCES,
    """
journeys(source, id, arrived_at, hops) AS (
  SELECT src, dst, event_time, 1::BIGINT FROM adds JOIN sources ON src = id
  UNION
  SELECT source, dst, event_time, hops + 1
  FROM journeys JOIN adds ON src = id AND event_time > arrived_at WHERE hops < 20)""",
    """
SELECT * FROM journeys WHERE id <> source
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY arrived_at, hops) = 1""",
)

PAIR_COMMON_NEIGHBORS = build_statement(
    GRAPH,
    LINKS,
    """
asked AS (SELECT request_id, src, dst FROM pair_requests WHERE src <> dst),
shared AS (
  SELECT request_id, count(*) AS n, sum(1 / ln(degree)) AS weight
  FROM asked JOIN links a ON a.src = asked.src
  JOIN links b ON b.src = asked.dst AND b.dst = a.dst
  JOIN link_degrees ON id = a.dst GROUP BY request_id)""",
    """
SELECT request_id,
       EXISTS (FROM links WHERE links.src = asked.src AND links.dst = asked.dst) AS linked,
       coalesce(n, 0) AS common,
       coalesce(n / (tail.degree + head.degree - n), 0) AS jaccard,
       coalesce(weight, 0) AS weighted
FROM asked LEFT JOIN shared USING (request_id)
LEFT JOIN link_degrees tail ON tail.id = src LEFT JOIN link_degrees head ON head.id = dst""",
)

TWO_HOP_REACH = build_statement(
    GRAPH,
    DEGREES,
    _TWO_HOP_CANDIDATES,
    """
SELECT id, out_degree AS one_hop, count(candidate) AS two_hops
FROM degrees LEFT JOIN two_hops_away USING (id) GROUP BY ALL""",
)

TWO_HOP_SUGGESTIONS = build_statement(
    GRAPH,
    _TWO_HOP_CANDIDATES,
    """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY via_count DESC, candidate) AS place,
       candidate, via_count
FROM two_hops_away QUALIFY place <= 5""",
)

CHEAPEST_PATHS = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    """
priced AS MATERIALIZED (
  SELECT src, dst, count(*) OVER (PARTITION BY src) + count(*) OVER (PARTITION BY dst) AS toll
  FROM edges WHERE src <> dst),
walks(source, id, cost, hops) AS (
  SELECT id, id, 0::BIGINT, 0::BIGINT FROM sources
  UNION ALL
  SELECT source, dst, min(cost + toll), hops + 1
  FROM walks JOIN priced ON src = id WHERE hops < 20 GROUP BY source, dst, hops)""",
    """
SELECT source, id, cost, hops FROM walks
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY cost, hops) = 1""",
)
