"""DuckDB SQL equivalents of the queries in `searches`."""

from hopspan.queries.common_sql import (
    CURRENT_EDGES,
    GRAPH,
    HISTOGRAM,
    HISTOGRAM_LINES,
    LANDMARK_VISITS,
    SAMPLED_SOURCES,
    SAMPLED_VISITS,
    VALID_EVENTS,
    sample_predicate,
    bfs_cte,
    build_statement,
)

_SAVED_STATE_CTES = """
visits AS MATERIALIZED (
  SELECT start_id AS source, id, distance::BIGINT AS distance, status, neighbors
  FROM search_state WHERE start_id IS NOT NULL AND distance <> 2147483647),
entries AS (
  FROM (SELECT source, unnest(neighbors) AS id, distance + 1 AS distance, status FROM visits)
  WHERE id IS NOT NULL),
candidates AS (SELECT source, id, distance FROM entries WHERE status = 1),
saved_edges AS MATERIALIZED (
  FROM (SELECT id AS src, unnest(neighbors) AS dst FROM search_state WHERE start_id IS NULL)
  WHERE dst IS NOT NULL)"""

SAMPLE_SOURCES = build_statement(
    GRAPH,
    f"SELECT id AS source, id, 0::BIGINT AS distance FROM vertices WHERE {sample_predicate('10')}",
)

SEED_VISITS = """
SELECT DISTINCT src AS source, src AS id, 0::BIGINT AS distance
FROM pair_requests WHERE src IS NOT NULL"""

LOAD_GRAPH = build_statement(
    GRAPH,
    SAMPLED_SOURCES,
    """
lists AS (
  SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
  FROM vertices LEFT JOIN edge_rows ON src = id GROUP BY id)""",
    """
SELECT id, NULL::BIGINT AS start_id, 2147483647 AS distance, 0 AS status, neighbors FROM lists
UNION ALL SELECT id, id, 0, 1, neighbors FROM lists JOIN sources USING (id)""",
)

EXPAND_FRONTIER = build_statement(_SAVED_STATE_CTES, "SELECT * FROM candidates")

MERGE_VISITS = build_statement(
    _SAVED_STATE_CTES,
    """
SELECT source, id, min(distance) AS distance
FROM (SELECT source, id, distance FROM visits UNION ALL FROM candidates) GROUP BY ALL""",
)

ATTACH_NEIGHBORS = build_statement(
    _SAVED_STATE_CTES,
    """
pages AS (
  SELECT src AS id, page, list(dst ORDER BY dst) AS listed
  FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 4096 AS page
        FROM saved_edges)
  GROUP BY ALL)""",
    """
SELECT source, id, distance, coalesce(page, 0) AS page, coalesce(listed, []) AS neighbors
FROM visits LEFT JOIN pages USING (id)""",
)

SEARCH_ROUND = build_statement(
    _SAVED_STATE_CTES,
    """
records AS (
  SELECT id, start_id, distance, status FROM search_state
  UNION ALL SELECT id, source, distance, 2 FROM visits WHERE status = 1
  UNION ALL SELECT id, source, distance, 1 FROM candidates),
merged AS (
  SELECT id, start_id, min(distance)::INT AS distance, max(status) AS status
  FROM records GROUP BY ALL),
lists AS (
  SELECT id, list_sort([n FOR n IN neighbors IF n IS NOT NULL]) AS listed
  FROM search_state WHERE len(listed) > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_id NULLS FIRST) = 1)""",
    "SELECT merged.*, coalesce(listed, []) AS neighbors FROM merged LEFT JOIN lists USING (id)",
)

SHORTEST_HOPS = build_statement(LANDMARK_VISITS, "SELECT * FROM visits")

DISTANCE_HISTOGRAM = build_statement(_SAVED_STATE_CTES, HISTOGRAM)

HISTOGRAM_JOB = build_statement(
    "visits AS (SELECT * FROM search_state WHERE distance <> 2147483647)",
    HISTOGRAM_LINES,
)

AUDIT_SEARCH_STATE = build_statement(
    _SAVED_STATE_CTES,
    """
orphaned AS (
  SELECT source, count(*) AS n FROM visits ANTI JOIN entries USING (source, id, distance)
  WHERE distance > 0 GROUP BY source),
lost AS (
  SELECT source, count(DISTINCT id) AS n FROM entries ANTI JOIN visits USING (source, id)
  WHERE status = 2 GROUP BY source),
totals AS (
  SELECT source, count(*) AS visits, count(*) FILTER (status = 1) AS frontier,
         bool_or(id = source AND distance = 0) AS has_start
  FROM visits GROUP BY source)""",
    """
SELECT totals.*, coalesce(orphaned.n, 0) AS orphans, coalesce(lost.n, 0) AS missing,
       has_start AND orphaned.n IS NULL AND lost.n IS NULL AS sound
FROM totals LEFT JOIN orphaned USING (source) LEFT JOIN lost USING (source)""",
)

RESUME_SEARCH = build_statement(
    _SAVED_STATE_CTES,
    """
walks(source, id, distance) AS (
  SELECT source, id, distance FROM visits WHERE status = 1
  UNION
  SELECT walks.source, dst, walks.distance + 1
  FROM walks JOIN saved_edges ON src = walks.id
  ANTI JOIN visits saved ON saved.source = walks.source AND saved.id = dst
  WHERE walks.distance < 20)""",
    """
SELECT source, id, min(distance) AS distance
FROM (FROM walks UNION ALL SELECT source, id, distance FROM visits)
WHERE distance <= 20 GROUP BY ALL""",
)

SNAPSHOT_VISITS = build_statement(SAMPLED_VISITS, "SELECT * FROM visits")

REFRESH_DISTANCES = build_statement(
    LANDMARK_VISITS,
    VALID_EVENTS,
    CURRENT_EDGES,
    bfs_cte("new_visits", edges="current_edges"),
    """
SELECT source, id, was.distance AS old_distance, now.distance AS new_distance,
       CASE WHEN was.distance IS NULL THEN 'gained' WHEN now.distance IS NULL THEN 'lost'
            WHEN now.distance < was.distance THEN 'shorter' ELSE 'longer' END AS change
FROM visits was FULL JOIN new_visits now USING (source, id)
WHERE was.distance IS DISTINCT FROM now.distance""",
)

REPAIR_SEARCH_STATE = build_statement(
    """
saved AS (
  SELECT start_id AS source, id, distance, status FROM search_state
  WHERE start_id IS NOT NULL AND distance <> 2147483647),
sources AS (SELECT DISTINCT source AS id FROM saved),
edges AS MATERIALIZED (
  FROM (SELECT id AS src, unnest(neighbors) AS dst FROM search_state WHERE start_id IS NULL)
  WHERE dst IS NOT NULL)""",
    bfs_cte(),
    """
done AS (SELECT least(20, greatest(0, max(distance + (status = 2)::INT))) AS rounds FROM saved),
mended AS (
  SELECT source, id, distance::INT AS distance, if(distance = rounds, 1, 2) AS status
  FROM visits, done WHERE distance <= rounds)""",
    """
SELECT source, id,
       CASE WHEN saved.status IS NULL THEN 'restored' WHEN mended.status IS NULL THEN 'dropped'
            ELSE 'corrected' END AS change,
       mended.distance, mended.status
FROM saved FULL JOIN mended USING (source, id)
WHERE (saved.distance, saved.status) IS DISTINCT FROM (mended.distance, mended.status)""",
)
