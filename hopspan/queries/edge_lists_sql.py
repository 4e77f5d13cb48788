"""DuckDB reference SQL for the queries in `edge_lists`."""

from hopspan.queries.common_sql import (
    CURRENT_EDGES,
    DEGREES,
    EDGE_ROWS,
    FILE_EDGES,
    GRAPH,
    VALID_EVENTS,
    build_statement,
)

READ_EDGES = build_statement(FILE_EDGES, "SELECT * FROM file_edges")

IMPORT_EDGE_LINES = build_statement(
    r"""
stripped AS (SELECT line_id, trim(raw_line, ' ' || chr(9) || chr(13)) AS line FROM edge_lines),
fields AS (
  SELECT *,
         TRY_CAST(regexp_extract(line, '^([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)$', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(line, '^([+-]?[0-9]+)[ \t]+([+-]?[0-9]+)$', 2) AS BIGINT) AS b
  FROM stripped)""",
    """
SELECT line_id,
       CASE WHEN line IS NULL OR line = '' OR starts_with(line, '#') THEN 'skipped'
            WHEN a IS NOT NULL AND b IS NOT NULL THEN 'edge' ELSE 'rejected' END AS outcome,
       CASE WHEN b IS NOT NULL THEN a END AS src,
       CASE WHEN a IS NOT NULL THEN b END AS dst
FROM fields""",
)

COMPACT_EDGES = build_statement(
    EDGE_ROWS, "SELECT src, dst, count(*) AS copies FROM edge_rows GROUP BY ALL"
)

APPLY_EDGE_EVENTS = build_statement(
    GRAPH, VALID_EVENTS, CURRENT_EDGES, "SELECT * FROM current_edges"
)

VERTICES = build_statement(GRAPH, "SELECT id FROM vertices")

ADJACENCY = build_statement(
    GRAPH,
    """
entries AS (
  SELECT id, dst, (row_number() OVER (PARTITION BY id ORDER BY dst) - 1) // 4096 AS page
  FROM vertices LEFT JOIN edge_rows ON src = id)""",
    """
SELECT id, page, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
FROM entries GROUP BY id, page""",
)

EDGE_QUALITY_REPORT = build_statement(
    GRAPH,
    DEGREES,
    """
SELECT (SELECT count(*) FROM graph_edges) AS total_rows,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS null_end_rows,
       (SELECT count(*) FROM edges) AS distinct_edges,
       (SELECT count(*) FROM edge_rows) - (SELECT count(*) FROM edges) AS repeated_rows,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) AS vertices,
       count(*) FILTER (in_degree > 0 AND out_degree = 0) AS head_only,
       count(*) FILTER (in_degree = 0 AND out_degree > 0) AS tail_only,
       count(*) FILTER (in_degree = 0 AND out_degree = 0) AS loop_only
FROM degrees""",
)

VERTEX_DEGREES = build_statement(
    GRAPH,
    DEGREES,
    """
SELECT id,
       (SELECT count(*) FROM edge_rows WHERE src = id) AS out_edges,
       (SELECT count(*) FROM edge_rows WHERE dst = id) AS in_edges,
       out_degree, in_degree
FROM degrees""",
)

DEGREE_DISTRIBUTION = build_statement(
    GRAPH,
    DEGREES,
    """
counts AS (
  SELECT 'out' AS direction, out_degree AS degree, count(*) AS n FROM degrees GROUP BY ALL
  UNION ALL SELECT 'in', in_degree, count(*) FROM degrees GROUP BY ALL)""",
    """
SELECT direction, degree, n AS vertices,
       (SELECT sum(n) FROM counts b WHERE b.direction = a.direction AND b.degree >= a.degree)
         / (SELECT count(*) FROM vertices) AS share_at_least
FROM counts a""",
)

DEGREE_MIXING = build_statement(
    GRAPH,
    DEGREES,
    """
SELECT count(*) AS edge_count, count(back.src) AS mutual_edges,
       count(back.src) / nullif(count(*), 0) AS reciprocity,
       nullif(corr(tail.out_degree, head.in_degree), 'NaN') AS assortativity
FROM edges e JOIN degrees tail ON tail.id = e.src JOIN degrees head ON head.id = e.dst
LEFT JOIN edges back ON back.src = e.dst AND back.dst = e.src
WHERE e.src <> e.dst""",
)

EDGE_HISTORY = build_statement(
    GRAPH,
    VALID_EVENTS,
    """
changes AS (
  FROM (SELECT src, dst, event_time, event_id, op FROM valid_events
        UNION ALL SELECT src, dst, NULL, NULL, 'add' FROM edges)
  QUALIFY op <> lag(op, 1, 'remove') OVER (
    PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id))""",
    """
SELECT src, dst, (row_number() OVER edge + 1) // 2 AS period_no,
       event_time AS valid_from, lead(event_time) OVER edge AS valid_to,
       event_id AS opened_by, lead(event_id) OVER edge AS closed_by
FROM changes
WINDOW edge AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id)
QUALIFY op = 'add'
""",
)
