"""Shared common table expressions (CTEs) for building the DuckDB reference queries."""

from __future__ import annotations


def build_statement(*fragments: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = fragments
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + final_select


def sample_predicate(denominator: str) -> str:
    """Return the SQL predicate that selects vertex `id` as a source by hash sampling."""
    return f"('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT % {denominator} = 0"


def bfs_cte(
    name: str = "visits",
    edges: str = "edges",
    sources: str = "sources",
    depth: int | None = 20,
) -> str:
    """Build a recursive CTE that computes (source, id, distance) by breadth-first search."""
    depth_predicate = "true" if depth is None else f"last.distance < {depth}"
    return f"""
{name}(source, id, distance) USING KEY (source, id) AS (
  SELECT id, id, 0::BIGINT FROM {sources}
  UNION ALL
  SELECT DISTINCT last.source, step.dst, last.distance + 1
  FROM {name} last JOIN {edges} step ON step.src = last.id
  ANTI JOIN recurring.{name} seen ON seen.source = last.source AND seen.id = step.dst
  WHERE {depth_predicate})"""


EDGE_ROWS = """
edge_rows AS (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

EDGES_AND_VERTICES = """
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM edge_rows),
vertices AS MATERIALIZED (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

GRAPH = f"{EDGE_ROWS},{EDGES_AND_VERTICES}"

LINKS = """
links AS MATERIALIZED (
  SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
link_degrees AS (
  SELECT id, count(dst) AS degree FROM vertices LEFT JOIN links ON src = id GROUP BY id)"""

DEGREES = """
degrees AS MATERIALIZED (
  SELECT id,
         (SELECT count(*) FROM edges WHERE src = id AND src <> dst) AS out_degree,
         (SELECT count(*) FROM edges WHERE dst = id AND src <> dst) AS in_degree
  FROM vertices)"""

SAMPLED_SOURCES = f"""
sources AS MATERIALIZED (
  SELECT id FROM vertices WHERE {sample_predicate("(SELECT greatest(1, count(*) // 20) FROM vertices)")})"""

LANDMARK_SOURCES = """
sources AS MATERIALIZED (SELECT DISTINCT id FROM landmarks WHERE id IS NOT NULL)"""

SAMPLED_VISITS = f"{GRAPH},{SAMPLED_SOURCES},{bfs_cte()}"

LANDMARK_VISITS = f"{GRAPH},{LANDMARK_SOURCES},{bfs_cte()}"

INBOUND_VISITS = f"""
reversed AS MATERIALIZED (SELECT dst AS src, src AS dst FROM edges),
{bfs_cte("inbound", edges="reversed")}"""

VALID_EVENTS = """
valid_events AS MATERIALIZED (
  SELECT DISTINCT * FROM edge_events
  WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL),
adds AS (SELECT * FROM valid_events WHERE op = 'add')"""

CURRENT_EDGES = """
deciding_events AS (
  SELECT * FROM valid_events
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
current_edges AS MATERIALIZED (
  SELECT src, dst, event_id AS last_event_id, event_time AS changed_at
  FROM edges FULL JOIN deciding_events USING (src, dst)
  WHERE op IS DISTINCT FROM 'remove')"""

# Parse SequenceFiles as hex strings. A valid file starts with a 78-byte header and a 16-byte
# sync marker, and each record is two length fields followed by a key and a value.
FILE_EDGES = """
file_bodies AS (
  SELECT file_name, replace(substr(digits, 189), 'FFFFFFFF' || substr(digits, 157, 32), '') AS body
  FROM (SELECT file_name, hex(file_bytes) AS digits FROM edge_files)
  WHERE left(file_name, 1) NOT IN ('_', '.') AND length(digits) >= 188 AND starts_with(
    digits, '53455106' || repeat('21' || hex('org.apache.hadoop.io.LongWritable'), 2)
            || '000000000000')),
file_records AS (
  SELECT file_name, unnest(regexp_extract_all(body, '.{48}')) AS record
  FROM file_bodies WHERE regexp_full_match(body, '(0000001000000008.{32})*')),
file_edges AS (
  SELECT file_name,
         unhex(substr(record, 17, 16))::BIT::BIGINT AS src,
         unhex(substr(record, 33, 16))::BIT::BIGINT AS dst
  FROM file_records)"""

CIRCLE_ROWS = """
circle_rows AS (
  SELECT {'circle_id': circle_id, 'member': src} AS src,
         {'circle_id': circle_id, 'member': dst} AS dst
  FROM circle_edges WHERE circle_id IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL)"""

CIRCLE_VISITS = f"""{CIRCLE_ROWS},
edge_rows AS (SELECT src, dst FROM circle_rows),{EDGES_AND_VERTICES},
{bfs_cte(sources="vertices")}"""

PATH_COUNTS = """
moves AS MATERIALIZED (
  SELECT source, src, dst, distance + 1 AS distance FROM edges JOIN visits ON id = src),
steps AS MATERIALIZED (
  FROM moves SEMI JOIN visits head(source, dst, distance) USING (source, dst, distance)),
tree(source, id, distance, parent, paths) AS (
  SELECT source, id, distance, NULL::BIGINT, 1::DOUBLE FROM visits WHERE distance = 0
  UNION ALL
  SELECT steps.source, dst, steps.distance, min(src), sum(paths)
  FROM tree JOIN steps ON steps.source = tree.source AND src = id
  GROUP BY steps.source, dst, steps.distance)"""

HISTOGRAM = "SELECT distance, count(*) AS pairs FROM visits GROUP BY distance"

HISTOGRAM_LINES = """
SELECT row_number() OVER (ORDER BY distance) AS line_no, concat(distance, chr(9), count(*)) AS value
FROM visits GROUP BY distance"""
