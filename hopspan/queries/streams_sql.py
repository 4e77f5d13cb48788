"""DuckDB SQL that computes the final results of the queries in `streams`."""

from hopspan.queries.common_sql import (
    CURRENT_EDGES,
    GRAPH,
    INBOUND_VISITS,
    LANDMARK_SOURCES,
    LANDMARK_VISITS,
    VALID_EVENTS,
    sample_predicate,
    bfs_cte,
    build_statement,
)

STREAM_EDGE_INGEST = build_statement(
    VALID_EVENTS,
    """
SELECT event_id, event_time, make_timestamp(epoch_us(event_time))::DATE AS event_date, op, src, dst
FROM valid_events""",
)

STREAM_HOURLY_ACTIVITY = build_statement(
    VALID_EVENTS,
    """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (op = 'add') AS adds,
       count(*) FILTER (op = 'remove') AS removes,
       count(DISTINCT src) AS active_tails,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(event_time) > 3600000000) AS late_events
FROM valid_events GROUP BY ALL""",
)

STREAM_RECIPROCATED_EDGES = build_statement(
    VALID_EVENTS,
    """
SELECT a.event_id AS first_event_id, b.event_id AS answer_event_id, a.src, a.dst,
       epoch_us(b.event_time) - epoch_us(a.event_time) AS wait_micros
FROM adds a JOIN adds b ON b.src = a.dst AND b.dst = a.src
WHERE a.src <> a.dst AND (a.event_time, a.event_id) < (b.event_time, b.event_id)
  AND wait_micros <= 168 * 3600000000""",
)

STREAM_LIVE_DEGREES = build_statement(
    GRAPH,
    VALID_EVENTS,
    CURRENT_EDGES,
    """
SELECT id, count(*) FILTER (id = src) AS out_degree, count(*) FILTER (id = dst) AS in_degree
FROM (SELECT unnest([src, dst]) AS id, src, dst FROM current_edges WHERE src <> dst) GROUP BY id""",
)

STREAM_SOURCE_DISCOVERY = build_statement(
    GRAPH,
    VALID_EVENTS,
    f"""
SELECT id, min(event_time) AS first_seen, {sample_predicate("10")} AS is_source
FROM (SELECT unnest([src, dst]) AS id, event_time FROM adds) ANTI JOIN vertices USING (id)
GROUP BY id""",
)

STREAM_HOP_DISTRIBUTION = build_statement(
    GRAPH,
    LANDMARK_SOURCES,
    VALID_EVENTS,
    "grown AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT src, dst FROM adds)",
    bfs_cte(edges="grown"),
    "SELECT source, distance, count(*) AS vertices FROM visits GROUP BY ALL",
)

STREAM_PAIR_ESTIMATES = build_statement(
    LANDMARK_VISITS,
    INBOUND_VISITS,
    """
ways AS (
  SELECT request_id, there.distance + onward.distance AS hops, there.source AS via
  FROM pair_requests JOIN inbound there ON there.id = src
  JOIN visits onward ON onward.source = there.source AND onward.id = dst
  WHERE src <> dst
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY hops, via) = 1)""",
    """
SELECT request_id, CASE WHEN src = dst THEN 0 ELSE hops END AS upper_bound, via
FROM pair_requests LEFT JOIN ways USING (request_id)""",
)

DEDUPLICATED_RECIPROCATED_EDGES = build_statement(
    VALID_EVENTS.replace("edge_events", "toggle_events"),
    """
ordered AS (
  SELECT *, {'time': epoch_us(event_time), 'id': event_id} AS event FROM adds WHERE src <> dst),
answered AS (
  SELECT *, if(src < dst, min(event) FILTER (src > dst) OVER later,
                          min(event) FILTER (src < dst) OVER later) AS answer
  FROM ordered
  WINDOW later AS (PARTITION BY least(src, dst), greatest(src, dst) ORDER BY event DESC))""",
    """
SELECT event_id AS first_event_id, answer.id AS answer_event_id, src, dst,
       answer.time - event.time AS wait_micros
FROM answered WHERE wait_micros <= 168 * 3600000000""",
)
