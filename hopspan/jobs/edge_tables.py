"""Jobs that ingest raw input into edge tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.operators.degrees import count_edge_copies
from hopspan.operators.events import invalid_events, get_latest_events
from hopspan.operators.graph import clean_edges
from hopspan.plans.checkpoints import checkpoint, checkpoint_table
from hopspan.schemas import EDGE_EVENTS_SCHEMA, EDGES_SCHEMA, require_integer
from hopspan.sources.edge_text import parse_edge_lines
from hopspan.sources.results import store
from hopspan.sources.sequence_files import EdgeFiles
from hopspan.sources.stored import VersionedTable


def import_edge_files(files: EdgeFiles, folder: str) -> DataFrame:
    """Write `edges` and the skipped files (`set_aside`) under `folder`; return the stored edges."""
    store(files.set_aside, f"{folder}/set_aside")
    return store(files.edges, f"{folder}/edges")


def import_edge_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write `edges` and a `quarantine` of rejected lines; return the outcome of every line."""
    raw_line_expr = "if(outcome = 'rejected', raw_line, NULL) AS raw_line"
    parsed = parse_edge_lines(lines).selectExpr("* EXCEPT (raw_line)", raw_line_expr)
    parsed = checkpoint_table(parsed).frame
    store(parsed.where("outcome = 'edge'").select("src", "dst"), f"{folder}/edges")
    rejected = parsed.where("outcome = 'rejected'").select(
        "file_name", "line_id", "raw_line"
    )
    store(rejected, f"{folder}/quarantine")
    return parsed.select("line_id", "outcome", "src", "dst")


def compact_edges(edges: DataFrame, folder: str) -> DataFrame:
    """Write deduplicated edges with a `copies` count, and quarantine rows with a null endpoint.

    A rerun writes a new version, which replaces the previous one only once it is complete.
    """
    spark = edges.sparkSession
    table = VersionedTable(spark, f"{folder}/edges", f"{EDGES_SCHEMA}, copies bigint")
    quarantine = VersionedTable(spark, f"{folder}/quarantine", EDGES_SCHEMA)
    distinct_edges = count_edge_copies(edges)
    invalid_edges = edges.where("src IS NULL OR dst IS NULL")
    quarantine.write_next(
        invalid_edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    )
    table.write_next(distinct_edges)
    return table.read_latest()


class EdgeStore:
    """A persisted edge table with idempotent upserts that tolerate out-of-order events.

    Each merge publishes the whole table as a new version. A removed edge is kept as a tombstone
    in the `present=false` partition, so a late-arriving older addition cannot restore it.
    """

    _SCHEMA = (
        f"{EDGES_SCHEMA}, last_event_id bigint, changed_at timestamp, present boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, f"{folder}/edges", self._SCHEMA, split_by="present"
        )
        self._quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{EDGE_EVENTS_SCHEMA}, reason string"
        )

    def create(self, edges: DataFrame) -> None:
        """Initialize the table with the deduplicated `edges`, unless it already exists."""
        if self._table.latest() < 0:
            null_metadata = [
                "bigint(NULL) AS last_event_id",
                "timestamp(NULL) AS changed_at",
            ]
            rows = (
                clean_edges(edges)
                .distinct()
                .selectExpr("*", *null_metadata, "true AS present")
            )
            self._table.write(0, rows)

    def merge(self, events: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert a batch of events; return (src, dst, present) for the edges added or removed.

        Replaying a `version` with the same events changes nothing and returns the same rows.
        """
        version = max(self._table.latest(), 0) + 1 if version is None else version
        self._quarantine.write(version, invalid_events(events))
        latest_events = checkpoint(get_latest_events(events))
        affected_keys = latest_events.select("src", "dst").for_join()
        existing = self._table.read(version - 1).join(
            affected_keys, ["src", "dst"], "left_semi"
        )
        existing = existing.selectExpr(
            "src", "dst", "struct(* EXCEPT (src, dst)) AS old"
        )
        is_newer = (
            "old.changed_at IS NULL OR changed_at > old.changed_at"
            " OR (changed_at = old.changed_at AND last_event_id > old.last_event_id)"
        )
        joined = latest_events.frame.join(existing, ["src", "dst"], "left")
        updates = checkpoint(joined.where(is_newer))
        self._table.merge(version, updates, ["src", "dst"])
        changed_edges = updates.frame.where("present <> coalesce(old.present, false)")
        return changed_edges.select("src", "dst", "present")

    def edges(self) -> DataFrame:
        """Return (src, dst, last_event_id, changed_at) for current edges, excluding tombstones."""
        return self._table.read_latest().where("present").drop("present")

    def quarantined(self) -> DataFrame:
        """Return the distinct invalid events received, each with its `reason`."""
        return self._quarantine.read_all().drop("version").distinct()


def apply_edge_events(
    edges: DataFrame, events: DataFrame, folder: str, num_batches: int = 2
) -> DataFrame:
    """Store `edges`, then merge the full event log in `num_batches` windows of `logged_at`."""
    require_integer("batches", num_batches, 1)
    edge_store = EdgeStore(edges.sparkSession, folder)
    edge_store.create(edges)
    logged_micros = "unix_micros(logged_at)"
    min_micros, max_micros = events.selectExpr(
        f"min({logged_micros})", f"max({logged_micros})"
    ).first()
    if min_micros is not None:
        window_micros = (max_micros - min_micros) // num_batches + 1
        for start in range(min_micros, max_micros + 1, window_micros):
            since, until = (
                f"timestamp_micros({micros}L)"
                for micros in (start, start + window_micros)
            )
            edge_store.merge(
                events.where(f"logged_at >= {since} AND logged_at < {until}")
            )
    return edge_store.edges()
