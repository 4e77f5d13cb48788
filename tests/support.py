"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import random
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopspan.plans.scratch import shared_folder

MIN_ID = -(2**63)
MAX_ID = 2**63 - 1


def at(hours: float, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=micros
    )


def create_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def create_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_table(path: Path, records: Iterable[tuple], schema: str) -> None:
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}.partial")
    pq.write_table(create_arrow_table(records, schema), temp_path)
    temp_path.rename(path)


def read_records(data_dir: str, table_name: str) -> list[tuple]:
    return _table_to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    records = _table_to_tuples(result) if isinstance(result, pa.Table) else result
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def assert_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    expected_approx = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in record
        )
        for record in rows(expected)
    ]
    assert rows(actual) == expected_approx


def run_duckdb_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(urlparse(shared_folder(spark)).path).glob("table-*"))


def get_shuffle_read_records(spark: SparkSession, group_id: str) -> list[list[int]]:
    """Return per-task shuffle read record counts for each completed stage in a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    counts_by_stage = []
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        tasks = store.taskList(stage_id, 0, 10_000)
        task_metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
        counts_by_stage.append(
            [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]
        )
    return [counts for counts in counts_by_stage if any(counts)]


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def collect_with_shuffle_count(
    spark: SparkSession, run_query: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Return the sorted rows from `run_query` and the total number of shuffle records read."""
    with job_group(spark) as group_id:
        result_rows = rows(run_query())
    return result_rows, sum(map(sum, get_shuffle_read_records(spark, group_id)))


def random_edges(seed: int, num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices) - 5, rng.randrange(num_vertices) - 5)
        for _ in range(num_edges)
    ]


def ring(start: int, size: int) -> list[tuple[int, int]]:
    return [(start + offset, start + (offset + 1) % size) for offset in range(size)]


def skewed_dirty_edges(
    seed: int, num_vertices: int = 120, num_edges: int = 200
) -> list[tuple]:
    """Generate a skewed random edge list with duplicates, self-loops, nulls and extreme IDs.

    With the default sizes, one hub vertex appears in about a third of the rows.
    """
    base_edges = random_edges(seed, num_vertices, num_edges)
    hub_edges = [(0, v) for v in range(0, num_vertices, 2)] + [
        (v, 0) for v in range(0, num_vertices, 3)
    ]
    dirty_edges = [
        (None, 1),
        (7777, None),
        (None, None),
        (999, 999),
        (1, MAX_ID),
        (MIN_ID, 2),
    ]
    return base_edges + base_edges[:10] + hub_edges + dirty_edges


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
